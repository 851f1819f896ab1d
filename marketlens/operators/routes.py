"""Monthly route × company grain: grouping, outlier limits and the outlier flag."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import any_true, count_true
from marketlens.schema import (
    AGGREGATED_COLUMNS, DIMENSIONS, MAIN_MEASURES, PREPARED_FLAGS, PROCESSED_COLUMNS,
    SUMMED_MEASURES,
)

# Quantiles reported per measure, as exact fractions (position rounding is exact).
QUANTILES = {"Q1": Fraction(1, 4), "Q3": Fraction(3, 4), "P99": Fraction(99, 100),
             "P999": Fraction(999, 1000)}
IQR_FACTOR = 3
# Number of a value's range: ranges grow with the values, each about 0.4 % wide.
VALUE_RANGE = "CAST(SIGNUM(x) * FLOOR(LN(1 + ABS(x)) * 256) AS INT)"
# percentile_approx accuracy: rank error at most n / accuracy (0.01 % of n).
APPROX_ACCURACY = 10_000

THRESHOLD_COLUMNS = ["METRICA", "Q1", "Q3", "P99", "P999", "MAX", "LIMITE_IQR_3X"]


def aggregate_routes(prepared: DataFrame) -> DataFrame:
    """Group typed records to the 20-column grain (null is a group value of its own).

    Sums stay null when every value of the group is null; flags are ORed; the record
    count includes repeated records. Nearly every record is a group of its own, so there is little
    to combine before the shuffle: records are dealt out by the whole key first, which spreads a
    busy route or company, and no task has to hold the groups of a large file in memory.
    """
    return prepared.repartition(*DIMENSIONS).groupBy(*DIMENSIONS).agg(
        *[F.sum(m).alias(m) for m in SUMMED_MEASURES],
        F.count(F.lit(1)).alias("QTD_REGISTROS_FONTE"),
        *[any_true(f).alias(f) for f in PREPARED_FLAGS],
        count_true("FLAG_COMBUSTIVEL_NEGATIVO").alias("QTD_REGISTROS_COMBUSTIVEL_NEGATIVO"),
        F.min(F.when(F.col("COMBUSTIVEL_LITROS") < 0, F.col("COMBUSTIVEL_LITROS")))
        .alias("COMBUSTIVEL_NEGATIVO_MIN"),
    ).select(*AGGREGATED_COLUMNS)


def regroup_routes(aggregated: DataFrame) -> DataFrame:
    """Merge rows that share a grain key, as if their records had been grouped together."""
    kinds = dict(aggregated.dtypes)
    counts = ["QTD_REGISTROS_FONTE", "QTD_REGISTROS_COMBUSTIVEL_NEGATIVO"]
    return aggregated.groupBy(*DIMENSIONS).agg(
        *[F.sum(m).cast(kinds[m]).alias(m) for m in [*SUMMED_MEASURES, *counts]],
        *[any_true(f).alias(f) for f in PREPARED_FLAGS],
        F.min("COMBUSTIVEL_NEGATIVO_MIN").alias("COMBUSTIVEL_NEGATIVO_MIN"),
    ).select(*AGGREGATED_COLUMNS)


def iqr_limit() -> Column:
    return F.col("Q3") + F.lit(float(IQR_FACTOR)) * (F.col("Q3") - F.col("Q1"))


def _unpivot_thresholds(one_row: DataFrame, measures: list[str]) -> DataFrame:
    """One row of <measure>__<stat> columns -> one row per measure (a single ``stack``)."""
    stats = ["Q1", "Q3", "P99", "P999", "MAX"]
    parts = ", ".join(
        f"'{m}', " + ", ".join(f"CAST(`{m}__{s}` AS DOUBLE)" for s in stats) for m in measures)
    out = one_row.selectExpr(f"stack({len(measures)}, {parts}) AS (METRICA, {', '.join(stats)})")
    return out.withColumn("LIMITE_IQR_3X", iqr_limit()).select(*THRESHOLD_COLUMNS)


def outlier_thresholds(aggregated: DataFrame, measures: list[str] = MAIN_MEASURES) -> DataFrame:
    """Exact nearest-rank quartiles, high percentiles, maximum and Q3 + 3·IQR per measure.

    The q-quantile is the value at 0-based position q · (n - 1), halves rounded up, of the n
    non-null values. A histogram over narrow value ranges tells which ranges hold the wanted
    positions; only the values of those ranges, with their counts, are then put in order.
    A measure without values has nulls.
    """
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    values = aggregated.selectExpr(f"stack({len(measures)}, {pairs}) AS (METRICA, x)") \
        .where("x IS NOT NULL").withColumn("x_range", F.expr(VALUE_RANGE))
    ranges = values.groupBy("METRICA", "x_range").agg(F.count("*").alias("n"), F.max("x").alias("x"))
    measure = Window.partitionBy("METRICA")
    positions = F.array(*[
        F.struct(F.lit(s).alias("stat"), F.expr(
            f"(2 * {q.numerator} * (total - 1) + {q.denominator}) DIV {2 * q.denominator}").alias("k"))
        for s, q in QUANTILES.items()])
    wanted = ranges.select(
        "METRICA", "x_range", "n", F.sum("n").over(measure.orderBy("x_range")).alias("until"),
        F.sum("n").over(measure).alias("total"), F.max("x").over(measure).alias("MAX"),
    ).select("*", F.inline(positions)).where("k >= until - n AND k < until") \
        .select("METRICA", "x_range", "MAX", "stat", F.expr("k - (until - n)").alias("k"))

    # At most one range per measure and quantile.
    held = values.join(F.broadcast(wanted.select("METRICA", "x_range")), ["METRICA", "x_range"], "left_semi") \
        .groupBy("METRICA", "x_range", "x").agg(F.count("*").alias("n")) \
        .withColumn("until", F.sum("n").over(Window.partitionBy("METRICA", "x_range").orderBy("x")))
    found = held.join(F.broadcast(wanted), ["METRICA", "x_range"]).where("k >= until - n AND k < until") \
        .groupBy("METRICA").agg(*[F.max(F.when(F.col("stat") == s, F.col("x"))).alias(s) for s in QUANTILES],
                                F.max("MAX").alias("MAX"))
    names = aggregated.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("METRICA"))
    return names.join(found, "METRICA", "left").withColumn("LIMITE_IQR_3X", iqr_limit()).select(*THRESHOLD_COLUMNS)


def approx_outlier_thresholds(aggregated: DataFrame, measures: list[str] = MAIN_MEASURES,
                              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Outlier limits from approximate quantiles (bounded memory, one pass after a count).

    Each quantile's rank error is at most n / ``accuracy``; the maximum is exact. The function in use
    rounds positions its own way, so it is asked for the middle of the wanted position.
    """
    counts = aggregated.agg(*[F.count(m).alias(m) for m in measures]).first()
    exprs = []
    for m in measures:
        n = max(1, counts[m])
        at = [(2 * q.numerator * (n - 1) + q.denominator) // (2 * q.denominator) for q in QUANTILES.values()]
        exprs.append(F.percentile_approx(F.col(m), [(k + 0.5) / n for k in at], accuracy).alias(f"{m}__arr"))
        exprs.append(F.max(m).alias(f"{m}__MAX"))
    one_row = aggregated.agg(*exprs)
    one_row = one_row.withColumns({
        f"{m}__{s}": F.col(f"{m}__arr")[i] for m in measures for i, s in enumerate(QUANTILES)
    })
    return _unpivot_thresholds(one_row, measures)


def outlier_limits_row(thresholds: DataFrame, measures: list[str] = MAIN_MEASURES) -> DataFrame:
    """The per-measure limits pivoted to one row (``LIMIT__<measure>`` columns)."""
    return thresholds.agg(*[
        F.max(F.when(F.col("METRICA") == m, F.col("LIMITE_IQR_3X"))).alias(f"LIMIT__{m}")
        for m in measures
    ])


def exceeds_limit(measure: str) -> F.Column:
    return F.coalesce(F.col(measure) > F.col(f"LIMIT__{measure}"), F.lit(False))


def add_outlier_flag(aggregated: DataFrame, thresholds: DataFrame,
                     measures: list[str] = MAIN_MEASURES) -> DataFrame:
    """FLAG_POSSIVEL_OUTLIER: some main measure is above its limit (false for nulls).

    The limits are a single row, so the cross join is a broadcast of one row.
    """
    limits = outlier_limits_row(thresholds, measures)
    flagged = aggregated.crossJoin(F.broadcast(limits))
    any_exceeds = None
    for m in measures:
        term = exceeds_limit(m)
        any_exceeds = term if any_exceeds is None else (any_exceeds | term)
    return flagged.withColumn("FLAG_POSSIVEL_OUTLIER", any_exceeds).select(*PROCESSED_COLUMNS)


def outlier_candidates(aggregated: DataFrame, thresholds: DataFrame,
                       measures: list[str] = MAIN_MEASURES) -> DataFrame:
    """Per measure, rows strictly above its limit; plus rows above any limit."""
    limits = outlier_limits_row(thresholds, measures)
    joined = aggregated.crossJoin(F.broadcast(limits))
    any_exceeds = None
    for m in measures:
        term = exceeds_limit(m)
        any_exceeds = term if any_exceeds is None else (any_exceeds | term)
    counts = joined.agg(
        *[count_true(exceeds_limit(m)).alias(f"C__{m}") for m in measures],
        count_true(any_exceeds).alias("LINHAS_SINALIZADAS"),
    )
    per_measure = thresholds.select("METRICA", "LIMITE_IQR_3X").crossJoin(F.broadcast(counts))
    pick = None
    for m in measures:
        pick = (F.when(F.col("METRICA") == m, F.col(f"C__{m}")) if pick is None
                else pick.when(F.col("METRICA") == m, F.col(f"C__{m}")))
    return per_measure.select(
        "METRICA", "LIMITE_IQR_3X", pick.cast("bigint").alias("CANDIDATOS"),
        F.col("LINHAS_SINALIZADAS").cast("bigint").alias("LINHAS_SINALIZADAS"),
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------------

_DIMS_SQL = ", ".join(DIMENSIONS)

# The grain table from the typed records (view prepared_traffic).
AGGREGATED_ROUTES_SQL = f"""
SELECT {_DIMS_SQL},
  {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in SUMMED_MEASURES)},
  CAST(COUNT(*) AS BIGINT) AS QTD_REGISTROS_FONTE,
  {", ".join(f"bool_or({f}) AS {f}" for f in PREPARED_FLAGS)},
  CAST(count_if(FLAG_COMBUSTIVEL_NEGATIVO) AS BIGINT) AS QTD_REGISTROS_COMBUSTIVEL_NEGATIVO,
  MIN(CASE WHEN COMBUSTIVEL_LITROS < 0 THEN COMBUSTIVEL_LITROS END) AS COMBUSTIVEL_NEGATIVO_MIN
FROM prepared_traffic
GROUP BY ALL
"""


def _threshold_sql(m: str) -> str:
    picks = ", ".join(
        f"CAST(MAX(CASE WHEN pos = ({q.numerator} * (n - 1) * 2 + {q.denominator}) // "
        f"({2 * q.denominator}) THEN x END) AS DOUBLE) AS {s}"
        for s, q in QUANTILES.items()
    )
    return (f"SELECT '{m}' AS METRICA, {picks}, CAST(MAX(x) AS DOUBLE) AS MAX FROM ("
            f"SELECT x, row_number() OVER (ORDER BY x) - 1 AS pos, COUNT(*) OVER () AS n "
            f"FROM (SELECT {m} AS x FROM aggregated_routes WHERE {m} IS NOT NULL) v) r")


# Exact nearest-rank thresholds over the grain table (view aggregated_routes).
OUTLIER_THRESHOLDS_SQL = (
    "SELECT METRICA, Q1, Q3, P99, P999, MAX, Q3 + 3 * (Q3 - Q1) AS LIMITE_IQR_3X FROM ("
    + " UNION ALL ".join(_threshold_sql(m) for m in MAIN_MEASURES) + ") t"
)

_LIMIT_PIVOT_SQL = ", ".join(
    f"MAX(CASE WHEN METRICA = '{m}' THEN LIMITE_IQR_3X END) AS LIMIT__{m}" for m in MAIN_MEASURES)
_ANY_EXCEEDS_SQL = " OR ".join(f"COALESCE({m} > LIMIT__{m}, false)" for m in MAIN_MEASURES)

# Processed table: grain rows plus the outlier flag (views aggregated_routes, outlier_thresholds).
PROCESSED_ROUTES_SQL = f"""
SELECT a.*, ({_ANY_EXCEEDS_SQL}) AS FLAG_POSSIVEL_OUTLIER
FROM aggregated_routes a CROSS JOIN (SELECT {_LIMIT_PIVOT_SQL} FROM outlier_thresholds) l
"""

# Candidates per measure (views aggregated_routes, outlier_thresholds).
OUTLIER_CANDIDATES_SQL = f"""
WITH l AS (SELECT {_LIMIT_PIVOT_SQL} FROM outlier_thresholds),
c AS (SELECT {", ".join(f"count_if(COALESCE({m} > LIMIT__{m}, false)) AS C__{m}" for m in MAIN_MEASURES)},
        count_if({_ANY_EXCEEDS_SQL}) AS LINHAS_SINALIZADAS
      FROM aggregated_routes CROSS JOIN l)
SELECT t.METRICA, t.LIMITE_IQR_3X,
  CAST(CASE t.METRICA {" ".join(f"WHEN '{m}' THEN C__{m}" for m in MAIN_MEASURES)} END AS BIGINT) AS CANDIDATOS,
  CAST(LINHAS_SINALIZADAS AS BIGINT) AS LINHAS_SINALIZADAS
FROM outlier_thresholds t CROSS JOIN c
"""
