"""Market metrics over a slice of the product: totals, shares, HHI, coverage, series."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import (
    any_true, count_distinct_with_null, count_true, growth_percent, safe_ratio,
)
from marketlens.functions.text import company_display_name
from marketlens.operators.universe import BASE_VIEWS_SQL, year_coverage
from marketlens.schema import (
    ANOMALY_FLAGS, COMPANY, DESTINATION_CODE, MAIN_MEASURES, ORIGIN_CODE, PERIOD, ROUTE,
)


def as_month(value) -> dt.date | None:
    """The date that a date, a time or ISO text begins with."""
    return dt.date.fromisoformat(str(value)[:10]) if value is not None else None


@dataclass(frozen=True)
class Slice:
    """Optional filters of a metric, ANDed together; months are inclusive."""

    origin: str | None = None
    destination: str | None = None
    period: dt.date | str | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    company: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Chained filters; Catalyst merges them and pushes them to the scan."""
        if self.origin is not None:
            df = df.where(F.col(ORIGIN_CODE) == self.origin)
        if self.destination is not None:
            df = df.where(F.col(DESTINATION_CODE) == self.destination)
        if self.period is not None:
            df = df.where(F.col(PERIOD) == F.lit(as_month(self.period)))
        if self.start is not None:
            df = df.where(F.col(PERIOD) >= F.lit(as_month(self.start)))
        if self.end is not None:
            df = df.where(F.col(PERIOD) <= F.lit(as_month(self.end)))
        if self.company is not None:
            df = df.where(F.col(COMPANY) == self.company)
        return df

    def without_company(self) -> "Slice":
        return Slice(self.origin, self.destination, self.period, self.start, self.end, None)

    def without_dates(self) -> "Slice":
        return Slice(self.origin, self.destination, None, None, None, self.company)


def basic_metrics(product: DataFrame, where: Slice = Slice()) -> DataFrame:
    """Five traffic sums, distinct companies and routes, rows and ratios of sums."""
    rows = where.apply(product)
    return rows.agg(
        *[F.sum(m).alias(m) for m in MAIN_MEASURES],
        count_distinct_with_null(COMPANY).alias("NUMERO_COMPANHIAS"),
        count_distinct_with_null(ROUTE).alias("NUMERO_ROTAS"),
        F.count(F.lit(1)).alias("REGISTROS"),
    ).withColumns({
        "LOAD_FACTOR_PCT": safe_ratio("RPK", "ASK", 100.0),
        "PASSAGEIROS_POR_DECOLAGEM": safe_ratio("PASSAGEIROS_PAGOS", "DECOLAGENS"),
    })


def metric_total(product: DataFrame, measures: list[str] = MAIN_MEASURES, where: Slice = Slice()) -> DataFrame:
    """One row per named measure with its sum; null when no row has a value.

    A name that is not one of the five measures is refused rather than summed to nothing.
    """
    unknown = [m for m in measures if m not in MAIN_MEASURES]
    if unknown:
        raise ValueError(f"not a measure: {unknown}; choose from {MAIN_MEASURES}")
    totals = where.apply(product).agg(*[F.sum(m).alias(m) for m in dict.fromkeys(measures)])
    return totals.unpivot([], list(dict.fromkeys(measures)), "MEDIDA", "TOTAL")


def company_passengers(rows: DataFrame) -> DataFrame:
    """Per company id: its code, name (greatest non-null) and passenger sum."""
    return rows.groupBy(COMPANY).agg(
        F.max("EMPRESA_SIGLA").alias("EMPRESA_SIGLA"),
        F.max("EMPRESA_NOME").alias("EMPRESA_NOME"),
        F.sum("PASSAGEIROS_PAGOS").alias("PASSAGEIROS_PAGOS"),
    )


def with_shares(per_company: DataFrame) -> DataFrame:
    """Add the slice total (sum of company sums, 0 if none) and each company's share.

    The total is a one-row aggregate of the per-company table joined back by broadcast.
    """
    total = per_company.agg(F.coalesce(F.sum("PASSAGEIROS_PAGOS"), F.lit(0)).cast("bigint")
                            .alias("PASSAGEIROS_PAGOS_ROTA"))
    return per_company.crossJoin(F.broadcast(total)).withColumn(
        "MARKET_SHARE_PCT",
        F.when(F.col("PASSAGEIROS_PAGOS").isNotNull() & (F.col("PASSAGEIROS_PAGOS_ROTA") > 0),
               F.col("PASSAGEIROS_PAGOS") / F.col("PASSAGEIROS_PAGOS_ROTA") * F.lit(100.0)),
    )


def market_share(product: DataFrame, where: Slice = Slice()) -> DataFrame:
    """Passenger share of each company against the slice total."""
    shares = with_shares(company_passengers(where.apply(product)))
    return shares.select(
        COMPANY, "EMPRESA_SIGLA", "EMPRESA_NOME", "PASSAGEIROS_PAGOS", "PASSAGEIROS_PAGOS_ROTA",
        "MARKET_SHARE_PCT",
    ).orderBy(F.col("MARKET_SHARE_PCT").desc_nulls_last(), F.col(COMPANY).asc_nulls_last())


def market_hhi(product: DataFrame, where: Slice = Slice()) -> DataFrame:
    """Herfindahl–Hirschman index (0–10,000) of the slice's passenger shares."""
    shares = with_shares(company_passengers(where.apply(product)))
    return shares.agg(F.sum(F.col("MARKET_SHARE_PCT") * F.col("MARKET_SHARE_PCT")).alias("HHI"))


def latest_year_row(rows: DataFrame) -> DataFrame:
    """One row: latest year of the rows, its last month and whether it is complete."""
    cov = year_coverage(rows).where(F.col("ANO").isNotNull())
    return cov.agg(
        F.max("ANO").alias("ULTIMO_ANO"),
        F.max_by("ULTIMO_MES_DISPONIVEL", "ANO").alias("ULTIMO_MES"),
        F.max_by("ANO_COMPLETO", "ANO").alias("ULTIMO_ANO_COMPLETO"),
    )


def period_coverage(product: DataFrame, where: Slice = Slice()) -> DataFrame:
    """Period range of the slice, its latest year and month, and that year's completeness."""
    rows = where.apply(product)
    periods = rows.agg(F.min(PERIOD).alias("PERIODO_MIN"), F.max(PERIOD).alias("PERIODO_MAX"))
    return periods.crossJoin(latest_year_row(rows))


def _year_table(rows: DataFrame) -> dict[int, tuple[int, bool]]:
    """Year -> (last month, complete) for the slice; one small row per year."""
    cov = year_coverage(rows).where(F.col("ANO").isNotNull()).select(
        "ANO", "ULTIMO_MES_DISPONIVEL", "ANO_COMPLETO").collect()
    return {int(r["ANO"]): (r["ULTIMO_MES_DISPONIVEL"], bool(r["ANO_COMPLETO"])) for r in cov}


COMPARISON_COLUMNS = ["ANO_ATUAL", "ANO_ANTERIOR", "MES_FINAL", "VALOR_ATUAL", "VALOR_ANTERIOR",
                      "CRESCIMENTO_PCT", "TIPO_COMPARACAO"]
COMPARISON_SCHEMA = ("ANO_ATUAL bigint, ANO_ANTERIOR bigint, MES_FINAL bigint, VALOR_ATUAL bigint, "
                     "VALOR_ANTERIOR bigint, CRESCIMENTO_PCT double, TIPO_COMPARACAO string")


def _null_comparison(spark) -> DataFrame:
    return spark.createDataFrame([tuple([None] * 7)], COMPARISON_SCHEMA)


def _comparison_row(rows: DataFrame, measure: str, year: int, final_month: int | None, complete: bool) -> DataFrame:
    """Without a final month, as in a year whose months are all unreadable, nothing is compared."""
    in_window = F.col("MES").between(1, F.lit(final_month).cast("bigint"))
    return rows.where(F.col("ANO").isin(year - 1, year) & in_window).agg(
        F.sum(F.when(F.col("ANO") == year, F.col(measure))).alias("VALOR_ATUAL"),
        F.sum(F.when(F.col("ANO") == year - 1, F.col(measure))).alias("VALOR_ANTERIOR"),
    ).select(
        F.lit(year).cast("bigint").alias("ANO_ATUAL"),
        F.lit(year - 1).cast("bigint").alias("ANO_ANTERIOR"),
        F.lit(final_month).cast("bigint").alias("MES_FINAL"),
        F.col("VALOR_ATUAL").cast("bigint").alias("VALOR_ATUAL"),
        F.col("VALOR_ANTERIOR").cast("bigint").alias("VALOR_ANTERIOR"),
        growth_percent("VALOR_ATUAL", "VALOR_ANTERIOR").alias("CRESCIMENTO_PCT"),
        F.lit("ANO_COMPLETO" if complete else "YTD").alias("TIPO_COMPARACAO"),
    )


def annual_comparison(product: DataFrame, measure: str = "PASSAGEIROS_PAGOS",
                      year: int | None = None, where: Slice = Slice()) -> DataFrame:
    """One measure of year Y against Y−1 over matching months (full year or year-to-date).

    The year table of the slice (one row per year) is read on the driver to resolve the
    comparison window; the sums are one conditional aggregate.
    """
    if measure not in MAIN_MEASURES:
        raise ValueError(f"unsupported measure: {measure}")
    rows = where.apply(product)
    years = _year_table(rows)
    if year is None:
        if not years:
            return _null_comparison(product.sparkSession)
        year = max(years)
    if year not in years:
        raise ValueError(f"year without data: {year}")
    last_month, complete = years[year]
    final_month = 12 if complete else last_month
    return _comparison_row(rows, measure, year, final_month, complete)


def monthly_series(product: DataFrame, origin: str, destination: str, company: str | None = None,
                   start=None, end=None) -> DataFrame:
    """Per month with rows: five sums, anomaly flags ORed, load factor and seat surplus."""
    rows = Slice(origin=origin, destination=destination, start=start, end=end,
                 company=company).apply(product)
    return rows.groupBy(PERIOD).agg(
        *[F.sum(m).alias(m) for m in MAIN_MEASURES],
        *[any_true(f).alias(f) for f in ANOMALY_FLAGS],
    ).withColumns({
        "LOAD_FACTOR_PCT": safe_ratio("RPK", "ASK", 100.0),
        "SOBRA_ASSENTOS": F.col("ASSENTOS") - F.col("PASSAGEIROS_PAGOS"),
    }).orderBy(PERIOD)


def month_calendar(spark, start, end) -> DataFrame:
    """First day of every month from start to end inclusive."""
    s, e = as_month(start).replace(day=1), as_month(end).replace(day=1)
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(s), F.lit(e), F.expr("INTERVAL 1 MONTH"))).alias(PERIOD))


def series_calendar(product: DataFrame, origin: str, destination: str, start, end,
                    company: str | None = None) -> DataFrame:
    """Gap-filled series: every month of the window, missing months with null values.

    Empty when the route has no row in the window (decided by a one-row aggregate
    joined to the calendar, not on the driver).
    """
    series = monthly_series(product, origin, destination, company, start, end)
    has_rows = series.agg((F.count(F.lit(1)) > 0).alias("_HAS"))
    cal = month_calendar(product.sparkSession, start, end).crossJoin(has_rows).where("_HAS").drop("_HAS")
    return cal.join(series, PERIOD, "left").orderBy(PERIOD)


def quality_summary(product: DataFrame, where: Slice = Slice()) -> DataFrame:
    """Occurrences of each anomaly flag in the slice (a row may count under several)."""
    counts = where.apply(product).agg(*[count_true(f).alias(f) for f in ANOMALY_FLAGS])
    stacked = ", ".join(f"'{f}', `{f}`" for f in ANOMALY_FLAGS)
    return counts.selectExpr(f"stack({len(ANOMALY_FLAGS)}, {stacked}) AS (FLAG, OCORRENCIAS)")


def months_between_inclusive(start, end) -> int:
    s, e = as_month(start), as_month(end)
    return (e.year * 12 + e.month) - (s.year * 12 + s.month) + 1


def missing_values(product: DataFrame, origin: str, destination: str, start, end,
                   company: str | None = None) -> DataFrame:
    """Null counts per measure and months with and without records in a route window."""
    rows = Slice(origin=origin, destination=destination, start=start, end=end,
                 company=company).apply(product)
    months = months_between_inclusive(start, end)
    return rows.agg(
        *[count_true(F.col(m).isNull()).alias(f"{m}_NULOS") for m in MAIN_MEASURES],
        F.count_distinct(PERIOD).cast("bigint").alias("MESES_COM_REGISTRO"),
    ).withColumns({
        "MESES_NO_PERIODO": F.lit(months).cast("bigint"),
        "MESES_SEM_REGISTRO": (F.lit(months) - F.col("MESES_COM_REGISTRO")).cast("bigint"),
    })


def company_display_names(product: DataFrame) -> DataFrame:
    """Readable short name for each (code, name) pair of the product."""
    pairs = product.select("EMPRESA_SIGLA", "EMPRESA_NOME").distinct()
    return pairs.withColumn("COMPANHIA", company_display_name("EMPRESA_SIGLA", "EMPRESA_NOME"))


def operator_table(product: DataFrame, origin: str, destination: str, start=None, end=None) -> DataFrame:
    """Per company on a route window: passengers, share of the whole route, seats,
    departures, load factor and display name (never narrowed by company)."""
    rows = Slice(origin=origin, destination=destination, start=start, end=end).apply(product)
    per_company = rows.groupBy(COMPANY).agg(
        F.max("EMPRESA_SIGLA").alias("EMPRESA_SIGLA"),
        F.max("EMPRESA_NOME").alias("EMPRESA_NOME"),
        F.sum("PASSAGEIROS_PAGOS").alias("PASSAGEIROS_PAGOS"),
        F.sum("ASSENTOS").alias("ASSENTOS"),
        F.sum("DECOLAGENS").alias("DECOLAGENS"),
        F.sum("RPK").alias("RPK"),
        F.sum("ASK").alias("ASK"),
    )
    return with_shares(per_company).select(
        COMPANY,
        company_display_name("EMPRESA_SIGLA", "EMPRESA_NOME").alias("COMPANHIA"),
        "PASSAGEIROS_PAGOS", "MARKET_SHARE_PCT", "ASSENTOS", "DECOLAGENS",
        safe_ratio("RPK", "ASK", 100.0).alias("LOAD_FACTOR_PCT"),
    ).orderBy(F.col("PASSAGEIROS_PAGOS").desc_nulls_last(), F.col(COMPANY).asc_nulls_last())


def route_report_comparison(product: DataFrame, origin: str, destination: str, start, end,
                            company: str | None = None) -> DataFrame:
    """Passenger growth of the report's end year, shown only when it is meaningful.

    Growth is hidden unless both compared windows have every month with rows and no
    null passenger value, the selection starts by January of the end year and the
    compared months end at the selection's end month.
    """
    rows = Slice(origin=origin, destination=destination, company=company).apply(product)
    e, s = as_month(end), as_month(start)
    years = _year_table(rows)
    if e.year not in years:
        return _null_comparison(product.sparkSession)
    last_month, complete = years[e.year]
    final_month = 12 if complete else last_month
    base = _comparison_row(rows, "PASSAGEIROS_PAGOS", e.year, final_month, complete)
    last = F.lit(final_month).cast("bigint")
    window = F.col("ANO").isin(e.year - 1, e.year) & F.col("MES").between(1, last)
    checks = rows.where(window).agg(
        F.count_distinct(F.when(F.col("ANO") == e.year, F.col("MES"))).alias("M_CUR"),
        F.count_distinct(F.when(F.col("ANO") == e.year - 1, F.col("MES"))).alias("M_PREV"),
        count_true(F.col("PASSAGEIROS_PAGOS").isNull()).alias("NULLS"),
    )
    selection_ok = (s is not None and s <= dt.date(e.year, 1, 1)) and final_month == e.month
    shown = ((F.col("M_CUR") == last) & (F.col("M_PREV") == last)
             & (F.col("NULLS") == 0) & F.lit(bool(selection_ok)))
    return base.crossJoin(checks).withColumn(
        "CRESCIMENTO_PCT", F.when(shown, F.col("CRESCIMENTO_PCT"))).select(*COMPARISON_COLUMNS)


def route_pairs(product: DataFrame) -> DataFrame:
    """Directional (origin, destination) pairs, each marked if the reverse exists."""
    pairs = product.where(F.col(ORIGIN_CODE).isNotNull() & F.col(DESTINATION_CODE).isNotNull()) \
        .select(ORIGIN_CODE, DESTINATION_CODE).distinct()
    reverse = pairs.select(F.col(DESTINATION_CODE).alias(ORIGIN_CODE),
                           F.col(ORIGIN_CODE).alias(DESTINATION_CODE), F.lit(True).alias("TEM_REVERSO"))
    return pairs.join(reverse, [ORIGIN_CODE, DESTINATION_CODE], "left").select(
        ORIGIN_CODE, DESTINATION_CODE, F.coalesce(F.col("TEM_REVERSO"), F.lit(False)).alias("TEM_REVERSO"))


def available_destinations(product: DataFrame, origin: str | None = None) -> DataFrame:
    """Distinct destinations from an origin, or all origins when none is given."""
    if origin is None:
        codes = product.select(F.col(ORIGIN_CODE).alias("CODIGO"))
    else:
        codes = product.where(F.col(ORIGIN_CODE) == origin).select(F.col(DESTINATION_CODE).alias("CODIGO"))
    return codes.where(F.col("CODIGO").isNotNull()).distinct().orderBy("CODIGO")


def route_company_options(product: DataFrame, origin: str, destination: str, start=None, end=None) -> DataFrame:
    """Companies on a route window with display names, by code then name."""
    rows = Slice(origin=origin, destination=destination, start=start, end=end).apply(product)
    return rows.select(COMPANY, "EMPRESA_SIGLA", "EMPRESA_NOME").distinct().withColumn(
        "DISPLAY_NAME", company_display_name("EMPRESA_SIGLA", "EMPRESA_NOME"),
    ).orderBy(F.col("EMPRESA_SIGLA").asc_nulls_first(), F.col("EMPRESA_NOME").asc_nulls_first())


DEFAULT_WINDOW_MONTHS = 60


def default_period_start(product: DataFrame, origin: str, destination: str,
                         months: int = DEFAULT_WINDOW_MONTHS) -> DataFrame:
    """Default report window: the last ``months`` months with data, or all of them.

    The distinct months of one route are bounded by the calendar, so they are gathered
    into one sorted array.
    """
    rows = Slice(origin=origin, destination=destination).apply(product)
    arr = rows.where(F.col(PERIOD).isNotNull()).agg(
        F.array_sort(F.collect_set(PERIOD)).alias("P"))
    n = F.size("P")
    return arr.select(
        n.cast("bigint").alias("PERIODOS"),
        F.when(n >= months, F.try_element_at("P", n - F.lit(months - 1)))
        .otherwise(F.try_element_at("P", F.lit(1))).alias("INICIO_PADRAO"),
        F.try_element_at("P", F.lit(-1)).alias("FIM_PADRAO"),
    )


def load_factor_over_100(product: DataFrame, origin: str, destination: str, company=None,
                         start=None, end=None) -> DataFrame:
    """Months of a route series whose load factor is above 100 % (kept as anomalies)."""
    series = monthly_series(product, origin, destination, company, start, end)
    return series.where(F.col("LOAD_FACTOR_PCT") > 100).select(
        PERIOD, *MAIN_MEASURES, "LOAD_FACTOR_PCT").orderBy(PERIOD)


def monthly_hhi_trend(product: DataFrame) -> DataFrame:
    """Per route and month: carrying companies, HHI, largest share and passengers.

    Companies are summed first (partial aggregation absorbs hot routes); the month
    total comes from a window over that small per-company table.
    """
    per_company = product.groupBy(ROUTE, PERIOD, COMPANY).agg(F.sum("PASSAGEIROS_PAGOS").alias("P"))
    w = Window.partitionBy(ROUTE, PERIOD)
    shares = per_company.withColumn("T", F.sum("P").over(w)).withColumn(
        "S", F.when(F.col("P").isNotNull() & (F.col("T") > 0), F.col("P") / F.col("T") * F.lit(100.0)))
    return shares.groupBy(ROUTE, PERIOD).agg(
        F.sum("P").cast("bigint").alias("PASSAGEIROS_PAGOS"),
        count_true(F.col("P") > 0).alias("COMPANHIAS_COM_PASSAGEIROS"),
        F.sum(F.col("S") * F.col("S")).alias("HHI"),
        F.max("S").alias("MAIOR_SHARE_PCT"),
    ).select(ROUTE, PERIOD, "PASSAGEIROS_PAGOS", "COMPANHIAS_COM_PASSAGEIROS", "HHI", "MAIOR_SHARE_PCT")


def airport_month_totals(product: DataFrame) -> DataFrame:
    """Monthly traffic per airport counting departures (origin role) and arrivals."""
    roles = product.select(
        PERIOD, ROUTE, COMPANY, "PASSAGEIROS_PAGOS", "DECOLAGENS", "ASSENTOS",
        F.explode(F.array(
            F.struct(F.col(ORIGIN_CODE).alias("ICAO"), F.lit(True).alias("DEP")),
            F.struct(F.col(DESTINATION_CODE).alias("ICAO"), F.lit(False).alias("DEP")),
        )).alias("R"),
    ).select("R.ICAO", "R.DEP", PERIOD, ROUTE, COMPANY, "PASSAGEIROS_PAGOS", "DECOLAGENS", "ASSENTOS")
    dep = F.col("DEP")
    return roles.groupBy("ICAO", PERIOD).agg(
        F.sum(F.when(dep, F.col("PASSAGEIROS_PAGOS"))).alias("PASSAGEIROS_PARTIDA"),
        F.sum(F.when(~dep, F.col("PASSAGEIROS_PAGOS"))).alias("PASSAGEIROS_CHEGADA"),
        F.sum(F.when(dep, F.col("DECOLAGENS"))).alias("DECOLAGENS"),
        F.sum(F.when(dep, F.col("ASSENTOS"))).alias("ASSENTOS_PARTIDA"),
        F.count_distinct(ROUTE).cast("bigint").alias("ROTAS"),
        F.count_distinct(COMPANY).cast("bigint").alias("COMPANHIAS"),
    )


def company_annual_growth(product: DataFrame, year: int, final_month: int) -> DataFrame:
    """Per company, passengers of Jan–M of Y against the same months of Y−1, all routes."""
    if not 1 <= final_month <= 12:
        raise ValueError("final month must be within 1..12")
    cur = F.col("ANO") == year
    prev = F.col("ANO") == year - 1
    rows = product.where(F.col("ANO").isin(year - 1, year) & (F.col("MES") <= final_month))
    agg = rows.groupBy(COMPANY).agg(
        F.max("EMPRESA_SIGLA").alias("EMPRESA_SIGLA"),
        F.max("EMPRESA_NOME").alias("EMPRESA_NOME"),
        F.sum(F.when(cur, F.col("PASSAGEIROS_PAGOS"))).alias("PASSAGEIROS_ATUAL"),
        F.sum(F.when(prev, F.col("PASSAGEIROS_PAGOS"))).alias("PASSAGEIROS_ANTERIOR"),
        F.count_distinct(F.when(cur, F.col("MES"))).cast("bigint").alias("MESES_ATUAL"),
        F.count_distinct(F.when(prev, F.col("MES"))).cast("bigint").alias("MESES_ANTERIOR"),
        count_true(F.col("PASSAGEIROS_PAGOS").isNull()).alias("_NULLS"),
    )
    ok = ((F.col("MESES_ATUAL") == final_month) & (F.col("MESES_ANTERIOR") == final_month)
          & (F.col("_NULLS") == 0) & (F.col("PASSAGEIROS_ANTERIOR") > 0))
    return agg.withColumn("CRESCIMENTO_PCT", F.when(
        ok, (F.col("PASSAGEIROS_ATUAL") / F.col("PASSAGEIROS_ANTERIOR") - 1) * 100)).drop("_NULLS")


def route_month_panel(product: DataFrame) -> DataFrame:
    """Gap-filled monthly panel of every route between its own first and last month.

    Route sums are computed first; each route's month range is expanded with
    ``sequence`` (bounded by the calendar) and joined back on (route, month).
    """
    keys = [ROUTE, ORIGIN_CODE, DESTINATION_CODE]
    sums = product.where(F.col(PERIOD).isNotNull()).groupBy(*keys, PERIOD).agg(
        *[F.sum(m).alias(m) for m in MAIN_MEASURES])
    ranges = sums.groupBy(*keys).agg(F.min(PERIOD).alias("A"), F.max(PERIOD).alias("B"))
    grid = ranges.select(*keys, F.explode(F.sequence("A", "B", F.expr("INTERVAL 1 MONTH"))).alias(PERIOD))
    g, v = grid.alias("g"), sums.alias("v")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys] + [F.col(f"g.{PERIOD}") == F.col(f"v.{PERIOD}")]
    joined = g.join(v, cond, "left")
    return joined.select(
        *[F.col(f"g.{k}").alias(k) for k in keys], F.col(f"g.{PERIOD}").alias(PERIOD),
        *[F.col(f"v.{m}").alias(m) for m in MAIN_MEASURES],
        safe_ratio(F.col("v.RPK"), F.col("v.ASK"), 100.0).alias("LOAD_FACTOR_PCT"),
        F.col(f"v.{PERIOD}").isNotNull().alias("TEM_REGISTRO"),
    )


# --- Reference SQL (DuckDB) over the input tables, with the default parameters -----------


# The product rows of the default route (view route_rows) for the slice queries.
_ROUTE_VIEWS_SQL = BASE_VIEWS_SQL + """
, route_rows AS (SELECT p.* FROM product p, ref_route r
                 WHERE p.AEROPORTO_DE_ORIGEM_SIGLA = r.o AND p.AEROPORTO_DE_DESTINO_SIGLA = r.d)
, window_rows AS (SELECT rr.* FROM route_rows rr, report_window w WHERE rr.PERIODO BETWEEN w.s AND w.e)
"""

BASIC_METRICS_SQL = _ROUTE_VIEWS_SQL + """
SELECT CAST(SUM(PASSAGEIROS_PAGOS) AS BIGINT) AS PASSAGEIROS_PAGOS, CAST(SUM(ASSENTOS) AS BIGINT) AS ASSENTOS,
  CAST(SUM(DECOLAGENS) AS BIGINT) AS DECOLAGENS, CAST(SUM(ASK) AS BIGINT) AS ASK, CAST(SUM(RPK) AS BIGINT) AS RPK,
  CAST(COUNT(DISTINCT EMPRESA_ID) + COALESCE(MAX(CASE WHEN EMPRESA_ID IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS NUMERO_COMPANHIAS,
  CAST(COUNT(DISTINCT ROTA_DIRECIONAL) + COALESCE(MAX(CASE WHEN ROTA_DIRECIONAL IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS NUMERO_ROTAS,
  CAST(COUNT(*) AS BIGINT) AS REGISTROS,
  CASE WHEN SUM(ASK) > 0 AND SUM(RPK) IS NOT NULL THEN CAST(SUM(RPK) AS DOUBLE) / CAST(SUM(ASK) AS DOUBLE) * 100.0 END AS LOAD_FACTOR_PCT,
  CASE WHEN SUM(DECOLAGENS) > 0 AND SUM(PASSAGEIROS_PAGOS) IS NOT NULL
       THEN CAST(SUM(PASSAGEIROS_PAGOS) AS DOUBLE) / CAST(SUM(DECOLAGENS) AS DOUBLE) * 1.0 END AS PASSAGEIROS_POR_DECOLAGEM
FROM route_rows"""

_SHARES_SQL = """
, per_company AS (SELECT EMPRESA_ID, MAX(EMPRESA_SIGLA) AS EMPRESA_SIGLA, MAX(EMPRESA_NOME) AS EMPRESA_NOME,
                    CAST(SUM(PASSAGEIROS_PAGOS) AS BIGINT) AS PASSAGEIROS_PAGOS FROM route_rows GROUP BY EMPRESA_ID)
, shares AS (SELECT *, CASE WHEN PASSAGEIROS_PAGOS IS NOT NULL AND PASSAGEIROS_PAGOS_ROTA > 0
                       THEN PASSAGEIROS_PAGOS / PASSAGEIROS_PAGOS_ROTA * 100.0 END AS MARKET_SHARE_PCT
             FROM per_company, (SELECT CAST(COALESCE(SUM(PASSAGEIROS_PAGOS), 0) AS BIGINT) AS PASSAGEIROS_PAGOS_ROTA FROM per_company))
"""

MARKET_SHARE_SQL = _ROUTE_VIEWS_SQL + _SHARES_SQL + """
SELECT EMPRESA_ID, EMPRESA_SIGLA, EMPRESA_NOME, PASSAGEIROS_PAGOS, PASSAGEIROS_PAGOS_ROTA, MARKET_SHARE_PCT FROM shares"""

MARKET_HHI_SQL = _ROUTE_VIEWS_SQL + _SHARES_SQL + """
SELECT SUM(MARKET_SHARE_PCT * MARKET_SHARE_PCT) AS HHI FROM shares"""

PERIOD_COVERAGE_SQL = _ROUTE_VIEWS_SQL + """
, y AS (SELECT ANO, COUNT(DISTINCT MES) AS n, MIN(MES) AS a, MAX(MES) AS b FROM route_rows WHERE ANO IS NOT NULL GROUP BY ANO)
SELECT (SELECT MIN(PERIODO) FROM route_rows) AS PERIODO_MIN, (SELECT MAX(PERIODO) FROM route_rows) AS PERIODO_MAX,
  (SELECT MAX(ANO) FROM y) AS ULTIMO_ANO,
  (SELECT b FROM y ORDER BY ANO DESC LIMIT 1) AS ULTIMO_MES,
  (SELECT COALESCE(n = 12 AND a = 1 AND b = 12, false) FROM y ORDER BY ANO DESC LIMIT 1) AS ULTIMO_ANO_COMPLETO"""

ANNUAL_COMPARISON_SQL = _ROUTE_VIEWS_SQL + """
, y AS (SELECT ANO, COUNT(DISTINCT MES) AS n, MIN(MES) AS a, MAX(MES) AS b FROM route_rows WHERE ANO IS NOT NULL GROUP BY ANO)
, t AS (SELECT ANO AS yy, CASE WHEN COALESCE(n = 12 AND a = 1 AND b = 12, false) THEN 12 ELSE b END AS mf,
          COALESCE(n = 12 AND a = 1 AND b = 12, false) AS complete FROM y ORDER BY ANO DESC LIMIT 1)
, v AS (SELECT SUM(CASE WHEN ANO = yy AND MES BETWEEN 1 AND mf THEN PASSAGEIROS_PAGOS END) AS cur,
               SUM(CASE WHEN ANO = yy - 1 AND MES BETWEEN 1 AND mf THEN PASSAGEIROS_PAGOS END) AS prev FROM route_rows, t)
SELECT CAST(yy AS BIGINT) AS ANO_ATUAL, CAST(yy - 1 AS BIGINT) AS ANO_ANTERIOR, CAST(mf AS BIGINT) AS MES_FINAL,
  CAST(cur AS BIGINT) AS VALOR_ATUAL, CAST(prev AS BIGINT) AS VALOR_ANTERIOR,
  CASE WHEN cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0
       THEN (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100.0 END AS CRESCIMENTO_PCT,
  CASE WHEN complete THEN 'ANO_COMPLETO' ELSE 'YTD' END AS TIPO_COMPARACAO
FROM t, v"""

QUALITY_SUMMARY_SQL = _ROUTE_VIEWS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS FLAG, CAST(count_if({f}) AS BIGINT) AS OCORRENCIAS FROM route_rows" for f in ANOMALY_FLAGS)

_SERIES_SELECT = f"""
SELECT PERIODO, {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in MAIN_MEASURES)},
  {", ".join(f"COALESCE(bool_or({f}), false) AS {f}" for f in ANOMALY_FLAGS)},
  CASE WHEN SUM(ASK) > 0 AND SUM(RPK) IS NOT NULL THEN CAST(SUM(RPK) AS DOUBLE) / CAST(SUM(ASK) AS DOUBLE) * 100.0 END AS LOAD_FACTOR_PCT,
  CAST(SUM(ASSENTOS) - SUM(PASSAGEIROS_PAGOS) AS BIGINT) AS SOBRA_ASSENTOS
"""

MONTHLY_SERIES_SQL = _ROUTE_VIEWS_SQL + _SERIES_SELECT + "FROM route_rows GROUP BY PERIODO"

LOAD_FACTOR_OVER_100_SQL = _ROUTE_VIEWS_SQL + f"""
SELECT PERIODO, {", ".join(MAIN_MEASURES)}, LOAD_FACTOR_PCT FROM ({_SERIES_SELECT} FROM route_rows GROUP BY PERIODO)
WHERE LOAD_FACTOR_PCT > 100"""

SERIES_CALENDAR_SQL = _ROUTE_VIEWS_SQL + f"""
, s AS ({_SERIES_SELECT} FROM window_rows GROUP BY PERIODO)
, cal AS (SELECT CAST(unnest(generate_series(w.s, w.e, INTERVAL 1 MONTH)) AS DATE) AS PERIODO FROM report_window w)
SELECT cal.PERIODO, {", ".join(f"s.{m}" for m in MAIN_MEASURES)}, {", ".join(f"s.{f}" for f in ANOMALY_FLAGS)},
  s.LOAD_FACTOR_PCT, s.SOBRA_ASSENTOS
FROM cal LEFT JOIN s ON cal.PERIODO = s.PERIODO WHERE (SELECT COUNT(*) FROM s) > 0"""

MISSING_VALUES_SQL = _ROUTE_VIEWS_SQL + f"""
SELECT {", ".join(f"CAST(count_if({m} IS NULL) AS BIGINT) AS {m}_NULOS" for m in MAIN_MEASURES)},
  CAST(COUNT(DISTINCT PERIODO) AS BIGINT) AS MESES_COM_REGISTRO,
  CAST((SELECT (year(e) * 12 + month(e)) - (year(s) * 12 + month(s)) + 1 FROM report_window) AS BIGINT) AS MESES_NO_PERIODO,
  CAST((SELECT (year(e) * 12 + month(e)) - (year(s) * 12 + month(s)) + 1 FROM report_window) - COUNT(DISTINCT PERIODO) AS BIGINT) AS MESES_SEM_REGISTRO
FROM window_rows"""

ROUTE_PAIRS_SQL = BASE_VIEWS_SQL + """
, p AS (SELECT DISTINCT AEROPORTO_DE_ORIGEM_SIGLA AS o, AEROPORTO_DE_DESTINO_SIGLA AS d FROM product
        WHERE AEROPORTO_DE_ORIGEM_SIGLA IS NOT NULL AND AEROPORTO_DE_DESTINO_SIGLA IS NOT NULL)
SELECT p.o AS AEROPORTO_DE_ORIGEM_SIGLA, p.d AS AEROPORTO_DE_DESTINO_SIGLA,
  EXISTS (SELECT 1 FROM p q WHERE q.o = p.d AND q.d = p.o) AS TEM_REVERSO FROM p"""

AVAILABLE_DESTINATIONS_SQL = BASE_VIEWS_SQL + """
SELECT DISTINCT AEROPORTO_DE_DESTINO_SIGLA AS CODIGO FROM product, ref_route
WHERE AEROPORTO_DE_ORIGEM_SIGLA = o AND AEROPORTO_DE_DESTINO_SIGLA IS NOT NULL ORDER BY CODIGO"""

DEFAULT_PERIOD_START_SQL = _ROUTE_VIEWS_SQL + """
, p AS (SELECT DISTINCT PERIODO FROM route_rows WHERE PERIODO IS NOT NULL)
, r AS (SELECT PERIODO, row_number() OVER (ORDER BY PERIODO DESC) AS k, COUNT(*) OVER () AS n FROM p)
SELECT CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS PERIODOS,
  (SELECT CASE WHEN MAX(n) >= 60 THEN MAX(CASE WHEN k = 60 THEN PERIODO END) ELSE MIN(PERIODO) END FROM r) AS INICIO_PADRAO,
  (SELECT MAX(PERIODO) FROM p) AS FIM_PADRAO"""

_COMPANY_MONTH_SQL = """
, pc AS (SELECT ROTA_DIRECIONAL, PERIODO, EMPRESA_ID, SUM(PASSAGEIROS_PAGOS) AS P FROM product GROUP BY ALL)
, sh AS (SELECT *, SUM(P) OVER (PARTITION BY ROTA_DIRECIONAL, PERIODO) AS T FROM pc)
, sh2 AS (SELECT *, CASE WHEN P IS NOT NULL AND T > 0 THEN P / T * 100.0 END AS S FROM sh)
"""

MONTHLY_HHI_TREND_SQL = BASE_VIEWS_SQL + _COMPANY_MONTH_SQL + """
SELECT ROTA_DIRECIONAL, PERIODO, CAST(SUM(P) AS BIGINT) AS PASSAGEIROS_PAGOS,
  CAST(COALESCE(count_if(P > 0), 0) AS BIGINT) AS COMPANHIAS_COM_PASSAGEIROS, SUM(S * S) AS HHI, MAX(S) AS MAIOR_SHARE_PCT
FROM sh2 GROUP BY ROTA_DIRECIONAL, PERIODO"""

AIRPORT_MONTH_TOTALS_SQL = BASE_VIEWS_SQL + """
, roles AS (SELECT AEROPORTO_DE_ORIGEM_SIGLA AS ICAO, true AS dep, * FROM product
            UNION ALL BY NAME SELECT AEROPORTO_DE_DESTINO_SIGLA AS ICAO, false AS dep, * FROM product)
SELECT ICAO, PERIODO,
  CAST(SUM(CASE WHEN dep THEN PASSAGEIROS_PAGOS END) AS BIGINT) AS PASSAGEIROS_PARTIDA,
  CAST(SUM(CASE WHEN NOT dep THEN PASSAGEIROS_PAGOS END) AS BIGINT) AS PASSAGEIROS_CHEGADA,
  CAST(SUM(CASE WHEN dep THEN DECOLAGENS END) AS BIGINT) AS DECOLAGENS,
  CAST(SUM(CASE WHEN dep THEN ASSENTOS END) AS BIGINT) AS ASSENTOS_PARTIDA,
  CAST(COUNT(DISTINCT ROTA_DIRECIONAL) AS BIGINT) AS ROTAS, CAST(COUNT(DISTINCT EMPRESA_ID) AS BIGINT) AS COMPANHIAS
FROM roles GROUP BY ICAO, PERIODO"""

COMPANY_ANNUAL_GROWTH_SQL = BASE_VIEWS_SQL + """
, r AS (SELECT p.* , l.y, l.m FROM product p, latest_window l WHERE p.ANO IN (l.y - 1, l.y) AND p.MES <= l.m)
, a AS (SELECT EMPRESA_ID, MAX(EMPRESA_SIGLA) AS EMPRESA_SIGLA, MAX(EMPRESA_NOME) AS EMPRESA_NOME,
          CAST(SUM(CASE WHEN ANO = y THEN PASSAGEIROS_PAGOS END) AS BIGINT) AS PASSAGEIROS_ATUAL,
          CAST(SUM(CASE WHEN ANO = y - 1 THEN PASSAGEIROS_PAGOS END) AS BIGINT) AS PASSAGEIROS_ANTERIOR,
          CAST(COUNT(DISTINCT CASE WHEN ANO = y THEN MES END) AS BIGINT) AS MESES_ATUAL,
          CAST(COUNT(DISTINCT CASE WHEN ANO = y - 1 THEN MES END) AS BIGINT) AS MESES_ANTERIOR,
          count_if(PASSAGEIROS_PAGOS IS NULL) AS nn, MAX(m) AS mm FROM r GROUP BY EMPRESA_ID)
SELECT EMPRESA_ID, EMPRESA_SIGLA, EMPRESA_NOME, PASSAGEIROS_ATUAL, PASSAGEIROS_ANTERIOR, MESES_ATUAL, MESES_ANTERIOR,
  CASE WHEN MESES_ATUAL = mm AND MESES_ANTERIOR = mm AND nn = 0 AND PASSAGEIROS_ANTERIOR > 0
       THEN (PASSAGEIROS_ATUAL / PASSAGEIROS_ANTERIOR - 1) * 100 END AS CRESCIMENTO_PCT
FROM a"""

ROUTE_MONTH_PANEL_SQL = BASE_VIEWS_SQL + f"""
, s AS (SELECT ROTA_DIRECIONAL, AEROPORTO_DE_ORIGEM_SIGLA, AEROPORTO_DE_DESTINO_SIGLA, PERIODO,
          {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in MAIN_MEASURES)}
        FROM product WHERE PERIODO IS NOT NULL GROUP BY ALL)
, r AS (SELECT ROTA_DIRECIONAL, AEROPORTO_DE_ORIGEM_SIGLA, AEROPORTO_DE_DESTINO_SIGLA, MIN(PERIODO) AS a,
          MAX(PERIODO) AS b FROM s GROUP BY ALL)
, g AS (SELECT ROTA_DIRECIONAL, AEROPORTO_DE_ORIGEM_SIGLA, AEROPORTO_DE_DESTINO_SIGLA,
          CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS PERIODO FROM r)
SELECT g.*, {", ".join(f"s.{m}" for m in MAIN_MEASURES)},
  CASE WHEN s.ASK > 0 AND s.RPK IS NOT NULL THEN CAST(s.RPK AS DOUBLE) / CAST(s.ASK AS DOUBLE) * 100.0 END AS LOAD_FACTOR_PCT,
  s.PERIODO IS NOT NULL AS TEM_REGISTRO
FROM g LEFT JOIN s ON g.ROTA_DIRECIONAL IS NOT DISTINCT FROM s.ROTA_DIRECIONAL
  AND g.AEROPORTO_DE_ORIGEM_SIGLA IS NOT DISTINCT FROM s.AEROPORTO_DE_ORIGEM_SIGLA
  AND g.AEROPORTO_DE_DESTINO_SIGLA IS NOT DISTINCT FROM s.AEROPORTO_DE_DESTINO_SIGLA AND g.PERIODO = s.PERIODO"""
