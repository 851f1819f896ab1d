"""Profiles and gates of the ingest job: summaries, reconciliation, fingerprint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import count_distinct_with_null, count_true, zero_sum
from marketlens.operators.universe import BASE_VIEWS_SQL
from marketlens.schema import (
    COMPANY, DESTINATION_CODE, MAIN_MEASURES, ORIGIN_CODE, PERIOD, RECORD_NUMBER,
    LINES_BEFORE_FIRST_RECORD, ROUTE,
)


def _distinct_airports(rows: DataFrame, alias: str = "AEROPORTOS") -> DataFrame:
    """Distinct non-null codes over origin and destination together (one-row frame)."""
    return rows.select(F.explode(F.array(ORIGIN_CODE, DESTINATION_CODE)).alias("C")) \
        .agg(F.count_distinct("C").cast("bigint").alias(alias))


def record_totals() -> list[F.Column]:
    """Aggregates over typed records that grouping must keep: records, flags and measure totals."""
    return [F.count(F.lit(1)).alias("LINHAS"), count_true("FLAG_UNIVERSO_MVP").alias("LINHAS_UNIVERSO_MVP"),
            count_true("FLAG_COMBUSTIVEL_NEGATIVO").alias("LINHAS_COMBUSTIVEL_NEGATIVO"),
            *[_exact_sum(m).alias(m) for m in MAIN_MEASURES]]


def ingest_raw_summary(rows: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """One-row profile of the typed records before grouping.

    With ``totals``, one row of :func:`record_totals`, ``rows`` may be the grouped records: they
    have the same periods, companies, routes and airports.
    """
    main = rows.agg(
        F.min(PERIOD).alias("PERIODO_MIN"), F.max(PERIOD).alias("PERIODO_MAX"),
        count_distinct_with_null(COMPANY).alias("COMPANHIAS"),
        F.count_distinct(ROUTE).cast("bigint").alias("ROTAS"),
        F.count_distinct(ORIGIN_CODE).cast("bigint").alias("ORIGENS"),
        F.count_distinct(DESTINATION_CODE).cast("bigint").alias("DESTINOS"))
    totals = rows.agg(*record_totals()[:3]) if totals is None else totals
    return main.crossJoin(_distinct_airports(rows)).crossJoin(totals).select(
        "LINHAS", "PERIODO_MIN", "PERIODO_MAX", "COMPANHIAS", "ROTAS", "ORIGENS", "DESTINOS",
        "AEROPORTOS", "LINHAS_UNIVERSO_MVP", "LINHAS_COMBUSTIVEL_NEGATIVO")


def ingest_processed_summary(processed: DataFrame) -> DataFrame:
    """One-row profile of the processed table: reconciled records, flags, anomalies and
    null / negative / zero counts per main measure (0, never null, on empty input)."""
    o, d = F.col(ORIGIN_CODE), F.col(DESTINATION_CODE)
    per_measure = []
    for m in MAIN_MEASURES:
        per_measure += [
            count_true(F.col(m).isNull()).alias(f"{m}_NULOS"),
            count_true(F.col(m) < 0).alias(f"{m}_NEGATIVOS"),
            count_true(F.col(m) == 0).alias(f"{m}_ZEROS"),
        ]
    return processed.agg(
        F.count(F.lit(1)).alias("LINHAS_PROCESSADAS"),
        zero_sum("QTD_REGISTROS_FONTE").cast("bigint").alias("REGISTROS_RECONCILIADOS"),
        F.coalesce(F.max("QTD_REGISTROS_FONTE"), F.lit(0)).cast("bigint").alias("MAX_REGISTROS_POR_GRUPO"),
        count_true(F.col("QTD_REGISTROS_FONTE") > 1).alias("GRUPOS_AGREGADOS"),
        count_distinct_with_null(COMPANY).alias("COMPANHIAS"),
        F.count_distinct(ROUTE).cast("bigint").alias("ROTAS"),
        F.min(PERIOD).alias("PERIODO_MIN"), F.max(PERIOD).alias("PERIODO_MAX"),
        count_true("FLAG_UNIVERSO_MVP").alias("GRUPOS_MVP"),
        count_true("FLAG_COMBUSTIVEL_NEGATIVO").alias("GRUPOS_COMBUSTIVEL_NEGATIVO"),
        count_true("FLAG_POSSIVEL_OUTLIER").alias("GRUPOS_OUTLIER"),
        count_true(o.isNotNull() & d.isNotNull() & (o == d)).alias("MESMO_AEROPORTO"),
        count_true(o.isNull() | d.isNull()).alias("CODIGO_AUSENTE"),
        count_true(F.col("RPK") > F.col("ASK")).alias("RPK_MAIOR_ASK"),
        count_true(F.col("PASSAGEIROS_PAGOS") > F.col("ASSENTOS")).alias("PASSAGEIROS_MAIOR_ASSENTOS"),
        *per_measure,
    )


def _exact_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(F.col(c).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def reconciliation(prepared: DataFrame, processed: DataFrame) -> DataFrame:
    """Per main measure: exact totals before and after grouping and their difference."""
    return reconcile_totals(prepared.agg(*[_exact_sum(m).alias(m) for m in MAIN_MEASURES]), processed)


def reconcile_totals(totals: DataFrame, processed: DataFrame) -> DataFrame:
    """As :func:`reconciliation`, from one row with the totals of the records."""
    before = totals.select(*[F.col(m).alias(f"B__{m}") for m in MAIN_MEASURES])
    after = processed.agg(*[_exact_sum(m).alias(f"A__{m}") for m in MAIN_MEASURES])
    both = before.crossJoin(after)
    stacked = ", ".join(f"'{m}', `B__{m}`, `A__{m}`" for m in MAIN_MEASURES)
    return both.selectExpr(f"stack({len(MAIN_MEASURES)}, {stacked}) AS (METRICA, SOMA_FONTE, SOMA_PROCESSADA)") \
        .select("METRICA",
                F.col("SOMA_FONTE").cast("decimal(38,0)").alias("SOMA_FONTE"),
                F.col("SOMA_PROCESSADA").cast("decimal(38,0)").alias("SOMA_PROCESSADA"),
                (F.col("SOMA_PROCESSADA") - F.col("SOMA_FONTE")).cast("decimal(38,0)").alias("DIFERENCA"))


def core_grain(processed: DataFrame) -> DataFrame:
    """Category combinations per (month, route, company) key of the processed table."""
    per_key = processed.where(F.col(ROUTE).isNotNull()).groupBy(PERIOD, ROUTE, COMPANY) \
        .agg(F.count(F.lit(1)).alias("N"))
    return per_key.agg(
        F.count(F.lit(1)).alias("CHAVES"),
        count_true(F.col("N") > 1).alias("CHAVES_COM_MULTIPLAS_CATEGORIAS"),
        F.max("N").cast("bigint").alias("MAX_CATEGORIAS_POR_CHAVE"),
    )


def operation_crosstab(prepared: DataFrame) -> DataFrame:
    """Records, records with passenger evidence and paid passengers by nature × group."""
    return prepared.groupBy("NATUREZA", "GRUPO_DE_VOO").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        count_true("FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS").alias("COM_EVIDENCIA_PASSAGEIROS"),
        zero_sum("PASSAGEIROS_PAGOS").cast("bigint").alias("PASSAGEIROS_PAGOS_SOMA"),
    )


def ambiguous_companies(prepared: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Records and active period of each (code, name) pair for reused company codes.

    Without a code list, the codes are those seen with two or more distinct names.
    """
    if codes is None:
        chosen = prepared.groupBy("EMPRESA_SIGLA").agg(F.count_distinct("EMPRESA_NOME").alias("N")) \
            .where(F.col("N") >= 2).select("EMPRESA_SIGLA")
    else:
        chosen = prepared.sparkSession.createDataFrame([(c,) for c in codes], "EMPRESA_SIGLA string")
    rows = prepared.join(chosen, "EMPRESA_SIGLA", "left_semi")
    return rows.groupBy("EMPRESA_SIGLA", "EMPRESA_NOME").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.min("ANO").alias("ANO_MIN"), F.max("ANO").alias("ANO_MAX"),
        F.min(PERIOD).alias("PERIODO_MIN"), F.max(PERIOD).alias("PERIODO_MAX"),
    )


def negative_fuel(prepared: DataFrame) -> DataFrame:
    """Every record with negative fuel, with its physical line in the published file."""
    return prepared.where(F.col("FLAG_COMBUSTIVEL_NEGATIVO")).select(
        (F.col(RECORD_NUMBER) + LINES_BEFORE_FIRST_RECORD).alias("LINHA_ARQUIVO"),
        "ANO", "MES", "EMPRESA_SIGLA", "EMPRESA_NOME", ORIGIN_CODE, DESTINATION_CODE,
        "NATUREZA", "GRUPO_DE_VOO", *MAIN_MEASURES, "COMBUSTIVEL_LITROS",
    ).orderBy("ANO", "MES", "EMPRESA_SIGLA", "LINHA_ARQUIVO")


def airports_distinct(processed: DataFrame) -> DataFrame:
    """Distinct airports over both roles, and per role."""
    per_role = processed.agg(
        F.count_distinct(ORIGIN_CODE).cast("bigint").alias("ORIGENS"),
        F.count_distinct(DESTINATION_CODE).cast("bigint").alias("DESTINOS"))
    return _distinct_airports(processed).crossJoin(per_role)


def ingest_result(raw: DataFrame, prepared: DataFrame, processed: DataFrame) -> DataFrame:
    """One-row run summary of the ingest job (nothing is dropped, so excluded is 0)."""
    n_raw = raw.agg(F.count(F.lit(1)).alias("LINHAS_BRUTAS"))
    proc = processed.agg(
        F.count(F.lit(1)).alias("LINHAS_AGREGADAS"),
        F.min(PERIOD).alias("PERIODO_MIN"), F.max(PERIOD).alias("PERIODO_MAX"),
        count_distinct_with_null(COMPANY).alias("COMPANHIAS"),
        F.count_distinct(ROUTE).cast("bigint").alias("ROTAS"))
    return n_raw.crossJoin(proc).crossJoin(_distinct_airports(prepared)).select(
        "LINHAS_BRUTAS", F.col("LINHAS_BRUTAS").alias("LINHAS_UTILIZADAS"),
        F.lit(0).cast("bigint").alias("LINHAS_EXCLUIDAS"), "LINHAS_AGREGADAS", "PERIODO_MIN",
        "PERIODO_MAX", "COMPANHIAS", "AEROPORTOS", "ROTAS")


def distinct_values(processed: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Sorted distinct non-null values of one column, as text (dates ISO)."""
    values = processed.select(F.col(column).alias("V")).where(F.col("V").isNotNull()).distinct()
    ordered = values.orderBy("V")
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select(F.col("V").cast("string").alias("VALOR"))


def fingerprint(table: DataFrame) -> DataFrame:
    """Order-independent content fingerprint: row count and a SHA-256 hex digest.

    Each row gets two independent 64-bit hashes over (is-null, value) of every column,
    so nulls in different columns cannot cancel out; their exact sums (decimal, no
    overflow) are commutative, hence independent of row order and partitioning. The
    digest also covers the column names and types.
    """
    return fingerprint_of(table, table.agg(*content_sums(table)))


def content_sums(table: DataFrame) -> list[F.Column]:
    """The aggregates that a fingerprint is made of."""
    parts = []
    for name in table.columns:
        c = F.col(f"`{name}`")
        parts += [c.isNull(), c]
    first = F.xxhash64(*parts)
    hashes = {"S1": first, "S2": F.xxhash64(first, *reversed(parts))}
    return [F.count(F.lit(1)).alias("LINHAS"),
            *[F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias(k) for k, h in hashes.items()]]


def fingerprint_of(table: DataFrame, sums: DataFrame) -> DataFrame:
    """The fingerprint of a table from one row of its :func:`content_sums`."""
    schema_text = ";".join(f"{f.name}:{f.dataType.simpleString()}" for f in table.schema.fields)
    return sums.select(
        "LINHAS",
        F.sha2(F.concat_ws("|", F.lit(schema_text), F.col("LINHAS").cast("string"),
                           F.col("S1").cast("string"), F.col("S2").cast("string")), 256).alias("IMPRESSAO"),
    )


# HLL sketch size (log2 of buckets): about 1.6 % relative error, coupon lists keep small
# counts exact in practice.
HLL_LG_K = 12


def approx_distinct_counts(processed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate yearly distinct routes, companies and airports from HLL sketches.

    Sketches merge across partitions without shuffling the values themselves, and
    yearly sketches could be unioned for any longer period.
    """
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")

    main = processed.groupBy("ANO").agg(est(F.col(ROUTE)).alias("ROTAS"), est(F.col(COMPANY)).alias("COMPANHIAS"))
    codes = processed.select("ANO", F.explode(F.array(ORIGIN_CODE, DESTINATION_CODE)).alias("C")) \
        .groupBy("ANO").agg(est(F.col("C")).alias("AEROPORTOS"))
    return main.join(codes, main["ANO"].eqNullSafe(codes["ANO"]), "left").select(
        main["ANO"], "ROTAS", "COMPANHIAS", F.coalesce("AEROPORTOS", F.lit(0)).cast("bigint").alias("AEROPORTOS"))


# --- Reference SQL (DuckDB) ------------------------------------------------------------------


PREPARED_TRAFFIC_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM prepared_traffic"
AGGREGATED_ROUTES_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM aggregated_routes"
OUTLIER_THRESHOLDS_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM outlier_thresholds"
PROCESSED_ROUTES_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM processed_routes"

_AIRPORTS = ("(SELECT COUNT(DISTINCT c) FROM (SELECT AEROPORTO_DE_ORIGEM_SIGLA AS c FROM {t} "
             "UNION ALL SELECT AEROPORTO_DE_DESTINO_SIGLA FROM {t}))")

INGEST_RAW_SUMMARY_SQL = BASE_VIEWS_SQL + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS LINHAS, MIN(PERIODO) AS PERIODO_MIN, MAX(PERIODO) AS PERIODO_MAX,
  CAST(COUNT(DISTINCT EMPRESA_ID) + MAX(CASE WHEN EMPRESA_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS COMPANHIAS,
  CAST(COUNT(DISTINCT ROTA_DIRECIONAL) AS BIGINT) AS ROTAS,
  CAST(COUNT(DISTINCT AEROPORTO_DE_ORIGEM_SIGLA) AS BIGINT) AS ORIGENS,
  CAST(COUNT(DISTINCT AEROPORTO_DE_DESTINO_SIGLA) AS BIGINT) AS DESTINOS,
  CAST({_AIRPORTS.format(t="prepared_traffic")} AS BIGINT) AS AEROPORTOS,
  CAST(count_if(FLAG_UNIVERSO_MVP) AS BIGINT) AS LINHAS_UNIVERSO_MVP,
  CAST(count_if(FLAG_COMBUSTIVEL_NEGATIVO) AS BIGINT) AS LINHAS_COMBUSTIVEL_NEGATIVO
FROM prepared_traffic"""

_PER_MEASURE_SQL = ", ".join(
    f"CAST(count_if({m} IS NULL) AS BIGINT) AS {m}_NULOS, CAST(count_if({m} < 0) AS BIGINT) AS {m}_NEGATIVOS, "
    f"CAST(count_if({m} = 0) AS BIGINT) AS {m}_ZEROS" for m in MAIN_MEASURES)

INGEST_PROCESSED_SUMMARY_SQL = BASE_VIEWS_SQL + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS LINHAS_PROCESSADAS,
  CAST(COALESCE(SUM(QTD_REGISTROS_FONTE), 0) AS BIGINT) AS REGISTROS_RECONCILIADOS,
  CAST(COALESCE(MAX(QTD_REGISTROS_FONTE), 0) AS BIGINT) AS MAX_REGISTROS_POR_GRUPO,
  CAST(count_if(QTD_REGISTROS_FONTE > 1) AS BIGINT) AS GRUPOS_AGREGADOS,
  CAST(COUNT(DISTINCT EMPRESA_ID) + COALESCE(MAX(CASE WHEN EMPRESA_ID IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS COMPANHIAS,
  CAST(COUNT(DISTINCT ROTA_DIRECIONAL) AS BIGINT) AS ROTAS, MIN(PERIODO) AS PERIODO_MIN, MAX(PERIODO) AS PERIODO_MAX,
  CAST(count_if(FLAG_UNIVERSO_MVP) AS BIGINT) AS GRUPOS_MVP,
  CAST(count_if(FLAG_COMBUSTIVEL_NEGATIVO) AS BIGINT) AS GRUPOS_COMBUSTIVEL_NEGATIVO,
  CAST(count_if(FLAG_POSSIVEL_OUTLIER) AS BIGINT) AS GRUPOS_OUTLIER,
  CAST(count_if(AEROPORTO_DE_ORIGEM_SIGLA = AEROPORTO_DE_DESTINO_SIGLA) AS BIGINT) AS MESMO_AEROPORTO,
  CAST(count_if(AEROPORTO_DE_ORIGEM_SIGLA IS NULL OR AEROPORTO_DE_DESTINO_SIGLA IS NULL) AS BIGINT) AS CODIGO_AUSENTE,
  CAST(count_if(RPK > ASK) AS BIGINT) AS RPK_MAIOR_ASK,
  CAST(count_if(PASSAGEIROS_PAGOS > ASSENTOS) AS BIGINT) AS PASSAGEIROS_MAIOR_ASSENTOS,
  {_PER_MEASURE_SQL}
FROM processed_routes"""

RECONCILIATION_SQL = BASE_VIEWS_SQL + " UNION ALL ".join(
    f"SELECT '{m}' AS METRICA, CAST(COALESCE((SELECT SUM({m}) FROM prepared_traffic), 0) AS DECIMAL(38,0)) AS SOMA_FONTE, "
    f"CAST(COALESCE((SELECT SUM({m}) FROM processed_routes), 0) AS DECIMAL(38,0)) AS SOMA_PROCESSADA, "
    f"CAST(COALESCE((SELECT SUM({m}) FROM processed_routes), 0) - COALESCE((SELECT SUM({m}) FROM prepared_traffic), 0) "
    f"AS DECIMAL(38,0)) AS DIFERENCA" for m in MAIN_MEASURES)

CORE_GRAIN_SQL = BASE_VIEWS_SQL + """
, k AS (SELECT PERIODO, ROTA_DIRECIONAL, EMPRESA_ID, COUNT(*) AS n FROM processed_routes
        WHERE ROTA_DIRECIONAL IS NOT NULL GROUP BY ALL)
SELECT CAST(COUNT(*) AS BIGINT) AS CHAVES, CAST(count_if(n > 1) AS BIGINT) AS CHAVES_COM_MULTIPLAS_CATEGORIAS,
  CAST(MAX(n) AS BIGINT) AS MAX_CATEGORIAS_POR_CHAVE FROM k"""

OPERATION_CROSSTAB_SQL = BASE_VIEWS_SQL + """
SELECT NATUREZA, GRUPO_DE_VOO, CAST(COUNT(*) AS BIGINT) AS LINHAS,
  CAST(count_if(FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS) AS BIGINT) AS COM_EVIDENCIA_PASSAGEIROS,
  CAST(COALESCE(SUM(PASSAGEIROS_PAGOS), 0) AS BIGINT) AS PASSAGEIROS_PAGOS_SOMA
FROM prepared_traffic GROUP BY NATUREZA, GRUPO_DE_VOO"""

AMBIGUOUS_COMPANIES_SQL = BASE_VIEWS_SQL + """
, codes AS (SELECT EMPRESA_SIGLA FROM prepared_traffic WHERE EMPRESA_SIGLA IS NOT NULL GROUP BY 1
            HAVING COUNT(DISTINCT EMPRESA_NOME) >= 2)
SELECT EMPRESA_SIGLA, EMPRESA_NOME, CAST(COUNT(*) AS BIGINT) AS LINHAS, MIN(ANO) AS ANO_MIN, MAX(ANO) AS ANO_MAX,
  MIN(PERIODO) AS PERIODO_MIN, MAX(PERIODO) AS PERIODO_MAX
FROM prepared_traffic WHERE EMPRESA_SIGLA IN (SELECT EMPRESA_SIGLA FROM codes) GROUP BY 1, 2"""

NEGATIVE_FUEL_SQL = BASE_VIEWS_SQL + """
SELECT LINHA_DADOS + 2 AS LINHA_ARQUIVO, ANO, MES, EMPRESA_SIGLA, EMPRESA_NOME, AEROPORTO_DE_ORIGEM_SIGLA,
  AEROPORTO_DE_DESTINO_SIGLA, NATUREZA, GRUPO_DE_VOO, PASSAGEIROS_PAGOS, ASSENTOS, DECOLAGENS, ASK, RPK, COMBUSTIVEL_LITROS
FROM prepared_traffic WHERE FLAG_COMBUSTIVEL_NEGATIVO ORDER BY ANO, MES, EMPRESA_SIGLA, LINHA_ARQUIVO"""

AIRPORTS_DISTINCT_SQL = BASE_VIEWS_SQL + f"""
SELECT CAST({_AIRPORTS.format(t="processed_routes")} AS BIGINT) AS AEROPORTOS,
  CAST(COUNT(DISTINCT AEROPORTO_DE_ORIGEM_SIGLA) AS BIGINT) AS ORIGENS,
  CAST(COUNT(DISTINCT AEROPORTO_DE_DESTINO_SIGLA) AS BIGINT) AS DESTINOS FROM processed_routes"""

INGEST_RESULT_SQL = BASE_VIEWS_SQL + f"""
SELECT CAST((SELECT COUNT(*) FROM traffic_raw) AS BIGINT) AS LINHAS_BRUTAS,
  CAST((SELECT COUNT(*) FROM traffic_raw) AS BIGINT) AS LINHAS_UTILIZADAS, CAST(0 AS BIGINT) AS LINHAS_EXCLUIDAS,
  CAST(COUNT(*) AS BIGINT) AS LINHAS_AGREGADAS, MIN(PERIODO) AS PERIODO_MIN, MAX(PERIODO) AS PERIODO_MAX,
  CAST(COUNT(DISTINCT EMPRESA_ID) + MAX(CASE WHEN EMPRESA_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS COMPANHIAS,
  CAST({_AIRPORTS.format(t="prepared_traffic")} AS BIGINT) AS AEROPORTOS,
  CAST(COUNT(DISTINCT ROTA_DIRECIONAL) AS BIGINT) AS ROTAS
FROM processed_routes"""

DISTINCT_VALUES_SQL = BASE_VIEWS_SQL + """
SELECT DISTINCT GRUPO_DE_VOO AS VALOR FROM processed_routes WHERE GRUPO_DE_VOO IS NOT NULL ORDER BY VALOR"""
