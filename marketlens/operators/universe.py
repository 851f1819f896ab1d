"""Analysis-universe classification of processed rows and the product selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import any_true, count_distinct_with_null, count_true, zero_sum
from marketlens.operators.prepare import PREPARED_TRAFFIC_SQL
from marketlens.operators.routes import (
    AGGREGATED_ROUTES_SQL, OUTLIER_THRESHOLDS_SQL, PROCESSED_ROUTES_SQL,
)
from marketlens.schema import (
    ANOMALY_FLAGS, COMPANY, DESTINATION_CODE, DIMENSIONS, DOMESTIC_NATURE, HOME_COUNTRY,
    ORIGIN_CODE, PRODUCT_COLUMNS, REGULAR, ROUTE, SCOPE_DOMESTIC, SCOPE_INTERNATIONAL,
    SCOPE_OTHER, UNIVERSE_FLAGGED_COLUMNS,
)

HISTORY_FLAG = "FLAG_HISTORICO_PASSAGEIROS_ROTA_EMPRESA"


def regular_flight() -> F.Column:
    return F.coalesce(F.col("GRUPO_DE_VOO") == REGULAR, F.lit(False))


def geography_scope(origin_country: str = "AEROPORTO_DE_ORIGEM_PAIS",
                    destination_country: str = "AEROPORTO_DE_DESTINO_PAIS") -> F.Column:
    """Both ends in the home country / exactly one / anything else (a null country too)."""
    o = F.col(origin_country) == HOME_COUNTRY
    d = F.col(destination_country) == HOME_COUNTRY
    return (F.when(o & d, F.lit(SCOPE_DOMESTIC))
            .when(o != d, F.lit(SCOPE_INTERNATIONAL))
            .otherwise(F.lit(SCOPE_OTHER)))


def valid_route() -> F.Column:
    o, d = F.col(ORIGIN_CODE), F.col(DESTINATION_CODE)
    return F.coalesce(o.isNotNull() & d.isNotNull() & (o != d), F.lit(False))


def universe_history(processed: DataFrame) -> DataFrame:
    """Per (route, company) pair, whether a regular-flight row shows passenger evidence.

    Evidence in any month counts for every month of the pair. Null route or company is
    a pair value of its own here.
    """
    evidence = regular_flight() & F.coalesce(F.col("FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS"), F.lit(False))
    return processed.groupBy(ROUTE, COMPANY).agg(any_true(evidence).alias(HISTORY_FLAG))


def add_universe_flags(processed: DataFrame) -> DataFrame:
    """Geography scope, route-company history and the five universe flags, grain unchanged.

    The history is aggregated per pair and joined back on the pair (a null key does not
    match, so the flag is null there). The pair table is far smaller than the grain;
    adaptive execution broadcasts it when its measured size allows and otherwise splits
    skewed pairs in the sort-merge join.
    """
    history = universe_history(processed).where(
        F.col(ROUTE).isNotNull() & F.col(COMPANY).isNotNull())
    joined = processed.join(history, on=[ROUTE, COMPANY], how="left")
    r = regular_flight()
    h = F.coalesce(F.col(HISTORY_FLAG), F.lit(False))
    v = F.col("FLAG_ROTA_OD_VALIDA")
    scope = F.col("ESCOPO_GEOGRAFICO")
    flagged = joined.withColumns({
        "ESCOPO_GEOGRAFICO": geography_scope(),
        "FLAG_ROTA_OD_VALIDA": valid_route(),
    }).withColumns({
        "FLAG_REGULAR_PASSAGEIROS_HISTORICO": r & h,
        "FLAG_CANDIDATO_MVP_DOMESTICO": r & h & (scope == SCOPE_DOMESTIC)
        & (F.col("NATUREZA") == DOMESTIC_NATURE),
    }).withColumns({
        "FLAG_UNIVERSO_MVP_RECOMENDADO": F.col("FLAG_CANDIDATO_MVP_DOMESTICO") & v,
        "FLAG_UNIVERSO_REGULAR_COM_INTERNACIONAL": r & h & v & (scope != SCOPE_OTHER),
    })
    return flagged.select(*UNIVERSE_FLAGGED_COLUMNS)


def add_product_flags(flagged: DataFrame) -> DataFrame:
    """Product universe flag, recovered-row flag and the five anomaly flags."""
    v2 = F.col("FLAG_UNIVERSO_MVP_RECOMENDADO")
    passengers_positive = F.col("PASSAGEIROS_PAGOS") > 0
    out = flagged.withColumns({
        "FLAG_UNIVERSO_MVP_V2": v2,
        "FLAG_REGISTRO_RECUPERADO_MVP_V2": v2 & ~F.coalesce(F.col("FLAG_UNIVERSO_MVP"), F.lit(False)),
        "FLAG_RPK_MAIOR_ASK": F.coalesce(F.col("RPK") > F.col("ASK"), F.lit(False)),
        "FLAG_PASSAGEIROS_MAIOR_ASSENTOS": F.coalesce(
            F.col("PASSAGEIROS_PAGOS") > F.col("ASSENTOS"), F.lit(False)),
        "FLAG_ASK_ZERO_RPK_POSITIVO": F.coalesce((F.col("ASK") == 0) & (F.col("RPK") > 0), F.lit(False)),
        "FLAG_DECOLAGENS_ZERO_PASSAGEIROS_POSITIVOS": F.coalesce(
            (F.col("DECOLAGENS") == 0) & passengers_positive, F.lit(False)),
        "FLAG_ASSENTOS_ZERO_PASSAGEIROS_POSITIVOS": F.coalesce(
            (F.col("ASSENTOS") == 0) & passengers_positive, F.lit(False)),
    })
    return out.select(*PRODUCT_COLUMNS)


def select_product(product_flagged: DataFrame) -> DataFrame:
    """Rows of the recommended domestic universe (flag true; null and false dropped)."""
    return product_flagged.where(F.col("FLAG_UNIVERSO_MVP_V2"))


def any_anomaly() -> F.Column:
    expr = None
    for f in ANOMALY_FLAGS:
        term = F.coalesce(F.col(f), F.lit(False))
        expr = term if expr is None else (expr | term)
    return expr


def year_coverage(rows: DataFrame) -> DataFrame:
    """Per year, months present, first and last month, completeness and the latest
    complete year (same value on every row)."""
    per_year = rows.groupBy("ANO").agg(
        F.count_distinct("MES").cast("bigint").alias("MESES_DISPONIVEIS"),
        F.min("MES").alias("PRIMEIRO_MES_DISPONIVEL"),
        F.max("MES").alias("ULTIMO_MES_DISPONIVEL"),
    )
    complete = F.coalesce(
        (F.col("MESES_DISPONIVEIS") == 12) & (F.col("PRIMEIRO_MES_DISPONIVEL") == 1)
        & (F.col("ULTIMO_MES_DISPONIVEL") == 12), F.lit(False))
    per_year = per_year.withColumns({"ANO_COMPLETO": complete, "ANO_PARCIAL": ~complete})
    latest = per_year.agg(F.max(F.when(F.col("ANO_COMPLETO"), F.col("ANO"))).alias("ULTIMO_ANO_COMPLETO"))
    return per_year.crossJoin(F.broadcast(latest))


UNIVERSES = [
    ("CANDIDATO_DOMESTICO_ANTES_DA_VALIDACAO_OD", "FLAG_CANDIDATO_MVP_DOMESTICO"),
    ("MVP_DOMESTICO_RECOMENDADO", "FLAG_UNIVERSO_MVP_RECOMENDADO"),
    ("REGULAR_PASSAGEIROS_INCLUINDO_INTERNACIONAL", "FLAG_UNIVERSO_REGULAR_COM_INTERNACIONAL"),
]


def universe_summary(flagged: DataFrame) -> DataFrame:
    """Rows, passengers, routes, companies, airports and period range per universe.

    One pass: each row is tagged with the universes it belongs to (explode of at most
    three labels), then grouped by label. A final outer join to the label list keeps
    empty universes with zero counts.
    """
    labels = F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in UNIVERSES])
    tagged = flagged.select(
        F.explode(labels).alias("UNIVERSO"), "PASSAGEIROS_PAGOS", ROUTE, COMPANY, "PERIODO",
        ORIGIN_CODE, DESTINATION_CODE,
    ).where(F.col("UNIVERSO").isNotNull())
    main = tagged.groupBy("UNIVERSO").agg(
        F.count(F.lit(1)).alias("REGISTROS"),
        zero_sum("PASSAGEIROS_PAGOS").cast("bigint").alias("PASSAGEIROS_PAGOS"),
        F.count_distinct(ROUTE).cast("bigint").alias("ROTAS"),
        count_distinct_with_null(COMPANY).alias("COMPANHIAS"),
        F.min("PERIODO").alias("PERIODO_MIN"),
        F.max("PERIODO").alias("PERIODO_MAX"),
    )
    airports = tagged.select("UNIVERSO", F.explode(F.array(ORIGIN_CODE, DESTINATION_CODE)).alias("C")) \
        .groupBy("UNIVERSO").agg(F.count_distinct("C").cast("bigint").alias("AEROPORTOS"))
    spark = flagged.sparkSession
    names = spark.createDataFrame([(n,) for n, _ in UNIVERSES], "UNIVERSO string")
    out = names.join(main, "UNIVERSO", "left").join(airports, "UNIVERSO", "left")
    return out.select(
        "UNIVERSO",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["REGISTROS", "PASSAGEIROS_PAGOS", "ROTAS", "COMPANHIAS", "AEROPORTOS"]],
        "PERIODO_MIN", "PERIODO_MAX",
    ).select("UNIVERSO", "REGISTROS", "PASSAGEIROS_PAGOS", "ROTAS", "COMPANHIAS", "AEROPORTOS",
             "PERIODO_MIN", "PERIODO_MAX")


def flag_audit(flagged: DataFrame) -> DataFrame:
    """Stored row-level flags against their recomputation, and history-recovered months."""
    r = regular_flight()
    u = r & F.col("FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS")
    evidence_false = F.col("FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS") == F.lit(False)
    cand = F.col("FLAG_CANDIDATO_MVP_DOMESTICO")
    return flagged.agg(
        count_true(F.col("FLAG_VOO_REGULAR") != r).alias("ERROS_FLAG_REGULAR"),
        count_true(F.col("FLAG_UNIVERSO_MVP") != u).alias("ERROS_FLAG_UNIVERSO"),
        count_true(F.col("FLAG_UNIVERSO_MVP")).alias("REGISTROS_FLAG_ATUAL"),
        count_true(cand & evidence_false).alias("MESES_RECUPERADOS_PELO_HISTORICO_CANDIDATO"),
        count_true(F.col("FLAG_UNIVERSO_MVP_RECOMENDADO") & evidence_false)
        .alias("MESES_RECUPERADOS_PELO_HISTORICO_MVP"),
        count_true(cand & evidence_false & (F.col("DECOLAGENS") > 0)).alias("MESES_RECUPERADOS_COM_DECOLAGENS"),
    )


def flag_matrix(product_flagged: DataFrame) -> DataFrame:
    """Two-by-two count of the product flag against the old row-level flag."""
    return product_flagged.groupBy(
        F.coalesce(F.col("FLAG_UNIVERSO_MVP_V2"), F.lit(False)).alias("FLAG_UNIVERSO_MVP_V2"),
        F.coalesce(F.col("FLAG_UNIVERSO_MVP"), F.lit(False)).alias("FLAG_UNIVERSO_MVP"),
    ).agg(F.count(F.lit(1)).alias("REGISTROS"))


def _sorted_values_null_first(c: str) -> F.Column:
    values = F.array_sort(F.collect_set(F.col(c)))
    has_null = F.max(F.col(c).isNull().cast("int")) == 1
    return F.when(has_null, F.concat(F.array(F.lit(None).cast("string")), values)).otherwise(values)


def grain_key() -> F.Column:
    """The 20 grain columns as one value (nulls equal to each other)."""
    return F.struct(*[F.col(c) for c in DIMENSIONS])


def product_summary(product: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Headline counts of the product table.

    ``keys`` are its :func:`grain_duplicates`, if they are known. They are counted apart from the other
    distinct values, which would copy every row's key once for each of them.
    """
    main = product.agg(
        F.count(F.lit(1)).alias("REGISTROS"),
        count_distinct_with_null(ROUTE).alias("ROTAS"),
        count_distinct_with_null(COMPANY).alias("COMPANHIAS"),
        F.min("PERIODO").alias("PERIODO_MIN"),
        F.max("PERIODO").alias("PERIODO_MAX"),
        count_true("FLAG_REGISTRO_RECUPERADO_MVP_V2").alias("RECUPERADOS"),
        count_true("FLAG_UNIVERSO_MVP").alias("FLAG_ANTIGA_VERDADEIRA"),
        _sorted_values_null_first("GRUPO_DE_VOO").alias("GRUPOS_DE_VOO"),
        _sorted_values_null_first("NATUREZA").alias("NATUREZAS"),
    )
    airports = product.select(F.explode(F.array(ORIGIN_CODE, DESTINATION_CODE)).alias("C")).agg(
        count_distinct_with_null("C").alias("AEROPORTOS"))
    keys = grain_duplicates(product) if keys is None else keys
    return main.crossJoin(airports).crossJoin(keys.select(F.col("DUPLICADOS").alias("DUPLICADOS_GRAO"))).select(
        "REGISTROS", "ROTAS", "AEROPORTOS", "COMPANHIAS", "PERIODO_MIN", "PERIODO_MAX",
        "RECUPERADOS", "FLAG_ANTIGA_VERDADEIRA",
        "DUPLICADOS_GRAO", "GRUPOS_DE_VOO", "NATUREZAS",
    )


def grain_duplicates(processed: DataFrame) -> DataFrame:
    """Rows, distinct grain keys and their difference (the grain gate expects 0)."""
    return processed.agg(
        F.count(F.lit(1)).alias("REGISTROS"),
        F.count_distinct(grain_key()).cast("bigint").alias("CHAVES_DISTINTAS"),
    ).withColumn("DUPLICADOS", (F.col("REGISTROS") - F.col("CHAVES_DISTINTAS")).cast("bigint"))


def ytd_universe(flagged: DataFrame) -> DataFrame:
    """Year-to-date passengers of the recommended universe, latest year vs the one before.

    Y is the greatest year of all processed rows and M its greatest month; both come
    from a one-row aggregate joined to the sums, so no value passes through the driver.
    """
    y = flagged.agg(F.max("ANO").alias("Y"))
    m = flagged.join(F.broadcast(y), F.col("ANO") == F.col("Y")).agg(F.max("MES").alias("M"))
    bounds = y.crossJoin(m)
    rec = flagged.where(F.col("FLAG_UNIVERSO_MVP_RECOMENDADO")).crossJoin(F.broadcast(bounds))
    sums = rec.agg(
        zero_sum(F.when((F.col("ANO") == F.col("Y")) & (F.col("MES") <= F.col("M")),
                        F.col("PASSAGEIROS_PAGOS"))).alias("CUR"),
        zero_sum(F.when((F.col("ANO") == F.col("Y") - 1) & (F.col("MES") <= F.col("M")),
                        F.col("PASSAGEIROS_PAGOS"))).alias("PREV"),
    )
    out = bounds.crossJoin(sums)
    return out.select(
        F.col("Y").alias("ANO_ATUAL"), (F.col("Y") - 1).alias("ANO_ANTERIOR"),
        F.col("M").alias("MES_FINAL"),
        F.col("CUR").cast("bigint").alias("PASSAGEIROS_ATUAL"),
        F.col("PREV").cast("bigint").alias("PASSAGEIROS_ANTERIOR"),
        F.when(F.col("PREV") != 0, (F.col("CUR") / F.col("PREV") - 1) * 100).alias("CRESCIMENTO_PCT"),
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------------

# Universe flags over the processed table (view processed_routes).
UNIVERSE_FLAGS_SQL = f"""
SELECT p.*,
  CASE WHEN AEROPORTO_DE_ORIGEM_PAIS = 'BRASIL' AND AEROPORTO_DE_DESTINO_PAIS = 'BRASIL' THEN 'DOMESTICA_BRASILEIRA'
       WHEN (AEROPORTO_DE_ORIGEM_PAIS = 'BRASIL') <> (AEROPORTO_DE_DESTINO_PAIS = 'BRASIL') THEN 'INTERNACIONAL_ENVOLVE_BRASIL'
       ELSE 'DEMAIS_CASOS' END AS ESCOPO_GEOGRAFICO,
  h.{HISTORY_FLAG},
  COALESCE({ORIGIN_CODE} IS NOT NULL AND {DESTINATION_CODE} IS NOT NULL AND {ORIGIN_CODE} <> {DESTINATION_CODE}, false) AS FLAG_ROTA_OD_VALIDA
FROM processed_routes p
LEFT JOIN (SELECT {ROUTE}, {COMPANY},
             COALESCE(bool_or(COALESCE(GRUPO_DE_VOO = 'REGULAR', false) AND COALESCE(FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS, false)), false) AS {HISTORY_FLAG}
           FROM processed_routes GROUP BY ALL) h
  ON p.{ROUTE} = h.{ROUTE} AND p.{COMPANY} = h.{COMPANY}
"""

UNIVERSE_HISTORY_SQL = f"""
SELECT {ROUTE}, {COMPANY},
  COALESCE(bool_or(COALESCE(GRUPO_DE_VOO = 'REGULAR', false) AND COALESCE(FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS, false)), false) AS {HISTORY_FLAG}
FROM processed_routes GROUP BY ALL
"""

_R = "COALESCE(GRUPO_DE_VOO = 'REGULAR', false)"
_H = f"COALESCE({HISTORY_FLAG}, false)"

# The five universe flags on top of UNIVERSE_FLAGS_SQL's columns (view universe_base).
UNIVERSE_FLAGGED_SQL = f"""
SELECT b.*,
  {_R} AND {_H} AS FLAG_REGULAR_PASSAGEIROS_HISTORICO,
  {_R} AND {_H} AND ESCOPO_GEOGRAFICO = 'DOMESTICA_BRASILEIRA' AND NATUREZA = 'DOMÉSTICA' AS FLAG_CANDIDATO_MVP_DOMESTICO,
  ({_R} AND {_H} AND ESCOPO_GEOGRAFICO = 'DOMESTICA_BRASILEIRA' AND NATUREZA = 'DOMÉSTICA') AND FLAG_ROTA_OD_VALIDA AS FLAG_UNIVERSO_MVP_RECOMENDADO,
  {_R} AND {_H} AND FLAG_ROTA_OD_VALIDA AND ESCOPO_GEOGRAFICO <> 'DEMAIS_CASOS' AS FLAG_UNIVERSO_REGULAR_COM_INTERNACIONAL
FROM universe_base b
"""

# Product flags on the universe-flagged rows (view universe_flags).
PRODUCT_FLAGS_SQL = """
SELECT u.*,
  FLAG_UNIVERSO_MVP_RECOMENDADO AS FLAG_UNIVERSO_MVP_V2,
  FLAG_UNIVERSO_MVP_RECOMENDADO AND NOT COALESCE(FLAG_UNIVERSO_MVP, false) AS FLAG_REGISTRO_RECUPERADO_MVP_V2,
  COALESCE(RPK > ASK, false) AS FLAG_RPK_MAIOR_ASK,
  COALESCE(PASSAGEIROS_PAGOS > ASSENTOS, false) AS FLAG_PASSAGEIROS_MAIOR_ASSENTOS,
  COALESCE(ASK = 0 AND RPK > 0, false) AS FLAG_ASK_ZERO_RPK_POSITIVO,
  COALESCE(DECOLAGENS = 0 AND PASSAGEIROS_PAGOS > 0, false) AS FLAG_DECOLAGENS_ZERO_PASSAGEIROS_POSITIVOS,
  COALESCE(ASSENTOS = 0 AND PASSAGEIROS_PAGOS > 0, false) AS FLAG_ASSENTOS_ZERO_PASSAGEIROS_POSITIVOS
FROM universe_flags u
"""


# --- Reference SQL of the whole chain, and of the universe queries ------------------------


# Views of the chain from traffic_raw to the product, plus the default parameters: the
# reference route with the most product rows, the latest window, the report window.
BASE_VIEWS_SQL = f"""
WITH prepared_traffic AS ({PREPARED_TRAFFIC_SQL}),
aggregated_routes AS ({AGGREGATED_ROUTES_SQL}),
outlier_thresholds AS ({OUTLIER_THRESHOLDS_SQL}),
processed_routes AS ({PROCESSED_ROUTES_SQL}),
universe_base AS ({UNIVERSE_FLAGS_SQL}),
universe_flags AS ({UNIVERSE_FLAGGED_SQL}),
product_flagged AS ({PRODUCT_FLAGS_SQL}),
product AS (SELECT * FROM product_flagged WHERE FLAG_UNIVERSO_MVP_V2),
ref_route AS (
  SELECT w.ICAO_ORIGEM AS o, w.ICAO_DESTINO AS d
  FROM watch_routes w LEFT JOIN (SELECT ROTA_DIRECIONAL, COUNT(*) AS n FROM product GROUP BY 1) c
    ON c.ROTA_DIRECIONAL = w.ICAO_ORIGEM || '>' || w.ICAO_DESTINO
  ORDER BY COALESCE(n, 0) DESC, w.ROTA_IATA LIMIT 1),
latest_window AS (
  SELECT y, (SELECT MAX(MES) FROM product WHERE ANO = y AND PERIODO IS NOT NULL) AS m
  FROM (SELECT MAX(ANO) AS y FROM product WHERE PERIODO IS NOT NULL)),
route_last AS (
  SELECT COALESCE((SELECT MAX(PERIODO) FROM product, ref_route
                   WHERE AEROPORTO_DE_ORIGEM_SIGLA = o AND AEROPORTO_DE_DESTINO_SIGLA = d),
                  (SELECT MAX(PERIODO) FROM product)) AS last),
report_window AS (SELECT make_date(year(last) - 2, 1, 1) AS s, last AS e FROM route_last)
"""

UNIVERSE_HISTORY_ORACLE_SQL = BASE_VIEWS_SQL + """
SELECT ROTA_DIRECIONAL, EMPRESA_ID,
  COALESCE(bool_or(COALESCE(GRUPO_DE_VOO = 'REGULAR', false) AND COALESCE(FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS, false)), false)
    AS FLAG_HISTORICO_PASSAGEIROS_ROTA_EMPRESA
FROM processed_routes GROUP BY ALL"""

UNIVERSE_FLAGS_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM universe_flags"
PRODUCT_FLAGS_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM product_flagged"
PRODUCT_ORACLE_SQL = BASE_VIEWS_SQL + "SELECT * FROM product"

YEAR_COVERAGE_SQL = BASE_VIEWS_SQL + """
, y AS (SELECT ANO, CAST(COUNT(DISTINCT MES) AS BIGINT) AS MESES_DISPONIVEIS, MIN(MES) AS PRIMEIRO_MES_DISPONIVEL,
         MAX(MES) AS ULTIMO_MES_DISPONIVEL FROM product GROUP BY ANO),
c AS (SELECT *, COALESCE(MESES_DISPONIVEIS = 12 AND PRIMEIRO_MES_DISPONIVEL = 1 AND ULTIMO_MES_DISPONIVEL = 12, false) AS ANO_COMPLETO FROM y)
SELECT *, NOT ANO_COMPLETO AS ANO_PARCIAL, (SELECT MAX(ANO) FROM c WHERE ANO_COMPLETO) AS ULTIMO_ANO_COMPLETO FROM c"""

UNIVERSE_SUMMARY_SQL = BASE_VIEWS_SQL + """
, u(UNIVERSO, F) AS (VALUES ('CANDIDATO_DOMESTICO_ANTES_DA_VALIDACAO_OD', 1), ('MVP_DOMESTICO_RECOMENDADO', 2),
                            ('REGULAR_PASSAGEIROS_INCLUINDO_INTERNACIONAL', 3)),
t AS (SELECT u.UNIVERSO, f.* FROM universe_flags f JOIN u ON
        (u.F = 1 AND f.FLAG_CANDIDATO_MVP_DOMESTICO) OR (u.F = 2 AND f.FLAG_UNIVERSO_MVP_RECOMENDADO)
        OR (u.F = 3 AND f.FLAG_UNIVERSO_REGULAR_COM_INTERNACIONAL))
SELECT u.UNIVERSO,
  CAST((SELECT COUNT(*) FROM t WHERE t.UNIVERSO = u.UNIVERSO) AS BIGINT) AS REGISTROS,
  CAST(COALESCE((SELECT SUM(PASSAGEIROS_PAGOS) FROM t WHERE t.UNIVERSO = u.UNIVERSO), 0) AS BIGINT) AS PASSAGEIROS_PAGOS,
  CAST((SELECT COUNT(DISTINCT ROTA_DIRECIONAL) FROM t WHERE t.UNIVERSO = u.UNIVERSO) AS BIGINT) AS ROTAS,
  CAST((SELECT COUNT(DISTINCT EMPRESA_ID) + MAX(CASE WHEN EMPRESA_ID IS NULL THEN 1 ELSE 0 END) FROM t WHERE t.UNIVERSO = u.UNIVERSO) AS BIGINT) AS COMPANHIAS,
  CAST((SELECT COUNT(DISTINCT c) FROM (SELECT AEROPORTO_DE_ORIGEM_SIGLA AS c FROM t WHERE t.UNIVERSO = u.UNIVERSO
        UNION ALL SELECT AEROPORTO_DE_DESTINO_SIGLA FROM t WHERE t.UNIVERSO = u.UNIVERSO)) AS BIGINT) AS AEROPORTOS,
  (SELECT MIN(PERIODO) FROM t WHERE t.UNIVERSO = u.UNIVERSO) AS PERIODO_MIN,
  (SELECT MAX(PERIODO) FROM t WHERE t.UNIVERSO = u.UNIVERSO) AS PERIODO_MAX
FROM u"""

FLAG_AUDIT_SQL = BASE_VIEWS_SQL + """
SELECT
  CAST(count_if(FLAG_VOO_REGULAR <> COALESCE(GRUPO_DE_VOO = 'REGULAR', false)) AS BIGINT) AS ERROS_FLAG_REGULAR,
  CAST(count_if(FLAG_UNIVERSO_MVP <> (COALESCE(GRUPO_DE_VOO = 'REGULAR', false) AND FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS)) AS BIGINT) AS ERROS_FLAG_UNIVERSO,
  CAST(count_if(FLAG_UNIVERSO_MVP) AS BIGINT) AS REGISTROS_FLAG_ATUAL,
  CAST(count_if(FLAG_CANDIDATO_MVP_DOMESTICO AND FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS = false) AS BIGINT) AS MESES_RECUPERADOS_PELO_HISTORICO_CANDIDATO,
  CAST(count_if(FLAG_UNIVERSO_MVP_RECOMENDADO AND FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS = false) AS BIGINT) AS MESES_RECUPERADOS_PELO_HISTORICO_MVP,
  CAST(count_if(FLAG_CANDIDATO_MVP_DOMESTICO AND FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS = false AND DECOLAGENS > 0) AS BIGINT) AS MESES_RECUPERADOS_COM_DECOLAGENS
FROM universe_flags"""

FLAG_MATRIX_SQL = BASE_VIEWS_SQL + """
SELECT COALESCE(FLAG_UNIVERSO_MVP_V2, false) AS FLAG_UNIVERSO_MVP_V2, COALESCE(FLAG_UNIVERSO_MVP, false) AS FLAG_UNIVERSO_MVP,
  CAST(COUNT(*) AS BIGINT) AS REGISTROS FROM product_flagged GROUP BY 1, 2"""

_DIMS_SQL = ", ".join(DIMENSIONS)

PRODUCT_SUMMARY_SQL = BASE_VIEWS_SQL + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS REGISTROS,
  CAST(COUNT(DISTINCT ROTA_DIRECIONAL) + MAX(CASE WHEN ROTA_DIRECIONAL IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ROTAS,
  CAST((SELECT COUNT(DISTINCT c) + MAX(CASE WHEN c IS NULL THEN 1 ELSE 0 END) FROM (
      SELECT AEROPORTO_DE_ORIGEM_SIGLA AS c FROM product UNION ALL SELECT AEROPORTO_DE_DESTINO_SIGLA FROM product)) AS BIGINT) AS AEROPORTOS,
  CAST(COUNT(DISTINCT EMPRESA_ID) + MAX(CASE WHEN EMPRESA_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS COMPANHIAS,
  MIN(PERIODO) AS PERIODO_MIN, MAX(PERIODO) AS PERIODO_MAX,
  CAST(count_if(FLAG_REGISTRO_RECUPERADO_MVP_V2) AS BIGINT) AS RECUPERADOS,
  CAST(count_if(FLAG_UNIVERSO_MVP) AS BIGINT) AS FLAG_ANTIGA_VERDADEIRA,
  CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_DIMS_SQL} FROM product)) AS BIGINT) AS DUPLICADOS_GRAO,
  (SELECT list(g ORDER BY g NULLS FIRST) FROM (SELECT DISTINCT GRUPO_DE_VOO AS g FROM product)) AS GRUPOS_DE_VOO,
  (SELECT list(g ORDER BY g NULLS FIRST) FROM (SELECT DISTINCT NATUREZA AS g FROM product)) AS NATUREZAS
FROM product"""

GRAIN_DUPLICATES_SQL = BASE_VIEWS_SQL + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS REGISTROS,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {_DIMS_SQL} FROM processed_routes)) AS BIGINT) AS CHAVES_DISTINTAS,
  CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_DIMS_SQL} FROM processed_routes)) AS BIGINT) AS DUPLICADOS
FROM processed_routes"""

YTD_UNIVERSE_SQL = BASE_VIEWS_SQL + """
, b AS (SELECT y, (SELECT MAX(MES) FROM universe_flags WHERE ANO = y) AS m FROM (SELECT MAX(ANO) AS y FROM universe_flags)),
s AS (SELECT
   COALESCE(SUM(CASE WHEN ANO = y AND MES <= m THEN PASSAGEIROS_PAGOS END), 0) AS cur,
   COALESCE(SUM(CASE WHEN ANO = y - 1 AND MES <= m THEN PASSAGEIROS_PAGOS END), 0) AS prev
 FROM universe_flags, b WHERE FLAG_UNIVERSO_MVP_RECOMENDADO)
SELECT y AS ANO_ATUAL, y - 1 AS ANO_ANTERIOR, m AS MES_FINAL, CAST(cur AS BIGINT) AS PASSAGEIROS_ATUAL,
  CAST(prev AS BIGINT) AS PASSAGEIROS_ANTERIOR,
  CASE WHEN prev <> 0 THEN (cur / prev - 1) * 100 END AS CRESCIMENTO_PCT
FROM b, s"""
