"""Typing, keying and flagging of the raw traffic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import month_start, parse_decimal_comma, parse_integer
from marketlens.functions.text import clean_text
from marketlens.schema import (
    DECIMAL_COMMA_COLUMNS, DESTINATION_CODE, INTEGER_COLUMNS, ORIGIN_CODE, PREPARED_COLUMNS,
    RECORD_NUMBER, REGULAR, TEXT_COLUMNS,
)

# Measures whose positive value shows that passengers were carried (null counts as 0).
PASSENGER_EVIDENCE_MEASURES = ["PASSAGEIROS_PAGOS", "PASSAGEIROS_GRATIS", "ASSENTOS", "ASK", "RPK"]


def prepare_traffic(raw: DataFrame) -> DataFrame:
    """Type, key and flag every record; nothing is dropped or merged.

    Text is stripped of Unicode whitespace (empty -> null), integers are read strictly,
    hours use the published decimal comma, and the month, company and directional route
    keys are built null-propagating. The four flags are never null.
    """
    cleaned = raw.select(
        F.col(RECORD_NUMBER).cast("bigint").alias(RECORD_NUMBER),
        *[clean_text(c).alias(c) for c in TEXT_COLUMNS + INTEGER_COLUMNS + DECIMAL_COMMA_COLUMNS],
    )
    typed = cleaned.select(
        RECORD_NUMBER, *TEXT_COLUMNS,
        *[parse_integer(c, cleaned=True).alias(c) for c in INTEGER_COLUMNS],
        *[parse_decimal_comma(c, cleaned=True).alias(c) for c in DECIMAL_COMMA_COLUMNS],
    )
    evidence = None
    for measure in PASSENGER_EVIDENCE_MEASURES:
        term = F.coalesce(F.col(measure), F.lit(0)) > 0
        evidence = term if evidence is None else (evidence | term)
    regular = F.coalesce(F.col("GRUPO_DE_VOO") == REGULAR, F.lit(False))
    keyed = typed.withColumns({
        "PERIODO": month_start("ANO", "MES"),
        "EMPRESA_ID": F.concat(F.col("EMPRESA_SIGLA"), F.lit("|"), F.col("EMPRESA_NOME")),
        "ROTA_DIRECIONAL": F.concat(F.col(ORIGIN_CODE), F.lit(">"), F.col(DESTINATION_CODE)),
        "FLAG_VOO_REGULAR": regular,
        "FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS": evidence,
        "FLAG_COMBUSTIVEL_NEGATIVO": F.coalesce(F.col("COMBUSTIVEL_LITROS") < 0, F.lit(False)),
    })
    keyed = keyed.withColumn(
        "FLAG_UNIVERSO_MVP", F.col("FLAG_VOO_REGULAR") & F.col("FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS"))
    return keyed.select(*PREPARED_COLUMNS)


# --- Reference SQL (DuckDB) over the input table traffic_raw -------------------------

# Unicode White_Space for RE2: \s covers ASCII, the rest is listed.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _sql_clean(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _sql_int(c: str) -> str:
    cleaned = _sql_clean(c)
    return (f"CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+') "
            f"THEN TRY_CAST({cleaned} AS BIGINT) END")


def _sql_hours(c: str) -> str:
    norm = f"replace(replace({_sql_clean(c)}, '.', ''), ',', '.')"
    return (f"CASE WHEN regexp_full_match({norm}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({norm} AS DOUBLE) END")


_TYPED_SELECT = ",\n  ".join(
    [f"CAST({RECORD_NUMBER} AS BIGINT) AS {RECORD_NUMBER}"]
    + [f"{_sql_clean(c)} AS {c}" for c in TEXT_COLUMNS]
    + [f"{_sql_int(c)} AS {c}" for c in INTEGER_COLUMNS]
    + [f"{_sql_hours(c)} AS {c}" for c in DECIMAL_COMMA_COLUMNS]
)
_EVIDENCE_SQL = " OR ".join(f"COALESCE({m}, 0) > 0" for m in PASSENGER_EVIDENCE_MEASURES)

# Typed, keyed and flagged traffic records (one row per extract record).
PREPARED_TRAFFIC_SQL = f"""
SELECT t.*,
  CASE WHEN ANO BETWEEN 1 AND 9999 AND MES BETWEEN 1 AND 12
       THEN make_date(CAST(ANO AS INT), CAST(MES AS INT), 1) END AS PERIODO,
  EMPRESA_SIGLA || '|' || EMPRESA_NOME AS EMPRESA_ID,
  {ORIGIN_CODE} || '>' || {DESTINATION_CODE} AS ROTA_DIRECIONAL,
  COALESCE(GRUPO_DE_VOO = 'REGULAR', false) AS FLAG_VOO_REGULAR,
  ({_EVIDENCE_SQL}) AS FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS,
  COALESCE(GRUPO_DE_VOO = 'REGULAR', false) AND ({_EVIDENCE_SQL}) AS FLAG_UNIVERSO_MVP,
  COALESCE(COMBUSTIVEL_LITROS < 0, false) AS FLAG_COMBUSTIVEL_NEGATIVO
FROM (SELECT
  {_TYPED_SELECT}
FROM traffic_raw) t
"""
