"""Airport registries: the national aerodrome registry and the open worldwide list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import clean_with_null_markers

# Placeholder texts of the national registry that mean "no value".
REGISTRY_NULL_MARKERS = ["...", "N/I", "NULL"]
IATA_PATTERN = r"^[A-Z]{3}$"
_COORD = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

NATIONAL_COLUMNS = ["ICAO", "ANAC_IATA", "ANAC_NOME", "ANAC_MUNICIPIO", "ANAC_UF", "ANAC_PAIS",
                    "ANAC_LATITUDE", "ANAC_LONGITUDE"]
OPEN_COLUMNS = ["ICAO", "OA_IATA", "OA_NOME", "OA_MUNICIPIO", "OA_UF", "OA_PAIS", "OA_LATITUDE",
                "OA_LONGITUDE"]


def _clean(c: str) -> F.Column:
    return clean_with_null_markers(c, REGISTRY_NULL_MARKERS)


def _decimal_comma_coordinate(c: str) -> F.Column:
    text = F.regexp_replace(_clean(c), r"^([^,]*),", "$1.")
    return F.when(text.rlike(_COORD), text.try_cast("double"))


def registry_national_clean(registry: DataFrame) -> DataFrame:
    """Typed, cleaned attributes of the national registry keyed by upper-case ICAO.

    Every row is kept (a blank code gives a null key); literal quotes stay in names.
    """
    iata = _clean("SIGLA_IATA_AERODROMO")
    return registry.select(
        F.upper(_clean("SIGLA_ICAO_AERODROMO")).alias("ICAO"),
        F.when(iata.rlike(IATA_PATTERN), iata).alias("ANAC_IATA"),
        _clean("NOME_AERODROMO").alias("ANAC_NOME"),
        _clean("MUNICIPIO_AERODROMO").alias("ANAC_MUNICIPIO"),
        _clean("ESTADO_AERODROMO").alias("ANAC_UF"),
        _clean("PAIS_AERODROMO").alias("ANAC_PAIS"),
        _decimal_comma_coordinate("LATITUDE").alias("ANAC_LATITUDE"),
        _decimal_comma_coordinate("LONGITUDE").alias("ANAC_LONGITUDE"),
    )


def registry_open_clean(open_list: DataFrame) -> DataFrame:
    """Attributes of the open airport list for rows that carry an ICAO code."""
    iata = F.col("iata_code")
    return open_list.where(F.col("icao_code").isNotNull()).select(
        F.upper("icao_code").alias("ICAO"),
        F.when(iata.rlike(IATA_PATTERN), iata).alias("OA_IATA"),
        F.col("name").alias("OA_NOME"),
        F.col("municipality").alias("OA_MUNICIPIO"),
        F.substring_index("iso_region", "-", -1).alias("OA_UF"),
        F.col("iso_country").alias("OA_PAIS"),
        F.col("latitude_deg").cast("double").alias("OA_LATITUDE"),
        F.col("longitude_deg").cast("double").alias("OA_LONGITUDE"),
    )


def registry_key_duplicates(national: DataFrame, open_list: DataFrame) -> DataFrame:
    """ICAO codes on more than one row of either cleaned registry (null counts once)."""
    a = national.groupBy("ICAO").agg(F.count(F.lit(1)).alias("LINHAS")).where("LINHAS > 1") \
        .select(F.lit("ANAC_SIROS").alias("FONTE"), "ICAO", "LINHAS")
    b = open_list.groupBy("ICAO").agg(F.count(F.lit(1)).alias("LINHAS")).where("LINHAS > 1") \
        .select(F.lit("OURAIRPORTS").alias("FONTE"), "ICAO", "LINHAS")
    return a.unionByName(b)


# --- Reference SQL (DuckDB) ------------------------------------------------------------------

_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _sql_clean(c: str) -> str:
    s = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {s} IN ('', '...', 'N/I', 'NULL') THEN NULL ELSE {s} END"


def _sql_coord(c: str) -> str:
    t = f"regexp_replace({_sql_clean(c)}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


REGISTRY_NATIONAL_CLEAN_SQL = f"""
SELECT upper({_sql_clean("SIGLA_ICAO_AERODROMO")}) AS ICAO,
  CASE WHEN regexp_full_match({_sql_clean("SIGLA_IATA_AERODROMO")}, '[A-Z]{{3}}') THEN {_sql_clean("SIGLA_IATA_AERODROMO")} END AS ANAC_IATA,
  {_sql_clean("NOME_AERODROMO")} AS ANAC_NOME, {_sql_clean("MUNICIPIO_AERODROMO")} AS ANAC_MUNICIPIO,
  {_sql_clean("ESTADO_AERODROMO")} AS ANAC_UF, {_sql_clean("PAIS_AERODROMO")} AS ANAC_PAIS,
  {_sql_coord("LATITUDE")} AS ANAC_LATITUDE, {_sql_coord("LONGITUDE")} AS ANAC_LONGITUDE
FROM airport_registry"""

REGISTRY_OPEN_CLEAN_SQL = """
SELECT upper(icao_code) AS ICAO, CASE WHEN regexp_full_match(iata_code, '[A-Z]{3}') THEN iata_code END AS OA_IATA,
  name AS OA_NOME, municipality AS OA_MUNICIPIO, split_part(iso_region, '-', -1) AS OA_UF, iso_country AS OA_PAIS,
  CAST(latitude_deg AS DOUBLE) AS OA_LATITUDE, CAST(longitude_deg AS DOUBLE) AS OA_LONGITUDE
FROM airport_open_data WHERE icao_code IS NOT NULL"""

REGISTRY_KEY_DUPLICATES_SQL = f"""
SELECT 'ANAC_SIROS' AS FONTE, ICAO, CAST(COUNT(*) AS BIGINT) AS LINHAS FROM ({REGISTRY_NATIONAL_CLEAN_SQL}) GROUP BY ICAO HAVING COUNT(*) > 1
UNION ALL
SELECT 'OURAIRPORTS' AS FONTE, ICAO, CAST(COUNT(*) AS BIGINT) AS LINHAS FROM ({REGISTRY_OPEN_CLEAN_SQL}) GROUP BY ICAO HAVING COUNT(*) > 1"""
