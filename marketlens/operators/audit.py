"""Profile of the raw extract before any processing: completeness, numbers, periods,
entities, duplicates and code-to-name conflicts. Each profile is one pass over the
columns it needs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import UNICODE_WHITESPACE, clean_text, record_digest, strip_unicode
from marketlens.schema import RAW_TEXT_COLUMNS, RECORD_NUMBER

REPLACEMENT_CHAR = "�"
PCT_DECIMALS = 4
NUMERIC_MIN_PCT = 80
NUMBER_AS_TEXT_PCT = 95
MONTH_VALUES_LIMIT = 100

# Entities counted by distinct trimmed code: label -> column.
ENTITIES = [
    ("empresas", "EMPRESA_SIGLA"),
    ("aeroportos_origem", "AEROPORTO_DE_ORIGEM_SIGLA"),
    ("aeroportos_destino", "AEROPORTO_DE_DESTINO_SIGLA"),
]
# Code/name pairs checked for conflicting names: label -> (code column, name column).
NAME_PAIRS = [
    ("aeroporto_origem", "AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_ORIGEM_NOME"),
    ("aeroporto_destino", "AEROPORTO_DE_DESTINO_SIGLA", "AEROPORTO_DE_DESTINO_NOME"),
    ("empresa", "EMPRESA_SIGLA", "EMPRESA_NOME"),
]
CONFLICTS_PER_PAIR = 20
EXAMPLES_PER_KEY = 8
# Separators tried when detecting the delimited file's dialect, in order of preference.
SEPARATOR_CANDIDATES = [";", ",", "\t", "|"]
DIALECT_LINES = 50
# Texts read as null when inferring column types.
INFERENCE_NULL_MARKERS = ["", "NULL", "null", "NA", "N/A"]


# Forms of values. As in Spark, a line break at the end doesn't keep a text from being a number.
_EDGES = f"^[{UNICODE_WHITESPACE}]+|[{UNICODE_WHITESPACE}]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_WHOLE_LINE = "^[+-]?[0-9]+(\r?\n|\r)?$"
_DECIMAL_LINE = _DECIMAL + "(\r?\n|[\r\u0085\u2028\u2029])?$"
_BOOLEAN = "^([tT][rR][uU][eE]|[fF][aA][lL][sS][eE])$"

_PROFILE_COUNTS = ["LINHAS", "AUSENTES", "SUBSTITUICOES", "PARSEAVEIS", "NEGATIVOS", "COM_VIRGULA", "COM_PONTO", "VALORES"]


def column_profile(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """All counts of the profiles by column, taken in one pass over the records.

    Per column: records, missing values, values with U+FFFD, numbers among them with their range,
    values with a comma or a dot, and the kinds of values (see :func:`audit_inferred_types`). The row
    without a column name stands for whole records: its missing ones lack at least one value.

    A number has a decimal point; only when a ',' is present are dots thousands marks and the ','
    the decimal point ('1.234,5' -> 1234.5, '1.234' -> 1.234). Each batch looks at a value once,
    however often it occurs there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            incomplete, rows = np.zeros(batch.num_rows, bool), []
            for name, column in zip(columns, batch.columns, strict=True):
                coded = column.dictionary_encode()
                values, place = coded.dictionary, np.asarray(coded.indices.fill_null(-1))
                times = np.bincount(place[place >= 0], minlength=len(values))

                def matches(pattern: str, texts: pa.Array = values) -> np.ndarray:
                    return np.asarray(pc.match_substring_regex(texts, pattern), bool)

                comma, dot, replaced = (np.asarray(pc.match_substring(values, c), bool) for c in (",", ".", REPLACEMENT_CHAR))

                text = pc.replace_substring_regex(values, _EDGES, "")
                blank = np.append(np.asarray(pc.binary_length(text)) == 0, True)  # the last is for nulls
                incomplete |= blank[place]
                if comma.any():
                    text = pc.if_else(pa.array(comma), pc.replace_substring(pc.replace_substring(text, ".", ""), ",", "."), text)
                is_number = matches(_DECIMAL + "$", text)
                numbers = text.filter(pa.array(is_number)).to_numpy(zero_copy_only=False).astype(float)

                present = ~np.asarray(pc.is_in(values, pa.array(INFERENCE_NULL_MARKERS, values.type)), bool)
                whole = matches(_WHOLE_LINE)
                for i in np.flatnonzero(whole & (np.asarray(pc.binary_length(values)) >= 19)):
                    whole[i] = -2**63 <= int(values[i].as_py()) < 2**63
                kinds = np.select([~present, whole, matches(_DECIMAL_LINE), matches(_BOOLEAN)], [0, 1, 2, 4], 8)
                rows.append((
                    name, batch.num_rows, blank[place].sum(), times[replaced].sum(), times[is_number].sum(),
                    times[is_number][numbers < 0].sum(), times[comma].sum(), times[dot].sum(), times[present].sum(),
                    numbers.min() if len(numbers) else None, numbers.max() if len(numbers) else None,
                    np.bitwise_or.reduce(kinds, initial=0)))
            rows.append((None, batch.num_rows, incomplete.sum(), 0, 0, 0, 0, 0, 0, None, None, 0))
            kinds_of = [pa.string(), *[pa.int64()] * len(_PROFILE_COUNTS), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds_of, strict=True)], names=names)

    names = ["COLUNA", *_PROFILE_COUNTS, "MIN_PARSEADO", "MAX_PARSEADO", "TIPOS"]
    schema = "COLUNA string, " + ", ".join(f"{c} bigint" for c in _PROFILE_COUNTS) + ", MIN_PARSEADO double, MAX_PARSEADO double, TIPOS bigint"
    counts = raw.select(*[F.col(c).cast("string").alias(c) for c in columns]).mapInArrow(run, schema)
    every = raw.sparkSession.range(1).select(F.explode(F.array(F.lit(None), *map(F.lit, columns))).alias("COLUNA"))
    return counts.unionByName(every, allowMissingColumns=True).groupBy("COLUNA").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _PROFILE_COUNTS],
        F.min("MIN_PARSEADO").alias("MIN_PARSEADO"), F.max("MAX_PARSEADO").alias("MAX_PARSEADO"), F.nullif(F.bit_or("TIPOS"), F.lit(0)).alias("TIPOS"))


def _profile(raw: DataFrame, columns: list[str], profile: DataFrame | None) -> DataFrame:
    """The rows of single columns, of a profile that is there already or of a new one."""
    return (column_profile(raw, columns) if profile is None else profile).where(F.col("COLUNA").isin(columns))


def _percent(part: str, whole: str) -> F.Column:
    return F.when(F.col(whole) > 0, F.bround(F.col(part) / F.col(whole) * 100, PCT_DECIMALS)).otherwise(F.lit(0.0))


def audit_missing(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS, profile: DataFrame | None = None) -> DataFrame:
    """Missing (null or blank) and present values per column, with the missing share."""
    return _profile(raw, columns, profile).select(
        "COLUNA", "AUSENTES", (F.col("LINHAS") - F.col("AUSENTES")).alias("NAO_AUSENTES"), _percent("AUSENTES", "LINHAS").alias("PCT_AUSENTE"))


def audit_incomplete_rows(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS, profile: DataFrame | None = None) -> DataFrame:
    """Records with at least one missing or blank field; a given profile must have the same columns."""
    profile = column_profile(raw, columns) if profile is None else profile
    return profile.where("COLUNA is null").select("LINHAS", F.col("AUSENTES").alias("LINHAS_INCOMPLETAS"))


def audit_replacement_chars(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS, profile: DataFrame | None = None) -> DataFrame:
    """Values containing U+FFFD per column (a value counts once)."""
    return _profile(raw, columns, profile).select("COLUNA", F.col("SUBSTITUICOES").alias("OCORRENCIAS"))


def _digits_sort_key(v: F.Column) -> F.Column:
    """Sort key: all-digit texts by numeric value (then text), other texts after them."""
    digits = v.rlike(r"^[0-9]+$")
    stripped = F.regexp_replace(v, r"^0+(?=.)", "")
    return F.struct(
        F.when(digits, F.lit(0)).otherwise(F.lit(1)).alias("k1"),
        F.when(digits, F.length(stripped)).otherwise(F.lit(0)).alias("k2"),
        F.when(digits, stripped).otherwise(F.lit("")).alias("k3"),
        v.alias("v"))


def audit_period(raw: DataFrame) -> DataFrame:
    """Year range (values that read as integers) and the month values present."""
    year = strip_unicode("ANO")
    year_int = F.when(year.rlike(r"^[+-]?[0-9]+$"), year.try_cast("bigint"))
    years = raw.agg(F.min(year_int).alias("ANO_MIN"), F.max(year_int).alias("ANO_MAX"))
    months = raw.select(clean_text("MES").alias("V")).where(F.col("V").isNotNull()).distinct() \
        .orderBy("V").limit(MONTH_VALUES_LIMIT)
    month_list = months.agg(F.sort_array(F.collect_list(_digits_sort_key(F.col("V")))).alias("S")) \
        .select(F.transform("S", lambda s: s["v"]).alias("MESES"))
    return years.crossJoin(month_list)


def audit_distinct(raw: DataFrame) -> DataFrame:
    """Distinct companies, origin and destination airports by trimmed code."""
    counts = raw.agg(*[F.count_distinct(clean_text(c)).alias(label) for label, c in ENTITIES])
    parts = ", ".join(f"'{label}', '{c}', `{label}`" for label, c in ENTITIES)
    return counts.selectExpr(f"stack({len(ENTITIES)}, {parts}) AS (ENTIDADE, COLUNA, QUANTIDADE)") \
        .withColumn("QUANTIDADE", F.col("QUANTIDADE").cast("bigint"))


def _numeric_profile(raw: DataFrame, columns: list[str], profile: DataFrame | None) -> DataFrame:
    counts = _profile(raw, columns, profile).withColumn("NAO_AUSENTES", F.col("LINHAS") - F.col("AUSENTES"))
    return counts.withColumn("PCT_PARSEAVEL", _percent("PARSEAVEIS", "NAO_AUSENTES")).where(
        (F.col("PARSEAVEIS") > 0) & ((F.col("PCT_PARSEAVEL") >= NUMERIC_MIN_PCT) | (F.col("NEGATIVOS") > 0)))


def audit_numeric(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS, profile: DataFrame | None = None) -> DataFrame:
    """Columns that look numeric: present, parseable, share, negatives, min and max."""
    return _numeric_profile(raw, columns, profile).select(
        "COLUNA", "NAO_AUSENTES", "PARSEAVEIS", "PCT_PARSEAVEL", "NEGATIVOS", "MIN_PARSEADO", "MAX_PARSEADO")


def audit_numeric_text(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS, profile: DataFrame | None = None) -> DataFrame:
    """For numeric-looking columns: numbers stored as text, and comma / dot usage."""
    return _numeric_profile(raw, columns, profile).select(
        "COLUNA", (F.col("PCT_PARSEAVEL") >= NUMBER_AS_TEXT_PCT).alias("TEXTO_NUMERICO"), "COM_VIRGULA", "COM_PONTO")


def audit_name_conflicts(raw: DataFrame, pairs=NAME_PAIRS, top: int = CONFLICTS_PER_PAIR,
                         examples: int = EXAMPLES_PER_KEY) -> DataFrame:
    """Codes with more than one name: the worst per pair, with sorted example names.

    Distinct (code, name) pairs are formed first; only the first names of each code are
    kept for the examples, so no code gathers all its names into one value.
    """
    parts = []
    for label, code_col, name_col in pairs:
        parts.append(raw.select(F.lit(label).alias("PAR"), clean_text(code_col).alias("CHAVE"),
                                clean_text(name_col).alias("NOME"))
                     .where(F.col("CHAVE").isNotNull() & F.col("NOME").isNotNull()))
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    names = names.distinct()
    w = Window.partitionBy("PAR", "CHAVE").orderBy("NOME")
    ranked = names.withColumn("_R", F.row_number().over(w))
    per_key = ranked.groupBy("PAR", "CHAVE").agg(
        F.count(F.lit(1)).alias("NOMES_DISTINTOS"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("_R") <= examples, F.col("NOME")))), "; ")
        .alias("EXEMPLOS"),
    ).where(F.col("NOMES_DISTINTOS") > 1)
    wk = Window.partitionBy("PAR").orderBy(F.col("NOMES_DISTINTOS").desc(), F.col("CHAVE").asc())
    return per_key.withColumn("POSICAO", F.row_number().over(wk).cast("bigint")) \
        .where(F.col("POSICAO") <= top) \
        .select("PAR", "POSICAO", "CHAVE", F.col("NOMES_DISTINTOS").cast("bigint").alias("NOMES_DISTINTOS"),
                "EXEMPLOS")


def audit_duplicates(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Records repeating another record's exact content (the record number ignored).

    Records are compared by digests, so tasks hold and send 32 bytes of each instead of all its texts.
    """
    total = raw.agg(F.count(F.lit(1)).alias("LINHAS"))
    distinct = raw.select(record_digest(columns).alias("REGISTRO")).distinct().agg(F.count(F.lit(1)).alias("LINHAS_DISTINTAS"))
    return total.crossJoin(distinct).withColumn(
        "DUPLICADAS", (F.col("LINHAS") - F.col("LINHAS_DISTINTAS")).cast("bigint"))


def row_hash(columns: list[str]) -> F.Column:
    """64-bit hash of a record's values; nulls are marked so they do not shift columns."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def approx_duplicate_estimate(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Repeated records estimated as records minus distinct 64-bit row hashes.

    Only 8 bytes per record are shuffled; a collision can only raise the estimate.
    """
    return raw.agg(F.count(F.lit(1)).alias("LINHAS"),
                   F.count_distinct(row_hash(columns)).alias("_H")).select(
        "LINHAS", (F.col("LINHAS") - F.col("_H")).cast("bigint").alias("DUPLICADAS_ESTIMADAS"))


def audit_head(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n records by record number, as text."""
    return raw.orderBy(RECORD_NUMBER).limit(n).select(
        RECORD_NUMBER, "EMPRESA_SIGLA", "EMPRESA_NOME", "ANO", "MES", "AEROPORTO_DE_ORIGEM_SIGLA",
        "AEROPORTO_DE_DESTINO_SIGLA", "PASSAGEIROS_PAGOS")


def audit_inferred_types(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS, profile: DataFrame | None = None) -> DataFrame:
    """The narrowest type that holds every value of each text column, and how many values it has.

    Each value is of one kind: whole number, other number, true/false or text. The kinds that a
    column has are a set of bits, which tasks merge in any order, so a single text value at the very
    end of a file makes a column text. Texts that stand for null don't count; a column without
    values has no type.
    """
    name = (F.when(F.col("TIPOS") == 1, "bigint").when(F.col("TIPOS") <= 3, "double")
            .when(F.col("TIPOS") == 4, "boolean").when(F.col("TIPOS").isNotNull(), "string"))
    return _profile(raw, columns, profile).where("LINHAS > 0").select("COLUNA", name.alias("TIPO_INFERIDO"), "VALORES")


def audit_dialect(lines: DataFrame, candidates: list[str] = SEPARATOR_CANDIDATES,
                  max_lines: int = DIALECT_LINES) -> DataFrame:
    """Separator and header line of a delimited file from its first lines.

    ``lines`` has the text (``value``) and 0-based line number (``LINHA``). Per line and
    candidate the separator is counted; the greatest count wins, earliest line and
    candidate order breaking ties. One row: separator, header line, its column count.
    """
    head = lines.where(F.col("LINHA") < max_lines)
    cand = F.array(*[F.struct(F.lit(i).alias("ORDEM"), F.lit(s).alias("SEPARADOR"))
                     for i, s in enumerate(candidates)])
    scored = head.select("LINHA", "value", F.explode(cand).alias("C")).select(
        "LINHA", "value", "C.ORDEM", "C.SEPARADOR",
        (F.length("value") - F.length(F.replace(F.col("value"), F.col("C.SEPARADOR"), F.lit(""))))
        .alias("CONTAGEM"))
    best = scored.orderBy(F.col("CONTAGEM").desc(), F.col("LINHA").asc(), F.col("ORDEM").asc()).limit(1)
    return best.where(F.col("CONTAGEM") > 0).select(
        "SEPARADOR", F.col("LINHA").cast("bigint").alias("LINHA_CABECALHO"),
        (F.col("CONTAGEM") + 1).cast("bigint").alias("COLUNAS"))


# --- Reference SQL (DuckDB) over traffic_raw -------------------------------------------------

_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') = '')"


AUDIT_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS COLUNA, CAST(count_if({_sql_blank(c)}) AS BIGINT) AS AUSENTES, "
    f"CAST(COUNT(*) - count_if({_sql_blank(c)}) AS BIGINT) AS NAO_AUSENTES, "
    f"CASE WHEN COUNT(*) > 0 THEN round_even(count_if({_sql_blank(c)}) / COUNT(*) * 100, 4) ELSE 0.0 END AS PCT_AUSENTE "
    f"FROM traffic_raw" for c in RAW_TEXT_COLUMNS)

AUDIT_INCOMPLETE_ROWS_SQL = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS LINHAS, CAST(count_if("
    + " OR ".join(_sql_blank(c) for c in RAW_TEXT_COLUMNS) + ") AS BIGINT) AS LINHAS_INCOMPLETAS FROM traffic_raw")

AUDIT_REPLACEMENT_CHARS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS COLUNA, CAST(count_if(contains({c}, '�')) AS BIGINT) AS OCORRENCIAS FROM traffic_raw"
    for c in RAW_TEXT_COLUMNS)

AUDIT_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS ENTIDADE, '{c}' AS COLUNA, CAST(COUNT(DISTINCT NULLIF(regexp_replace({c}, "
    f"'^{_WS}+|{_WS}+$', '', 'g'), '')) AS BIGINT) AS QUANTIDADE FROM traffic_raw" for label, c in ENTITIES)

AUDIT_DUPLICATES_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS LINHAS,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(RAW_TEXT_COLUMNS)} FROM traffic_raw)) AS BIGINT) AS LINHAS_DISTINTAS,
  CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(RAW_TEXT_COLUMNS)} FROM traffic_raw)) AS BIGINT) AS DUPLICADAS
FROM traffic_raw"""

AUDIT_HEAD_SQL = """
SELECT LINHA_DADOS, EMPRESA_SIGLA, EMPRESA_NOME, ANO, MES, AEROPORTO_DE_ORIGEM_SIGLA, AEROPORTO_DE_DESTINO_SIGLA,
  PASSAGEIROS_PAGOS FROM traffic_raw ORDER BY LINHA_DADOS LIMIT 5"""
