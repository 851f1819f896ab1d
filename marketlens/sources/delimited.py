"""Delimited text: reading the published extract (preamble, header, ';') and writing
spreadsheet-safe CSV exports."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.formatting import csv_field
from marketlens.schema import LINES_BEFORE_FIRST_RECORD, READ_COLUMNS, RECORD_NUMBER
from marketlens.session import ensure_checkpoint_dir

BOM = "\ufeff"
SEPARATOR = ";"

# Where a stretch of a file stands: the place of its path in the list of paths, the file, the first byte.
_PART = ["_SOURCE", "_FILE", "_BYTE"]


def _text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the files as they are, with the part of the file that each was read from."""
    lines = None
    for i, path in enumerate([paths] if isinstance(paths, str) else paths):
        part = spark.read.option("lineSep", "\n").text(path).select(
            "value", F.lit(i).alias("_SOURCE"), F.col("_metadata.file_path").alias("_FILE"),
            F.col("_metadata.file_block_start").alias("_BYTE"), F.col("_metadata.file_size").alias("_SIZE"))
        lines = part if lines is None else lines.union(part)
    return lines


def _count_quotes(lines: DataFrame) -> DataFrame:
    """Number each part's lines and follow its quotes, as if no part began inside a field.

    Adds ``_LINE`` (from 1), ``_RECORD`` (records begun so far), ``_INSIDE`` (the line goes on with
    a field of the line before) and ``_TURNS`` (it opens or closes a field for other lines). Lines
    of a part stay in order within a task, so one pass without a shuffle is enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, line, record, inside = None, 0, 0, 0
        for batch in (b for b in batches if b.num_rows):
            part = np.asarray(batch.column("_PART"))
            turns = np.asarray(pc.count_substring(batch.column("value"), '"')) % 2
            cuts = [0, *np.flatnonzero(part[1:] != part[:-1]) + 1, len(part)]
            for start, end in pairwise(cuts):
                if part[start] != last:
                    last, line, record, inside = part[start], 0, 0, 0
                after = (inside + np.cumsum(turns[start:end])) % 2
                before = np.concatenate([[inside], after[:-1]])
                records = record + np.cumsum(1 - before)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns, pa.array(line + np.arange(1, end - start + 1)),
                     pa.array(records), pa.array(before == 1), pa.array(turns[start:end] == 1)],
                    names=[*batch.schema.names, "_LINE", "_RECORD", "_INSIDE", "_TURNS"])
                line, record, inside = line + end - start, records[-1], after[-1]

    schema = "value string, _SOURCE int, _FILE string, _BYTE bigint, _SIZE bigint, _PART bigint, _LINE bigint, _RECORD bigint, _INSIDE boolean, _TURNS boolean"
    return lines.withColumn("_PART", F.xxhash64(*_PART)).mapInArrow(run, schema)


def _parts(lines: DataFrame) -> DataFrame:
    """One row per part of the files: its lines and records, what came before, and whether it
    begins inside a quoted field. Kept as a small checkpoint, so the files are counted once. A part
    is a whole split of a file, so this table is small enough to send to the lines instead of shuffling them."""
    ensure_checkpoint_dir(lines.sparkSession)
    counts = lines.groupBy(*_PART).agg(
        F.max("_SIZE").alias("_SIZE"), F.sum(F.octet_length("value") + 1).alias("_BYTES"), F.max("_LINE").alias("_LINES"),
        F.max("_RECORD").alias("_RECORDS"), F.count_if("_TURNS").alias("_TURNING"))
    before = Window.orderBy(*_PART).rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumn("_OPEN", F.coalesce(F.sum("_TURNING").over(before), F.lit(0)) % 2 == 1) \
        .withColumn("_RECORDS", F.when(F.col("_OPEN"), F.col("_LINES") - F.col("_RECORDS")).otherwise(F.col("_RECORDS")))
    return known.withColumns({f"{c}_BEFORE": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_LINES", "_RECORDS")}).checkpoint()


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text lines (``value``) of one or more files in file order, numbered 0, 1, 2, ... (``LINHA``).

    Paths count in the given order, the files of a folder by name. The byte-order mark is left out.
    """
    lines = _count_quotes(_text_lines(spark, paths))
    return lines.join(F.broadcast(_parts(lines).select(*_PART, "_LINES_BEFORE")), _PART).select(
        F.ltrim("value", F.lit(BOM)).alias("value"), (F.col("_LINES_BEFORE") + F.col("_LINE") - 1).alias("LINHA"))


def first_lines(spark: SparkSession, paths: str | list[str], n: int) -> DataFrame:
    """The first n of the :func:`numbered_lines`, found without counting and numbering all others.

    Ids grow along the lines of a part, so every task can tell its first n and only those are compared.
    """
    lines = _text_lines(spark, paths).withColumn("_ID", F.monotonically_increasing_id())
    order = [*_PART, "_ID"]
    return lines.orderBy(*order).limit(n).select(
        F.ltrim("value", F.lit(BOM)).alias("value"), (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias("LINHA"))


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of one or more delimited files, numbered 0, 1, 2, ... (``REGISTRO``), as text (``value``).

    A record goes on over all lines that a quoted field spans. Large files are still cut anywhere
    and read in parallel: quotes are counted per part, and the totals of the parts before tell
    whether a part begins inside a field. Only lines of records that span several are shuffled.
    A file that ends inside a quoted field is refused, as its last records can't be told apart.
    """
    lines = _count_quotes(_text_lines(spark, paths))
    parts = _parts(lines)
    quotes = parts.agg(F.sum("_TURNING").alias("N")).first()["N"] or 0
    if quotes % 2:
        raise ValueError(f"{paths}: the last quoted field has no end")
    inside = F.col("_INSIDE") != F.col("_OPEN")
    begun = F.when(F.col("_OPEN"), F.col("_LINE") - F.col("_RECORD")).otherwise(F.col("_RECORD"))
    placed = lines.join(F.broadcast(parts.select(*_PART, "_OPEN", "_LINES_BEFORE", "_RECORDS_BEFORE")), _PART).select(
        (F.col("_RECORDS_BEFORE") + begun - 1).alias("REGISTRO"), "value", (inside | F.col("_TURNS")).alias("_SPANS"),
        (F.col("_LINES_BEFORE") + F.col("_LINE")).alias("_LINE"))
    records = placed.where("not _SPANS").select("REGISTRO", "value")
    if quotes:
        pieces = F.array_sort(F.collect_list(F.struct("_LINE", "value")))
        records = records.unionByName(placed.where("_SPANS").groupBy("REGISTRO").agg(F.array_join(pieces["value"], "\n").alias("value")))
    return records.select("REGISTRO", F.regexp_replace("value", f"^{BOM}|\r$", "").alias("value"))


def line_count(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row that sets the lines of a published extract against the records read from it.

    ``QUEBRAS_DE_LINHA`` counts every line feed, ``LINHAS_DE_DADOS`` leaves out the lines before the
    first record, and ``DIFERENCA`` is what exceeds the ``REGISTROS``: the line feeds inside fields,
    if no record was lost or split.
    """
    parts = _parts(_count_quotes(_text_lines(spark, paths)))
    # The bytes of a file's lines, each with a line feed, exceed its size by the one that the last line
    # lacks. The reader leaves out a byte-order mark of three bytes.
    files = parts.groupBy("_SOURCE", "_FILE").agg(
        F.sum("_LINES").alias("_LINES"), F.sum("_RECORDS").alias("_RECORDS"),
        (F.sum("_BYTES") - F.max("_SIZE")).isin(1, -2).cast("bigint").alias("_UNENDED"))
    before = F.lit(LINES_BEFORE_FIRST_RECORD)
    return files.agg(F.coalesce(F.sum(F.col("_LINES") - F.col("_UNENDED")), F.lit(0)).alias("QUEBRAS_DE_LINHA"),
                     F.greatest(F.coalesce(F.sum("_RECORDS"), F.lit(0)) - before, F.lit(0)).alias("REGISTROS")).select(
        "QUEBRAS_DE_LINHA", F.greatest(F.col("QUEBRAS_DE_LINHA") - before, F.lit(0)).cast("bigint").alias("LINHAS_DE_DADOS"),
        F.col("REGISTROS").cast("bigint").alias("REGISTROS")).withColumn("DIFERENCA", F.col("LINHAS_DE_DADOS") - F.col("REGISTROS"))


def read_fields(spark: SparkSession, paths: str | list[str], sep: str = SEPARATOR) -> tuple[DataFrame, list[str]]:
    """Records of a published extract as (record number, array of fields), and the column names.

    Record 1 follows a preamble and a header. Fields are text; a field that is empty is null.
    """
    records = read_records(spark, paths)
    header = records.where(F.col("REGISTRO") == LINES_BEFORE_FIRST_RECORD - 1).select("value").first()
    if header is None:
        raise ValueError("delimited extract has no header line")
    names = [name.strip().strip('"') for name in header["value"].split(sep)]
    schema = ", ".join(f"`c{i}` STRING" for i in range(len(names)))
    fields = F.from_csv("value", schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true",
                                          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return records.where(F.col("REGISTRO") >= LINES_BEFORE_FIRST_RECORD).select(
        (F.col("REGISTRO") - (LINES_BEFORE_FIRST_RECORD - 1)).alias(RECORD_NUMBER), fields.alias("CAMPOS")), names


def read_published_extract(spark: SparkSession, paths: str | list[str],
                           required: list[str] = READ_COLUMNS, sep: str = SEPARATOR) -> DataFrame:
    """Read the traffic extract from its published delimited form.

    Line 1 is a preamble, line 2 the header; records follow, and a quoted field may span lines.
    Columns are taken by header name (a missing required name fails the read); empty fields become
    null and other text is kept unchanged. Record numbers count records in file order from 1.
    """
    records, names = read_fields(spark, paths, sep)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"delimited extract: missing required columns {missing}")
    return records.select(RECORD_NUMBER, *[
        F.nullif(F.col(f"CAMPOS.c{names.index(c)}"), F.lit("")).alias(c) for c in required])


def csv_lines(df: DataFrame, order: list | None = None, decimal_comma: bool = True) -> DataFrame:
    """The CSV text of a DataFrame as numbered lines: 0 is the header (with the byte-order
    mark), then one line per row in the given order."""
    header = SEPARATOR.join(df.columns)
    fields = [csv_field(f.name, f.dataType, decimal_comma) for f in df.schema.fields]
    body = df.select(F.concat_ws(SEPARATOR, *fields).alias("TEXTO"), *[
        F.col(f"`{c}`") for c in df.columns])
    from pyspark.sql import Window
    w = Window.orderBy(*(order or [F.lit(1)]))
    numbered = body.withColumn("NUMERO_LINHA", F.row_number().over(w).cast("bigint")).select("NUMERO_LINHA", "TEXTO")
    head = df.sparkSession.createDataFrame([(0, BOM + header)], "NUMERO_LINHA bigint, TEXTO string")
    return head.unionByName(numbered)


def write_csv_file(lines: DataFrame, path: str) -> str:
    """Write numbered lines as one UTF-8 text file at ``path``.

    The file is the deliverable, so one writer task streams the ordered lines (nothing
    is gathered on the driver); the single part file Spark writes into a fresh sibling
    folder is then moved to ``path``.
    """
    staging = f"{path}.parts"
    lines.repartition(1).sortWithinPartitions("NUMERO_LINHA").select("TEXTO") \
        .write.mode("errorifexists").text(staging)
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(staging)
    fs = folder.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if not fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"could not move the CSV file to {path}")
    return path
