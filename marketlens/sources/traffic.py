"""Reading the monthly traffic extract and the other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schema import READ_COLUMNS, RECORD_NUMBER


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def file_edition(spark: SparkSession, data_dir: str, name: str) -> str:
    """A short mark of an input table's files, which changes when one is added, removed or rewritten."""
    files = read_table(spark, data_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.select(F.xxhash64("*").alias("H")).agg(F.count("*").alias("N"), F.bit_xor("H").alias("H")).first()
    return f"{row['N']}-{(row['H'] or 0) % 2**64:016x}"


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail early, naming every missing column, instead of producing a partial table."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")


def read_traffic_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic extract as published (all text) with its record number.

    Only the record number and the 26 columns the jobs use are kept, so the Parquet
    scan reads no other column.
    """
    raw = read_table(spark, data_dir, "traffic_raw")
    require_columns(raw, [RECORD_NUMBER, *READ_COLUMNS], "traffic extract")
    return raw.select(RECORD_NUMBER, *READ_COLUMNS)
