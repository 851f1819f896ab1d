"""Continuously maintained grain totals and quality counts over arriving extract files.

Extract files dropped into a landing folder are read as a stream and typed like the batch
job. Every micro-batch keeps the totals of its own records beside the checkpoint, so its work
grows with what arrived and not with all that came before. The table is the sum of the kept
totals: late records for old months update their month, and nothing is dropped for lateness.
It is replaced as a whole, so readers never see a part of a result.

The checkpoint makes a restarted query continue where it stopped. A batch that runs again gives
a newer version of its totals, of which only the newest counts, so no record is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import count_true
from marketlens.operators.prepare import prepare_traffic
from marketlens.operators.routes import aggregate_routes, regroup_routes
from marketlens.schema import DESTINATION_CODE, ORIGIN_CODE, PERIOD, RAW_TEXT_COLUMNS, RECORD_NUMBER
from marketlens.sources.tables import current_version, read_current, write_version

RAW_SCHEMA = ", ".join([f"{RECORD_NUMBER} bigint"] + [f"`{c}` string" for c in RAW_TEXT_COLUMNS])


def read_extract_stream(spark: SparkSession, landing: str, bytes_per_batch: int = 2**30) -> DataFrame:
    """Extract files of a landing folder, or a single file, as a stream.

    Spark streams a plain path only if it is a folder. A pattern may match either, so the path is
    written as one that matches itself. A batch takes files up to a size, at least one, so that many
    small files don't become as many batches.
    """
    landing = landing.rstrip("/")
    return spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch) \
        .parquet(f"{landing[:-1]}[{landing[-1]}]")


def record_quality(prepared: DataFrame) -> DataFrame:
    """Per month (null its own value): records and record-level problems."""
    o, d = F.col(ORIGIN_CODE), F.col(DESTINATION_CODE)
    return prepared.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("REGISTROS"),
        count_true(F.col("RPK") > F.col("ASK")).alias("RPK_MAIOR_ASK"),
        count_true(F.col("PASSAGEIROS_PAGOS") > F.col("ASSENTOS")).alias("PASSAGEIROS_MAIOR_ASSENTOS"),
        count_true(F.col("COMBUSTIVEL_LITROS") < 0).alias("COMBUSTIVEL_NEGATIVO"),
        count_true(o.isNull() | d.isNull()).alias("CODIGO_AEROPORTO_AUSENTE"),
        count_true(o.isNotNull() & d.isNotNull() & (o == d)).alias("ORIGEM_IGUAL_DESTINO"),
    )


def add_record_quality(counts: DataFrame) -> DataFrame:
    """Merge counts of several batches into one row per month."""
    return counts.groupBy(PERIOD).agg(*[F.sum(c).alias(c) for c in counts.columns if c != PERIOD])


def _keep_totals(prepared: DataFrame, total: Callable, merge: Callable, checkpoint: str, table_root: str, until_done: bool):
    """Run a stream whose table is the merged totals of its batches.

    The table is replaced when all files that are there have been read, or after every batch of a
    stream that goes on.
    """
    spark, kept = prepared.sparkSession, f"{checkpoint.rstrip('/')}/totals"

    def replace_table() -> None:
        batches = list(takewhile(bool, (current_version(spark, f"{kept}/{i}") for i in count())))
        if batches:
            write_version(merge(spark.read.parquet(*batches)), table_root)

    def keep(batch: DataFrame, batch_id: int) -> None:
        if batch_id and current_version(spark, f"{kept}/{batch_id - 1}") is None:
            raise ValueError(f"{checkpoint}: the totals of batch {batch_id - 1} are missing")
        write_version(total(batch), f"{kept}/{batch_id}")
        if not until_done:
            replace_table()

    query = prepared.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    query = query.trigger(availableNow=True) if until_done else query.trigger(processingTime="30 seconds")
    handle = query.start()
    if until_done:
        handle.awaitTermination()
        replace_table()
        return read_current(spark, table_root)
    return handle


def stream_route_month_totals(spark: SparkSession, landing: str, checkpoint: str, table_root: str,
                              until_done: bool = True):
    """Grain totals (as the batch grouping) kept up to date as extract files arrive."""
    stream = prepare_traffic(read_extract_stream(spark, landing))
    return _keep_totals(stream, aggregate_routes, regroup_routes, checkpoint, table_root, until_done)


def stream_record_quality(spark: SparkSession, landing: str, checkpoint: str, table_root: str,
                          until_done: bool = True):
    """Record-quality counts per month kept up to date as extract files arrive."""
    stream = prepare_traffic(read_extract_stream(spark, landing))
    return _keep_totals(stream, record_quality, add_record_quality, checkpoint, table_root, until_done)
