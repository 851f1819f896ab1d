"""Labelled documents to learn from, and the part held back to measure with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents a classifier is fitted on; more labels are sampled down to so many.
TRAINING_ROWS = 12_000


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` documents, chosen by a hash of their ids.

    Rows without a label, or of the held-out part, are left out; of rows that share a doc_id one stays.
    The chosen ids are few enough to be broadcast, so the other texts are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("bigint"), F.col(label).cast("double").alias("label"))
    chosen = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
