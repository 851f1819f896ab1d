"""Turns raw documents into token ids for training: from quality filter to encoding.

Each stage takes and returns documents; the last one adds their ids. Stages are written as
Parquet, so that a stage starts from finished files and a lost executor repeats little work.

Documents need a ``doc_id`` and a ``text``; all other columns come through unchanged, whatever
their names, but for ``n_chars``, which follows the text, and ``ids``, which the last stage adds.
Null and empty texts are judged like texts without words. Rows that repeat an id and its text become
one; different texts under one id are different documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import find_benchmark_passages, overlap_columns
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.pieces import MODEL_FILE, encode_pieces
from marketlens.llm.quality import GOOD_FROM, fit_quality, score_quality
from marketlens.llm.secrets import remove_secrets, starter_findings, train_filter
from marketlens.session import scratch_path


def own_columns_aside(docs: DataFrame) -> DataFrame:
    """Keep only ``doc_id`` and ``text`` in sight of an operator, all other columns inside ``own``."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("own"))


def own_columns_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of a result with the columns that the documents had."""
    return result.select(*[c if c in ("doc_id", "text") else F.col(f"own.`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return own_columns_back(score_quality(own_columns_aside(docs), model).where(F.col("score") >= GOOD_FROM), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the text with the least doc_id of each group of near copies."""
    copies = near_duplicate_groups(docs.select("doc_id", "text")).where("not is_first").select("doc_id", "content").distinct()
    marked = own_columns_aside(docs).withColumn("content", F.unhex(F.md5("text")))
    first = marked.join(copies, ["doc_id", "content"], "left_anti")
    return own_columns_back(first.dropDuplicates(["doc_id", "text"]), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return own_columns_back(overlap_columns(find_benchmark_passages(own_columns_aside(docs), benchmark)).where("not contaminated"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped."""
    clean = own_columns_back(remove_secrets(own_columns_aside(docs), train_filter(starter_findings(spark))), docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text; a column that is already called ``ids`` is replaced."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
