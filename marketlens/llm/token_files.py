"""Token ids of a corpus in compressed files, cut into planes of equal-ranked bytes.

The high bytes of neighbouring ids resemble each other far more than the ids do. Each block
of ids is therefore transposed: all lowest bytes first, then all second bytes, and so on;
each such plane is compressed on its own with zstandard.

A file is a Parquet file whose rows are chunks of whole documents in order. A row holds the
chunk's index (number of its shard and its place there, the documents and their lengths) and
its blocks of planes. Spark writes and commits the files, so a lost executor leaves no
half-written ones, and any store that Spark reads will do.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.words import slices
from marketlens.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
# Text stretches whose ids are remembered by each worker.
REMEMBERED = 1_000_000

CHUNK_SCHEMA = "shard int, chunk int, doc_ids array<bigint>, lengths array<bigint>, blocks array<array<binary>>"
DOCUMENT_SCHEMA = "shard int, chunk int, place int, doc_id bigint, n_tokens bigint, ids_crc32 bigint"


class StretchTokenizer:
    """The tokenizer of a file, asked only once for each stretch of text.

    Its rules never join characters before white space with that white space, nor letters with
    a stop behind them, so a text can be cut there and each stretch, a space and a word as a
    rule, encoded alone. That holds for plain spaces and line breaks; a text with other white
    space, or with the name of a special token, is encoded in one piece.
    """

    stretches = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!? \n])|[ \n]*[^ \n]+|[ \n]+").findall

    def __init__(self, path: str) -> None:
        self.lib = Tokenizer.from_file(path)
        special = [t.content for t in self.lib.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r"[^\S \n]", *map(re.escape, special)])).search
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """Ids of each text with ``end_id`` behind them."""
        cut = [[t] if self.whole(t) else self.stretches(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({s for parts in cut for s in parts if s not in self.known})
        for s, e in zip(new, self.lib.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[s] = np.array(e.ids, "<u4").tobytes()
        end = np.array([end_id], "<u4").tobytes()
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, parts), end]), "<u4") for parts in cut]


@cache
def stretch_tokenizer(path: str) -> StretchTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return StretchTokenizer(path)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compress one block of ids, a byte plane at a time, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of one block."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every whole ``text`` in ascending order of ``doc_id``, ``end_id`` behind each.

    A null or empty text has the end id alone. Rows that share a doc_id are all written, in
    order of their texts; rows without one come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, chunk = stretch_tokenizer(tokenizer_file), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids = tokenizer.encode([t or "" for t in part.column("text").to_pylist()], end_id)
                flat = np.concatenate(ids)
                blocks = [to_planes(flat[i : i + BLOCK_IDS]) for i in range(0, len(flat), BLOCK_IDS)]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([part.column("shard")[0].as_py()], pa.int32()),
                    "chunk": pa.array([chunk], pa.int32()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                    "blocks": pa.array([blocks], pa.list_(pa.list_(pa.binary())))})
                chunk += 1

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text").withColumn("shard", F.spark_partition_id())
    ordered.mapInArrow(run, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document its place in the corpus, length and checksum.

    ``start`` counts the ids of all documents before it. Only one row per shard is summed in
    order; within a shard each chunk's index has the lengths.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                flat = np.concatenate([from_planes(b) for b in row["blocks"]])
                ends = np.cumsum(row["lengths"])
                sums = [zlib.crc32(flat[e - n : e]) for e, n in zip(ends, row["lengths"], strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * n, pa.int32()), "chunk": pa.array([row["chunk"]] * n, pa.int32()),
                    "place": pa.array(range(n), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    total = chunks.select("shard", "chunk", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = total.groupBy("shard").agg(F.sum("n").alias("n")) \
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard").orderBy("chunk", "place").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.mapInArrow(run, DOCUMENT_SCHEMA).join(shards, "shard").select(
        "doc_id", (F.col("first") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list what they hold."""
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path)
