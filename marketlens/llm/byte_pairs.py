"""Byte-level BPE ids of whole texts by tree reduction, and bytes from ids.

A stretch of bytes is halved down to single bytes, and the tokens of neighbouring halves are
joined on the way up. Tokens are final exactly where every two neighbours, merged on their own,
stay as they are: the merges of a longer text happen in the same order within each such pair, so
the first one to cross a border would cross it there too. A join therefore merges a few tokens
around the border anew and takes more of them until both edges of that window fit. Joining is
associative, so halves that recur, such as common endings, are encoded once and remembered.
Decoding is the same reduction with plain concatenation as the join.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from marketlens.llm.pieces import Remembered
from marketlens.llm.words import slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank files: no token reaches over the end of a match.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer stretches are encoded each time they occur, so that what is remembered stays small.
REMEMBERED_BYTES = 64
# Text stretches whose ids are remembered by each worker.
REMEMBERED_STRETCHES = 300_000
# Rows of ids that are decoded at a time.
DECODED_ROWS = 500


class BytePairs:
    """The tokens of a rank file: ids of texts and bytes of ids."""

    # A text with no other white space can be cut before each of its spaces and line breaks that
    # follow something else, and between letters and a mark: no match of the split pattern goes on there.
    stretches = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!? \n])|[ \n]*[^ \n]+|[ \n]+").findall
    other_space = re.compile(r"[^\S \n]").search

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.written = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.written[rank] = token
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.merged = Remembered(self.merge)
        self.fits = Remembered(lambda pair: self.merge(b"".join(pair)) == list(pair))
        self.short = Remembered(self.halves)
        self.stretch_ids = Remembered(self.encode_stretch, REMEMBERED_STRETCHES)

    def merge(self, data: bytes) -> list[bytes]:
        """The merges themselves: the lowest rank first, the leftmost among equals."""
        ranks, n = self.ranks, len(data)
        ends, before = list(range(1, n + 1)), list(range(-1, n))  # by a token's start; 0: no token starts here
        waiting = [(ranks[data[i : i + 2]], i, i + 2) for i in range(n - 1) if data[i : i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            for a, b in ((before[start], end), (start, ends[end] if end < n else 0)):
                if a >= 0 and b and data[a:b] in ranks:
                    heappush(waiting, (ranks[data[a:b]], a, b))
        return [data[start:end] for start, end in enumerate(ends) if end]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of two neighbouring stretches as one, from the tokens of each."""
        if self.fits[left[-1], right[0]]:
            return left + right
        reach = 1
        while True:
            head, tail = left[:-reach], right[reach:]
            middle = b"".join(left[-reach:] + right[:reach])
            window = self.merged[middle] if len(middle) <= REMEMBERED_BYTES else self.merge(middle)
            if (not head or self.fits[head[-1], window[0]]) and (not tail or self.fits[window[-1], tail[0]]):
                return head + window + tail
            reach *= 2

    def halves(self, data: bytes) -> list[bytes]:
        """Tokens of a stretch of bytes, from those of its halves."""
        if len(data) == 1:
            return [data]
        half = len(data) // 2
        return self.join(self.tokens(data[:half]), self.tokens(data[half:]))

    def tokens(self, data: bytes) -> list[bytes]:
        return self.short[data] if len(data) <= REMEMBERED_BYTES else self.halves(data)

    def encode_stretch(self, stretch: str) -> bytes:
        """Ids of some text, each match of the split pattern on its own.

        A match that is a token as a whole is taken as that, whether or not merges lead to it.
        """
        found = []
        for match in self.matches(stretch):
            data = match.encode()
            found += [data] if data in self.ranks else self.tokens(data)
        return np.array([self.ranks[t] for t in found], "<i4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit bytes; a null text has none."""
        if not text:
            return b""
        if self.other_space(text):
            return self.encode_stretch(text)
        return b"".join(map(self.stretch_ids.__getitem__, self.stretches(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ids."""
        return b"".join(map(self.written.__getitem__, ids.tolist()))


@cache
def byte_pairs(path: str) -> BytePairs:
    """The tokens of a file, loaded once per worker."""
    return BytePairs(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def _with_column(df: DataFrame, name: str, arrow: pa.DataType, kind: DataType,
                 parts: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, make(part)], schema=part.schema.append(pa.field(name, arrow)))

    kept = df.drop(name)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, kind)]))


def encode_bytes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``ids``: the token ids of each whole ``text``, without special tokens.

    A null or empty text has no ids. Rows and all other columns stay as they are; a column
    that is already called ``ids`` is replaced.
    """
    def make(part: pa.RecordBatch) -> pa.Array:
        found = [byte_pairs(ranks_file).encode(t) for t in part.column("text").to_pylist()]
        at = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return _with_column(docs, "ids", pa.list_(pa.int32()), ArrayType(IntegerType()), lambda b: slices(b, "text"), make)


def decode_bytes(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``: the bytes of each row's ``ids``; no ids, or null, give no bytes."""
    def make(part: pa.RecordBatch) -> pa.Array:
        tokens, ids = byte_pairs(ranks_file), part.column("ids")
        flat, at = np.asarray(ids.flatten()), np.cumsum(np.concatenate([[0], ids.value_lengths().fill_null(0)]))
        return pa.array([tokens.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())

    return _with_column(encoded, "decoded", pa.binary(), BinaryType(),
                        lambda b: (b.slice(i, DECODED_ROWS) for i in range(0, b.num_rows, DECODED_ROWS)), make)


def byte_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the bytes they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    both = decode_bytes(encode_bytes(docs, ranks_file).drop("text"), ranks_file)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
