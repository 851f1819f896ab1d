"""A word-pair language model with deleted interpolation.

The probability of a word mixes three estimates: its share behind the word before it, its share
of all words, and an equal share for every word. How far each counts depends on how often the
word before was seen, and is learned by expectation-maximisation on counts from a part of the
training texts that the first estimates leave out.

Counts cover all training texts. Documents are packed into blocks; each block asks for the
counts of its different words and pairs once, and they are summed per range of hashes, so a
frequent word weighs no more than any other and no task holds the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import BETWEEN_SPACES, hash_runs, hash_words, slices
from marketlens.session import scratch_path

BLOCK_BYTES = 12 << 20
RANGE_TOKENS = 2_000_000
START, END = np.uint64(1), np.uint64(2)
LEARN, WEIGH, HELD_OUT = 0, 1, 2
# Ratios of two estimates are told apart in half powers of 2, contexts in powers of 2 of their count.
RATIO_BINS, CONTEXT_BINS = 128, 40

BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, parts array<int>, lengths array<bigint>, vocabulary binary, codes binary"
COUNTED_SCHEMA = "doc_ids array<bigint>, parts array<int>, lengths array<bigint>, words binary, pairs binary, cells array<int>, events array<bigint>"
SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def pack(x: np.ndarray) -> bytes:
    """Compress numbers, their lowest bytes first, then the second ones, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def to_blocks(docs: DataFrame) -> DataFrame:
    """Pack documents (doc_id, part, text): their words as numbers into the block's vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in (p for b in batches for p in slices(b, "text", BLOCK_BYTES)):
            hashes, bounds = hash_words(part.column("text"), BETWEEN_SPACES)
            n = np.diff(bounds)
            tokens = np.full(len(hashes) + 2 * len(n), END)
            tokens[np.arange(len(hashes)) + 2 * np.repeat(np.arange(len(n)), n) + 1] = hashes
            tokens[bounds[:-1] + 2 * np.arange(len(n))] = START
            vocabulary, codes = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([part.column("part").to_pylist()], pa.list_(pa.int32())), pa.array([n + 2], pa.list_(pa.int64())),
                pa.array([pack(vocabulary)]), pa.array([pack(codes.astype(np.uint32))])],
                names=["block", "doc_ids", "parts", "lengths", "vocabulary", "codes"])
            block += 1

    return docs.mapInArrow(run, BLOCK_SCHEMA)


def block_keys(row: dict) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Part of each token, whether one comes before it, and keys and places of words and of pairs.

    The place of a pair is that of its second word; the first word of a text has the start before it.
    """
    vocabulary, codes = unpack(row["vocabulary"], np.uint64), unpack(row["codes"], np.uint32)
    parts = np.repeat(row["parts"], row["lengths"])
    follows = np.ones(len(codes), bool)
    follows[np.cumsum([0, *row["lengths"][:-1]])] = False
    pairs = np.concatenate([np.zeros(1, np.uint64), hash_runs(vocabulary[codes], 2)])[: len(codes)]
    return parts, follows, [(vocabulary, codes), np.unique(np.where(follows, pairs, np.uint64(0)), return_inverse=True)]


def count_keys(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block, kind (0 words, 1 pairs) and range of keys: the keys' counts in the corpus."""
    edges = np.array([i * (1 << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            parts, follows, kinds = block_keys(row)
            for kind, (keys, places) in enumerate(kinds):
                counted = follows if kind else np.ones(len(follows), bool)
                own = [np.bincount(places[counted & (parts == p)], minlength=len(keys)).astype(np.uint32) for p in (LEARN, WEIGH)]
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                yield pa.RecordBatch.from_pydict({
                    "kind": pa.array([kind] * ranges, pa.int32()), "range": pa.array(range(ranges), pa.int32()),
                    "block": pa.array([row["block"]] * ranges, pa.int64()),
                    "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]),
                    **{f"n{i}": pa.array([pack(n[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]) for i, n in enumerate(own)}})

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        keys = [np.cumsum(unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        every, places = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(places, np.concatenate([unpack(r[n], np.uint32) for r in rows]), len(every)) for n in ("n0", "n1")]
        cuts = np.cumsum([0, *map(len, keys)])
        learned, total = sums[0].astype(np.uint32), (sums[0] + sums[1]).astype(np.uint32)
        own = [places[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        real = ~np.isin(every, [START]) if rows[0]["kind"] == 0 else np.zeros(len(every), bool)
        first = np.arange(len(rows)) == 0
        return pa.table({
            "block": asked.column("block"), "kind": asked.column("kind"), "range": asked.column("range"),
            "learned": pa.array([pack(learned[p]) for p in own]), "total": pa.array([pack(total[p]) for p in own]),
            **{name: pa.array(first * int(x), pa.int64()) for name, x in (
                ("learned_tokens", learned[real].sum()), ("tokens", total[real].sum()), ("types", (total[real] > 0).sum()))}})

    asked = blocks.mapInArrow(ask, "kind int, range int, block bigint, keys binary, n0 binary, n1 binary")
    return asked.groupBy("kind", "range").applyInArrow(
        answer, "block bigint, kind int, range int, learned binary, total binary, learned_tokens bigint, tokens bigint, types bigint")


def estimates(words: np.ndarray, before: np.ndarray, pairs: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """The three estimates for each token: equal share, share of all words, share behind the word before."""
    return np.stack([np.full(len(words), 1 / (types + 1)), words / max(tokens, 1), pairs / np.maximum(before, 1)])


def context_bin(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1.0).astype(np.int64), CONTEXT_BINS - 1)


def with_counts(blocks: DataFrame, counts: DataFrame, learned_tokens: int, types: int) -> DataFrame:
    """Put the counts of words and pairs to every token, and sort the events that weights are learned from."""
    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        answers = sorted(right.to_pylist(), key=lambda r: (r["kind"], r["range"]))
        parts, follows, kinds = block_keys(row)
        known = {(kind, name): np.concatenate([unpack(r[name], np.uint32) for r in answers if r["kind"] == kind])[places]
                 for kind, (_, places) in enumerate(kinds) for name in ("learned", "total")}
        chosen = np.flatnonzero(follows & (parts == WEIGH))
        before = known[0, "learned"][chosen - 1]
        p = estimates(known[0, "learned"][chosen], before, known[1, "learned"][chosen], learned_tokens, types)
        with np.errstate(divide="ignore"):
            ratio = np.where(p[1:] > 0, np.clip(np.round(2 * np.log2(p[1:] / p[0])) + RATIO_BINS // 2, 1, RATIO_BINS - 1), 0).astype(np.int64)
        cells, events = np.unique((context_bin(before) * RATIO_BINS + ratio[0]) * RATIO_BINS + ratio[1], return_counts=True)
        return pa.table({**{c: left.column(c) for c in ("doc_ids", "parts", "lengths")},
                         "words": pa.array([pack(known[0, "total"])]), "pairs": pa.array([pack(known[1, "total"])]),
                         "cells": pa.array([cells], pa.list_(pa.int32())), "events": pa.array([events], pa.list_(pa.int64()))})

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(join, COUNTED_SCHEMA)


def learn_weights(cells: np.ndarray, events: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates per context bin, by expectation-maximisation."""
    context, r1, r2 = cells // RATIO_BINS**2, cells // RATIO_BINS % RATIO_BINS, cells % RATIO_BINS
    p = np.stack([np.ones(len(cells)), *(np.where(r > 0, 2.0 ** ((r - RATIO_BINS // 2) / 2), 0) for r in (r1, r2))])
    weights = np.full((3, CONTEXT_BINS), 1 / 3)
    for _ in range(rounds):
        share = weights[:, context] * p
        share *= events / share.sum(axis=0)
        # One imagined event for each estimate keeps all weights above 0.
        new = np.stack([np.bincount(context, s, CONTEXT_BINS) + 1 for s in share])
        weights = new / new.sum(axis=0)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all documents (doc_id, part, text) by a model of those in the parts LEARN and WEIGH.

    ``score`` is the log10 probability of the whole text and its end, ``base_score`` that under
    smoothed word counts alone. Null counts as an empty text, which has only its end.
    """
    spark = docs.sparkSession
    paths = [scratch_path(spark, f"language-model-{x}") for x in ("blocks", "counts", "counted")]
    to_blocks(docs).write.parquet(paths[0])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(paths[0])
    size = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    count_keys(blocks, max(1, math.ceil(size / RANGE_TOKENS))).write.parquet(paths[1])
    counts = spark.read.parquet(paths[1])
    learned, tokens, types = (x or 0 for x in counts.agg(*[F.sum(c) for c in ("learned_tokens", "tokens", "types")]).first())
    with_counts(blocks, counts, learned, types).write.parquet(paths[2])
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(paths[2])
    seen = counted.select(F.explode(F.arrays_zip("cells", "events")).alias("e")).groupBy("e.cells").agg(F.sum("e.events").alias("n")).toArrow()
    weights = learn_weights(np.asarray(seen.column(0), np.int64), np.asarray(seen.column(1), np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            words, pairs = unpack(row["words"], np.uint32).astype(np.float64), unpack(row["pairs"], np.uint32)
            before = np.concatenate([[0], words[:-1]])
            p = (weights[:, context_bin(before)] * estimates(words, before, pairs, tokens, types)).sum(axis=0)
            starts = np.cumsum([0, *row["lengths"][:-1]])
            values = [words > 0, np.log10((words + 0.5) / (tokens + 0.5 * (types + 1))), np.log10(p)]
            for v in values:
                v[starts] = 0  # the start itself isn't predicted
            known, base, score = (np.add.reduceat(v.astype(np.float64), starts) for v in values)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(row["parts"]) == HELD_OUT), pa.array(np.array(row["lengths"]) - 1),
                pa.array(known.astype(np.int64)), pa.array(np.full(len(starts), tokens)), pa.array(base), pa.array(score)],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(run, SCORE_SCHEMA)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth is held out, and a tenth of the rest sets the weights."""
    fold = F.crc32(F.col("doc_id").cast("string"))
    part = F.when(fold % 5 == 1, HELD_OUT).when(F.floor(fold / 5) % 10 == 0, WEIGH).otherwise(LEARN)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.select(F.col("doc_id").cast("bigint"), part.cast("int").alias("part"), "text"))
