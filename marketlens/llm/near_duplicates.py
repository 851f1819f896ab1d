"""Groups of near copies: texts whose five-word runs agree to four fifths or more.

Runs are counted as often as they occur. BagMinHash gives each text a signature of which an
expected share, equal to that weighted similarity, agrees with another text's. Bands of the
signature bring candidates together; the exact overlap of their runs decides. Exact copies
are one text throughout, so a text with a million copies costs as much as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.words import LETTERS_AND_DIGITS, hash_runs, hash_words, mixed, slices
from marketlens.session import ensure_checkpoint_dir

RUN_WORDS = 5
SIMILAR_FROM = 0.8
# A pair at the limit shares a band of 4 with probability 0.41, so one of 20 in 0.99997 of cases.
BANDS, BAND_ROWS = 20, 4
# Texts that neighbours didn't link are compared pair by pair in buckets up to this size, block by block in others.
SMALL_BUCKET = 8
BLOCK = 256


def weighted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every different run of words of each text.

    A text of fewer words than a run has one run with all of them.
    """
    hashes, bounds = hash_words(texts, LETTERS_AND_DIGITS)
    counts = np.diff(bounds)
    runs = hash_runs(hashes, RUN_WORDS)
    of = np.repeat(np.arange(len(counts)), counts)[: len(runs)]
    inside = np.arange(len(runs)) + RUN_WORDS <= bounds[of + 1]
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    whole = np.array([hash_runs(hashes[bounds[i] : bounds[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
    of, runs = np.concatenate([of[inside], short]), np.concatenate([runs[inside], whole])
    order = np.lexsort((runs, of))
    of, runs = of[order], runs[order]
    new = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (runs[1:] != runs[:-1])])[: len(of)])
    return of[new], runs[new], np.diff(np.concatenate([new, [len(of)]]))


def uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(of: np.ndarray, runs: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash: the first point that falls into each of ``size`` registers, per text.

    Every run has a Poisson process over time and weight, the same in all texts. Its weight axis
    is cut into (0,1], (1,2], (2,4], (4,8] and so on, so that heavy runs take few processes;
    points above the run's weight in a text don't count there. Later points than needed to fill
    all registers are not drawn; where some stay empty, the text is done again for longer.
    """
    out = np.full((texts, size), np.inf)
    total = np.bincount(of, weights, texts)
    until = size * (np.log(size) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        rows = np.flatnonzero(todo[of])
        levels = np.ceil(np.log2(np.maximum(weights[rows], 1))).astype(np.int64) + 1
        row, level = np.repeat(rows, levels), np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
        width = np.maximum(low, 1.0)
        text, weight, time = of[row], weights[row], np.zeros(len(row))
        state = mixed(runs[row] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        while len(state):
            state = mixed(state + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(uniform(state)) / width
            keep = time <= until[text]
            state, time, text, weight, low, width = (x[keep] for x in (state, time, text, weight, low, width))
            other = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            counts = low + width * uniform(mixed(other)) <= weight
            np.minimum.at(out.reshape(-1), text[counts] * size + (other[counts] % np.uint64(size)).astype(np.int64), time[counts])
        todo &= np.isinf(out).any(axis=1)
        until = until * 2
    return out


def with_bands(docs: DataFrame) -> DataFrame:
    """Per document: a digest of its text and a hash for each band of its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            of, runs, weights = weighted_runs(part.column("text"))
            found = signatures(of, runs, weights, part.num_rows, BANDS * BAND_ROWS)
            bands = hash_runs(found.view(np.uint64).reshape(-1), BAND_ROWS)[::BAND_ROWS].view(np.int64) if part.num_rows else np.zeros(0, np.int64)
            at = np.concatenate([[0], np.cumsum(np.where(np.isinf(found[:, 0]), 0, BANDS))]).astype(np.int32)
            bands = bands[np.repeat(~np.isinf(found[:, 0]), BANDS)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("content"), pa.ListArray.from_arrays(pa.array(at), pa.array(bands))],
                                             names=["doc_id", "content", "bands"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.unhex(F.md5("text")).alias("content"), "text")
    return texts.mapInArrow(run, "doc_id bigint, content binary, bands array<bigint>")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of pairs (a, b) of digests, those whose texts are similar, by exact weighted overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            sides = []
            for name in ("text_a", "text_b"):
                of, runs, weights = weighted_runs(part.column(name))
                at = np.searchsorted(of, np.arange(part.num_rows + 1))
                sides.append([(runs[i:j], weights[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)])
            good = []
            for (x, m), (y, n) in zip(*sides, strict=True):
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                common = np.minimum(m[i], n[j]).sum()
                good.append(bool(common >= SIMILAR_FROM * (m.sum() + n.sum() - common)))
            yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    a, b = (texts.select(F.col("content").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def joined_roots(block: pa.Table) -> pa.Table:
    """Pairs (a, b) of roots that similar texts of a block link, as few as tell which belong together.

    Overlaps of all texts come from one matrix product over the runs that two texts or more have.
    A run that a text has n times counts as n different ones, so that common ones add up to the weighted overlap.
    """
    size = block.num_rows
    of, runs, weights = weighted_runs(block.column("text").combine_chunks())
    nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    of, runs = np.repeat(of, weights), mixed(np.repeat(runs, weights) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.bincount(of, minlength=size)
    order = np.argsort(runs)
    of, runs = of[order], runs[order]
    new = np.concatenate([[True], runs[1:] != runs[:-1]])[: len(runs)]
    column = np.cumsum(new) - 1
    several = np.bincount(column) > 1
    of, column = of[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    common = np.zeros((size, size))
    for start in range(0, int(several.sum()), 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((size, column[j - 1] - start + 1), np.float32)
        has[of[i:j], column[i:j] - start] = 1
        common += has @ has.T
    roots = block.column("root").to_pylist()
    number = np.unique(np.array([r.hex() for r in roots]), return_inverse=True)[1]
    tied = (common >= SIMILAR_FROM * (total[:, None] + total - common)) | (number[:, None] == number)
    least, before = np.arange(size), None
    while not np.array_equal(least, before):
        least, before = np.where(tied, least, size).min(axis=1), least
    pairs = {(roots[i], roots[j]) for i, j in enumerate(least) if number[i] != number[j]}
    return pa.table({c: pa.array([p[k] for p in pairs], pa.binary()) for k, c in enumerate("ab")})


def pairs_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare all texts of each bucket (``band``, ``key``, its size ``n``): the pairs of roots to join.

    A bucket is cut into blocks, and every two of them meet in a task, so no task holds a whole bucket.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    cut = members.withColumn("own", F.pmod(F.xxhash64("content"), blocks)).withColumn(
        "other", F.explode(F.filter(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda k: (k != F.col("own")) | (blocks == 1))))
    met = cut.select("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "content", "root")
    return met.join(texts, "content").groupBy("band", "key", "low", "high").applyInArrow(joined_roots, "a binary, b binary").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node (``root``) of each connected part, for all nodes of ``edges`` (a, b) but the roots.

    Nodes are tied to ever smaller neighbours until every tie leads straight to a root.
    """
    ties = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select(F.col("a").alias("content"), F.col("b").alias("root"))
        before = state
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        ties = small.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every ``doc_id`` with the least doc_id of its group (``group_id``) and the group's size.

    ``content`` is a digest of the text, so that rows stay apart where an id is used twice, and
    ``is_first`` tells the one text of each group that stays when copies go.

    Texts are in one group if a chain of similar pairs links them. A bucket of candidates is put in
    order by the bands that follow, which brings its most similar texts next to each other, and each
    is compared with the two before it. That joins many near copies without comparing all of them.
    Where a bucket still holds texts of several groups, all of them are then compared, so every similar
    pair that shares a bucket counts. That takes time with the square of such a bucket's size.

    Null texts, and texts without words unless they are equal, stay alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = with_bands(docs).checkpoint()
    unique = signed.where("content is not null").groupBy("content").agg(F.first("bands").alias("bands"))
    turned = F.transform("bands", lambda _, i: F.concat(F.slice("bands", i + 1, BANDS), F.slice("bands", 1, i)))
    members = unique.select("content", F.posexplode(turned).alias("band", "further")).withColumn("key", F.get("further", 0)) \
        .withColumn("further", F.slice("further", 2, 4))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = members.join(shared, ["band", "key"]).select("band", "key", "further", "content").checkpoint()
    wanted = buckets.select("content").distinct()
    texts = docs.select(F.unhex(F.md5("text")).alias("content"), "text").join(wanted, "content").dropDuplicates(["content"]).checkpoint()

    inside = Window.partitionBy("band", "key").orderBy("further", "content")
    beside = buckets.select("content", *[F.lag("content", n).over(inside).alias(f"near_{n}") for n in (1, 2)])
    near = beside.select("content", F.explode(F.array("near_1", "near_2")).alias("other")).where("other is not null").select(
        F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct().checkpoint()
    linked = similar_pairs(near, texts).checkpoint()
    roots = components(linked)

    placed = buckets.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    mixed_keys = placed.groupBy("band", "key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("n")) \
        .where("x <> y").select("band", "key", "n")
    apart = placed.join(mixed_keys, ["band", "key"]).checkpoint()
    left, right = (apart.where(F.col("n") <= SMALL_BUCKET).select("band", "key", F.col("content").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    rest = left.join(right, ["band", "key"]).where("a < b and root_a <> root_b").select("a", "b").distinct()
    more = similar_pairs(rest.join(near, ["a", "b"], "left_anti"), texts).unionByName(
        pairs_in_blocks(apart.where(F.col("n") > SMALL_BUCKET), texts))
    roots = components(roots.select(F.col("content").alias("a"), F.col("root").alias("b")).unionByName(more))

    grouped = signed.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    row = F.struct("doc_id", "content")
    ids = grouped.where("root is not null").groupBy("root").agg(F.min(row).alias("first"), F.count("*").alias("group_size"))
    return grouped.join(ids, "root", "left").select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "content", F.coalesce(row == F.col("first"), F.lit(True)).alias("is_first"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
