"""Hard negatives: vectors of another label that score nearly as well as an anchor's best matches.

Vectors are stored by column in blocks: one array per dimension. For each anchor the dimensions
are read in descending order of the anchor's components. The least and greatest
values of the dimensions still unread bound each score from both sides, and candidates that can
no longer be among the first of any wanted range of scores are struck off. What is left
after the last dimension has exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.nearest import usable, whole_numbers
from marketlens.session import scratch_path

ANCHORS_AT_ONCE = 1 << 10
# Size of a block of vectors in memory.
BLOCK_BYTES = 1 << 23
# Before this share of the dimensions is read the bounds rule out next to nothing, so it is read for
# several anchors together; later on, the bounds are looked at after every few dimensions.
READ_AT_FIRST = 0.75
READ_TOGETHER = 64
DIMENSIONS_AT_ONCE = 8

FOUND = "anchor_id bigint, wanted bigint, id bigint, score bigint"


def by_column(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of vectors with one array per dimension, written to the shared folder, and their number."""
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(1, -(-size["n"] * (size["width"] or 0) * 8 // BLOCK_BYTES))

    def turn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        columns = [c.tobytes() for c in whole_numbers(rows.column("vector")).T]
        return pa.table({"block": rows.column("block")[:1], "ids": pa.array([rows.column("id").to_pylist()], pa.list_(pa.int64())),
                         "labels": pa.array([rows.column("label").to_pylist()], pa.list_(pa.int64())),
                         "columns": pa.array([columns], pa.list_(pa.binary()))})

    path = scratch_path(vectors.sparkSession, "vector-columns")
    vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks).cast("bigint"))).groupBy("block") \
        .applyInArrow(turn, "block bigint, ids array<bigint>, labels array<bigint>, columns array<binary>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path), blocks


def read_largest(anchors: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's dimensions in reading order, and all rows' scores over the first of them."""
    order = np.argsort(-np.abs(anchors), axis=1, kind="stable")
    read = np.zeros_like(anchors)
    first = order[:, : int(READ_AT_FIRST * len(columns))]
    np.put_along_axis(read, first, np.take_along_axis(anchors, first, axis=1), axis=1)
    return order, read @ columns


def scan(anchor: np.ndarray, order: np.ndarray, scores: np.ndarray, columns: np.ndarray, ends: np.ndarray,
         ranges: np.ndarray, alive: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that may be among the ``first`` of a range of scores, and their scores.

    ``order`` and ``scores`` are what :func:`read_largest` gives. ``columns`` has a row per
    dimension and ``ends`` their least and greatest values, ``ranges`` has a least and a greatest
    score in each row, and ``alive`` marks the candidates.
    """
    unread = np.zeros((2, len(order) + 1), columns.dtype)
    unread[:, :-1] = np.sort(anchor * ends, axis=0)[:, order][:, ::-1].cumsum(axis=1)[:, ::-1]
    rows = np.flatnonzero(alive)
    scores, at = scores[rows], int(READ_AT_FIRST * len(order))
    while True:
        below, above = unread[:, at]
        keep = np.zeros(len(rows), bool)
        for low, high in ranges:
            if above - below <= high - low:  # some rows may be certain by now
                inside = scores[(scores >= low - below) & (scores <= high - above)]
                if len(inside) >= first:  # these alone fill the range from here up
                    low = max(low, np.partition(inside, -first)[-first] + below)
            keep |= (scores >= low - above) & (scores <= high - below)
        rows, scores = rows[keep], scores[keep]
        if at == len(order):
            return rows, scores
        read = order[at : at + DIMENSIONS_AT_ONCE]
        scores = scores + anchor[read] @ columns[np.ix_(read, rows)]
        at += len(read)


def first_in_ranges(anchors: DataFrame, blocks: DataFrame, block_count: int, first: int, same_label: bool) -> DataFrame:
    """The best ``first`` scores in each wanted range of each anchor, by rank from 1.

    Anchors have an ``id``, ``vector``, ``label`` and an array ``ranges`` of (wanted, low, high),
    where ``wanted`` names the range. Candidates have the anchor's label or, if ``same_label`` is
    false, another one.
    """
    groups = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))

    def solve(asked: pa.Table, block: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        wanted = [a | {"row": i} for i, a in enumerate(asked.select(["id", "label", "ranges"]).to_pylist())]
        for row in range(block.num_rows if asked.num_rows else 0):
            ids, labels = (np.asarray(block.column(c)[row].values) for c in ("ids", "labels"))
            columns = np.frombuffer(b"".join(block.column("columns")[row].as_py())).reshape(-1, len(ids))
            vectors = whole_numbers(asked.column("vector"))
            width = min(len(columns), vectors.shape[1])
            columns, vectors = columns[:width], vectors[:, :width]
            if np.abs(columns).max(initial=0) * np.abs(vectors).max(initial=0) * width >= 2**53:
                columns, vectors = columns.astype(np.int64), vectors.astype(np.int64)  # sums no longer fit a double
            ends = np.stack([columns.min(axis=1), columns.max(axis=1)])
            for start in range(0, len(vectors), READ_TOGETHER):
                some = slice(start, start + READ_TOGETHER)
                orders, read = read_largest(vectors[some], columns)
                for a, order, scores in zip(wanted[some], orders, read, strict=True):
                    limits = np.array([(r["low"], r["high"]) for r in a["ranges"]], columns.dtype)
                    alive = ((labels == a["label"]) == same_label) & (ids != a["id"])
                    rows, scores = scan(vectors[a["row"]], order, scores, columns, ends, limits, alive, first)
                    for (low, high), r in zip(limits, a["ranges"], strict=True):
                        inside = np.flatnonzero((scores >= low) & (scores <= high))
                        best = inside[np.argsort(-scores[inside], kind="stable")][:first]  # ids ascend within a block
                        found.append(np.stack([np.full(len(best), a["id"]), np.full(len(best), r["wanted"]),
                                               ids[rows[best]], scores[best].astype(np.int64)]))
        columns = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
        return pa.table([pa.array(c) for c in columns], names=["anchor_id", "wanted", "id", "score"])

    def numbers(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    part = F.pmod(F.xxhash64("id"), F.lit(groups).cast("bigint")).alias("part")
    asked = anchors.select("id", "vector", "label", "ranges", part, numbers(block_count).alias("block"))
    found = asked.groupBy("block", "part").cogroup(blocks.select("*", numbers(groups).alias("part")).groupBy("block", "part")) \
        .applyInArrow(solve, FOUND)
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best matches, the best-scored vectors of other labels just below.

    Both tables have an ``id``, a ``vector``, whose components count as floor(256 * x), and a
    ``label``; other columns are ignored. Scores are inner products, ties go by the smaller id. An
    anchor's positives are its best matches of the same label. Its negatives for one of them score
    between ``low_percent`` and ``high_percent`` of it, so a positive below 0 has none.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of
    rows that share an id, the one with the least label, then the least vector, counts.
    """
    def clean(table: DataFrame) -> DataFrame:
        table = table.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"))
        return table.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))) \
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector")

    anchors = clean(anchors)
    blocks, block_count = by_column(clean(vectors))
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("wanted"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    path = scratch_path(vectors.sparkSession, "positives")  # read twice below
    first_in_ranges(anchors.withColumn("ranges", everything), blocks, block_count, positives, True) \
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    found = vectors.sparkSession.read.parquet(path)
    score = F.col("positive_score")
    ranges = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("wanted"), F.ceil(score * low_percent / 100).alias("low"),
        F.floor(score * high_percent / 100).alias("high"))).alias("ranges"))
    near = first_in_ranges(anchors.join(ranges, "id"), blocks, block_count, negatives, False)
    return near.withColumnRenamed("wanted", "positive_id").join(found, ["anchor_id", "positive_id"]) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
