"""Exact search for the vectors with the greatest inner products, as a join of Voronoi cells.

Queries and data go to the nearest of a few pivot vectors. From summaries of the cells alone
follows, for all queries of a cell together, a score that their k-th best match reaches at
least. A data vector is copied to a query cell only if it can reach that score there; each
cell is then solved on its own, in blocks of bounded size, and the blocks' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 16
QUERY_BLOCK = 1 << 10
DATA_BLOCK = 1 << 14
STEPS = 256.0


def whole_numbers(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector with floor(256 * x) of its components; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = np.floor(STEPS * np.asarray(vectors.flatten(), np.float64))
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; exact, in floating point where every sum fits its 53 bits."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(n, 1) < 2**53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def usable(vector: Column) -> Column:
    """A vector that is there and whose components all are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot, its distance from it and its length."""
    half = (pivots**2).sum(axis=1) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column("vector"))
            cell = np.argmax(products(x, pivots) - half, axis=1)
            width = max(x.shape[1], pivots.shape[1])
            wide = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, pivots)]
            far = np.linalg.norm(wide[0] - wide[1][cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far), pa.array(np.linalg.norm(x, axis=1))],
                names=[*batch.schema.names, "cell", "far", "size"])

    return vectors.mapInArrow(run, "id bigint, vector array<double>, cell int, far double, size double")


def least_scores(pivots: np.ndarray, reach: dict[int, float], nearest: dict[int, list[float]], k: int) -> dict[int, float]:
    """Per query cell, a score that the k-th match of each of its queries reaches at least.

    ``reach`` is the greatest distance of a cell's queries from its pivot, ``nearest`` has the
    least distances of each data cell. One match more is asked for, as a query may be its own.
    """
    found = {}
    for cell, u in reach.items():
        p = pivots[cell]
        bounds = [p @ pivots[j] - np.linalg.norm(p) * r - u * (np.linalg.norm(pivots[j]) + r) for j, rs in nearest.items() for r in rs]
        best = sorted(bounds, reverse=True)
        found[cell] = float(best[k]) if len(best) > k else -math.inf
    return found


def top_matches(queries: DataFrame, vectors: DataFrame, k: int, pivot_count: int = PIVOTS) -> DataFrame:
    """The k vectors with the greatest inner products for each query, by rank from 1.

    Both tables have an ``id`` and a ``vector``, whose components count as floor(256 * x). A
    query is no match for itself, nor are other rows with its id; equal scores go by the
    smaller id. Null vectors, and those with a null or non-finite component, take no part;
    where fewer than k are left, all are returned.
    """
    queries, vectors = (t.select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>")).where(usable(F.col("vector")))
                        for t in (queries, vectors))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivot_count).select("vector").toArrow().column("vector")
    result = "query_id bigint, vec_id bigint, score bigint"
    if not len(chosen):
        return queries.sparkSession.createDataFrame([], result).withColumn("rank", F.lit(1))
    pivots = np.unique(whole_numbers(chosen), axis=0)
    data, asked = with_cells(vectors, pivots), with_cells(queries, pivots)

    near = Window.partitionBy("cell", "part").orderBy("far")
    least = data.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))).withColumn("n", F.row_number().over(near)) \
        .where(F.col("n") <= k + 1).groupBy("cell").agg(F.slice(F.array_sort(F.collect_list("far")), 1, k + 1).alias("far"))
    nearest = {r["cell"]: r["far"] for r in least.collect()}
    summary = {r["cell"]: r for r in asked.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect()}
    floor = least_scores(pivots, {c: r["far"] for c, r in summary.items()}, nearest, k)
    data_blocks = -(-vectors.count() // DATA_BLOCK)
    cells = sorted(summary)
    reach = np.array([summary[c]["far"] for c in cells])
    lowest = np.array([floor[c] for c in cells])

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column("size"))
            most = products(whole_numbers(batch.column("vector")), pivots[cells]) + np.outer(size, reach)
            wanted = most * (1 + 1e-9 * np.sign(most)) + 1 >= lowest  # leaves room for rounding
            for i, cell in enumerate(cells):
                rows = batch.select(["id", "vector"]).filter(pa.array(wanted[:, i]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([cell] * len(rows), pa.int32())], names=["id", "vector", "cell"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = np.asarray(right.column("id")), whole_numbers(right.column("vector"))
        order = np.argsort(ids, kind="stable")
        ids, vectors, out = ids[order], vectors[order], []
        asked_ids, asked = np.asarray(left.column("id")), whole_numbers(left.column("vector"))
        for start in range(0, len(asked_ids) if len(ids) else 0, 128):
            for query, scores in zip(asked_ids[start : start + 128], products(asked[start : start + 128], vectors), strict=True):
                own = ids == query
                scores = np.where(own, np.iinfo(np.int64).min, scores)
                count = min(k, len(ids) - int(own.sum()))
                if count > 0:
                    kth = np.partition(scores, -count)[-count]
                    best = np.flatnonzero(scores >= kth)
                    best = best[np.argsort(-scores[best], kind="stable")][:count]
                    out += [(int(query), int(ids[j]), int(scores[j])) for j in best]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    query_blocks = F.create_map(*[F.lit(x) for c in cells for x in (c, -(-summary[c]["n"] // QUERY_BLOCK))])[F.col("cell")]
    spread = F.pmod(F.xxhash64("id"), F.lit(data_blocks).cast("bigint"))
    left = asked.select("id", "vector", "cell", F.pmod(F.xxhash64("id", F.lit(1)), query_blocks.cast("bigint")).alias("q"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(data_blocks - 1).cast("bigint"))).alias("d"))
    right = data.mapInArrow(copies, "id bigint, vector array<double>, cell int").select(
        "id", "vector", "cell", F.explode(F.sequence(F.lit(0).cast("bigint"), query_blocks.cast("bigint") - 1)).alias("q"), spread.alias("d"))
    matches = left.groupBy("cell", "q", "d").cogroup(right.groupBy("cell", "q", "d")).applyInArrow(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_matches(vectors.where(F.col("id") % 50 == 0), vectors, 5)
    return found.select("query_id", "rank", "vec_id", "score")
