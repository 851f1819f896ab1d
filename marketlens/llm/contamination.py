"""Finds passages of benchmark items in documents by winnowed fingerprints.

Of every few neighbouring word runs only the one with the least hash is kept, in documents
and items alike. Any passage of ``passage`` words that both share then has at least one kept
run in common, so few hashes are looked up and no shared passage is missed. A common run is
extended to both sides to the full passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import LETTERS_AND_DIGITS, hash_runs, hash_words, slices

PASSAGE_WORDS = 13
RUN_WORDS = 7
# Benchmark text that documents are compared with in one pass; more text takes more passes.
PASS_BYTES = 16 << 20
HIT_TYPE = "struct<n_words bigint, spans array<struct<first:bigint,end:bigint>>, item_ids array<string>>"
_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])
_HIT = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("item_ids", pa.list_(pa.string()))])


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash in every ``window`` neighbouring ones, the last of equals."""
    if not len(runs):
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, min(window, len(runs)))[:, ::-1]
    last = np.arange(len(views)) + views.shape[1] - 1
    return np.unique(last - np.argmin(views, axis=1))


class ItemIndex:
    """Fingerprints of benchmark items, with the items' words to extend matches."""

    def __init__(self, items: list[tuple[str, str]], passage: int = PASSAGE_WORDS, run: int = RUN_WORDS) -> None:
        self.names = [str(i) for i, _ in items]
        hashes, at = hash_words(pa.array([t for _, t in items], pa.string()), LETTERS_AND_DIGITS)
        self.words = [hashes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        self.passage = passage
        # An item shorter than a passage counts as a whole: each run of its length is looked up.
        kinds: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, words in enumerate(self.words):
            if len(words):
                kind = (run, passage - run + 1) if len(words) >= passage else (len(words), 1)
                hashes = hash_runs(words, kind[0])
                for p in winnow(hashes, kind[1]).tolist():
                    kinds[kind][int(hashes[p])].append((i, p))
        self.kinds = [(k, np.sort(np.array(list(found), np.uint64)), found) for k, found in kinds.items()]

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, its word, item and the item's word, for each fingerprint in common."""
        for (run, window), keys, places in self.kinds:
            runs = hash_runs(hashes, run)
            kept = winnow(runs, window)  # windows over two texts add positions and take none away
            near = np.minimum(np.searchsorted(keys, runs[kept]), len(keys) - 1)
            for p in kept[keys[near] == runs[kept]].tolist():
                doc = int(np.searchsorted(bounds, p, "right")) - 1
                if p + run <= bounds[doc + 1]:
                    for item, q in places[int(runs[p])]:
                        yield doc, p - int(bounds[doc]), item, q

    def hits(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, dict[tuple[int, int], list[list[int]]]]:
        """Per document and (item, shift between the two): stretches of words they share."""
        found: dict[int, dict[tuple[int, int], list[list[int]]]] = defaultdict(lambda: defaultdict(list))
        for doc, p, item, q in self.candidates(hashes, bounds):
            seen = found[doc][item, p - q]
            if any(a <= p < b for a, b in seen):
                continue
            text, words = hashes[bounds[doc] : bounds[doc + 1]], self.words[item]
            low, high = p - min(p, q), p + min(len(text) - p, len(words) - q)
            same = text[low:high] == words[low - p + q : high - p + q]
            differ = np.flatnonzero(~same) + low
            k = int(np.searchsorted(differ, p))
            seen.append([int(differ[k - 1]) + 1 if k else low, int(differ[k]) if k < len(differ) else high])
        return found


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Merge overlapping and touching stretches."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def benchmark_parts(benchmark: DataFrame, most: int = PASS_BYTES) -> Iterator[list[tuple[str, str]]]:
    """Items with text, in lists of ``most`` bytes or one longer item."""
    part, size = [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if part and size + len(row.text) > most:
            yield part
            part, size = [], 0
        part.append((row.item_id, row.text))
        size += len(row.text)
    yield part


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Add ``overlap``: the document's words, its stretches found in the benchmark, and their items.

    A stretch counts from ``passage`` consecutive words of an item on, or the whole of a shorter
    item. Words are runs of letters and digits, in any case. Null and empty texts have no words;
    items without words are ignored. Documents stay where they are: each pass hands a bounded
    part of the benchmark to all tasks, and adds what it finds.
    """
    marked = docs.drop("overlap").withColumn("overlap", F.lit(None).cast(HIT_TYPE))
    for part in benchmark_parts(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(part, passage))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for piece in (p for b in batches for p in slices(b, "text")):
                hashes, bounds = hash_words(piece.column("text"), LETTERS_AND_DIGITS)
                found, rows = index.hits(hashes, bounds), []
                for i, (n, old) in enumerate(zip(np.diff(bounds).tolist(), piece.column("overlap").to_pylist(), strict=True)):
                    spans = [(s["first"], s["end"]) for s in old["spans"]] if old else []
                    items = set(old["item_ids"]) if old else set()
                    for (item, _), runs in found.get(i, {}).items():
                        whole = [s for s in runs if s[1] - s[0] >= min(index.passage, len(index.words[item]))]
                        spans += whole
                        items |= {index.names[item]} if whole else set()
                    rows.append({"n_words": n, "spans": [{"first": a, "end": b} for a, b in joined(spans)],
                                 "item_ids": sorted(items)})
                at = piece.schema.get_field_index("overlap")
                columns = [*piece.columns[:at], pa.array(rows, _HIT), *piece.columns[at + 1 :]]
                yield pa.RecordBatch.from_arrays(columns, names=piece.schema.names)

        marked = marked.mapInArrow(run, marked.schema)
    return marked


def overlap_columns(marked: DataFrame) -> DataFrame:
    """Add word counts and the decision: a twentieth of the words or more is benchmark text."""
    hit = F.aggregate("overlap.spans", F.lit(0).cast("bigint"), lambda a, s: a + s["end"] - s["first"])
    return marked.withColumns({"n_words": F.col("overlap.n_words"), "n_hit": hit}).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and the decision."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = overlap_columns(find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("overlap.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"), "contaminated")
