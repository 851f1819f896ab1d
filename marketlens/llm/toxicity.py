"""Toxicity of documents by weak supervision.

Many voters each look for one insult or word stem, or for several of them together, and are
often wrong or silent. A generative model of their votes estimates how far each can be trusted
and which of them say the same thing, and gives every training text a probability of being
toxic. A linear classifier learns those probabilities and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.labelled import TRAINING_ROWS, held_out, training_rows
from marketlens.llm.words import LETTERS_AND_DIGITS, find_words, hash_words, slices

TOXIC_FROM = 0.3
# Insults that are always looked for; further words and stems are taken from labelled texts.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
STEM_BYTES = (5, 6, 7, 8)
MOST_TERMS = 200


def occurrences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of every word, then of the stems of every length."""
    words = find_words(texts, LETTERS_AND_DIGITS, STEM_BYTES)
    of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    yield of, words.hashes
    for n, starts in words.starts.items():
        longer = words.last - words.first >= n
        yield of[longer], starts[longer] ^ np.uint64(n)


def count_terms(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """How often each term (sorted hashes of words and stems) occurs in each text."""
    counts = np.zeros((len(texts), len(terms)))
    maybe = np.zeros(1 << 16, bool)
    maybe[terms & np.uint64(0xFFFF)] = True
    for of, hashes in occurrences(texts) if len(terms) else ():
        near = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(terms, hashes[near]), len(terms) - 1)
        same = terms[place] == hashes[near]
        np.add.at(counts, (of[near[same]], place[same]), 1)
    return counts


def telling_terms(rows: DataFrame, most: int = MOST_TERMS) -> np.ndarray:
    """The insults, and at most ``most`` words and stems that occur mainly in texts labelled toxic.

    ``rows`` have a ``text`` and a ``label``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            toxic = np.asarray(part.column("label"))
            for of, hashes in occurrences(part.column("text")):
                order = np.lexsort((of, hashes))
                of, hashes = of[order], hashes[order]
                once = np.concatenate([[True], (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])])[: len(of)]
                terms, at, texts = np.unique(hashes[once], return_index=True, return_counts=True)
                toxic_texts = np.add.reduceat(toxic[of[once]], at) if len(at) else np.zeros(0)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(texts), pa.array(toxic_texts)], names=["term", "texts", "toxic"])

    counts = rows.mapInArrow(run, "term bigint, texts bigint, toxic double").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    good = counts.withColumn("trust", F.expr("toxic / (texts + 0.5)")).where("toxic >= 3 and trust >= 0.85")
    found = good.orderBy(F.desc(F.col("trust") * F.log1p("toxic")), "term").limit(most).select("term").toArrow().column("term")
    return np.unique(np.concatenate([fixed_terms(), np.asarray(found, np.int64).view(np.uint64)]))


def fixed_terms() -> np.ndarray:
    return np.sort(hash_words(pa.array(INSULTS), LETTERS_AND_DIGITS)[0])


def training_counts(rows: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each term occurs in each labelled text, and the labels; no text leaves its task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            counts = count_terms(part.column("text"), terms)
            of, place = np.nonzero(counts)
            at = pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.ListArray.from_arrays(at, pa.array(place)),
                                              pa.ListArray.from_arrays(at, pa.array(counts[of, place]))], names=["doc_id", "label", "places", "counts"])

    found = rows.mapInArrow(run, "doc_id bigint, label double, places array<bigint>, counts array<double>").toArrow().sort_by("doc_id").combine_chunks()
    out = np.zeros((len(found), len(terms)), np.float32)
    if len(found):
        places, counts = (found.column(c).combine_chunks() for c in ("places", "counts"))
        out[np.repeat(np.arange(len(found)), np.asarray(places.value_lengths())), np.asarray(places.flatten())] = np.asarray(counts.flatten())
    return out, np.asarray(found.column("label"), np.float64)


def votes(counts: np.ndarray) -> np.ndarray:
    """Each term votes if it occurs; two patterns vote if several terms or many words do."""
    kinds, total = (counts > 0).sum(axis=1), counts.sum(axis=1)
    return np.column_stack([counts > 0, kinds >= 2, kinds >= 4, total >= 4, total >= 8]).astype(np.float32)


class LabelModel:
    """How often each voter votes on toxic and on clean texts, and how much it repeats others."""

    def __init__(self, v: np.ndarray, start: np.ndarray, rounds: int = 25) -> None:
        """From a first guess per text, the texts' classes and the estimates refine each other."""
        spread = v.std(axis=0)
        z = (v - v.mean(axis=0)) / np.where(spread > 0, spread, 1)
        q = start.astype(np.float64)
        for _ in range(rounds):
            self.prior = (q.sum() + 1) / (len(q) + 2)
            self.rates = [(w @ v + 0.05) / (w.sum() + 1) for w in (1 - q, q)]
            # What two voters still have in common among texts of one class, they say only once.
            within = z - np.outer(q, q @ z / max(q.sum(), 1)) - np.outer(1 - q, (1 - q) @ z / max((1 - q).sum(), 1))
            common = np.abs(within.T @ within) / len(v)
            self.share = 1 / np.maximum(1, np.where(common > 0.3, common, 0).sum(axis=0))
            q = self.posterior(v)

    def posterior(self, v: np.ndarray) -> np.ndarray:
        clean, toxic = (np.clip(r, 1e-4, 1 - 1e-4) for r in self.rates)
        yes, no = np.log(toxic / clean) * self.share, np.log((1 - toxic) / (1 - clean)) * self.share
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + v @ yes + (1 - v) @ no, -30, 30)))


class ToxicityModel:
    """A linear classifier over how often the terms occur."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """From the counts of ``terms`` (sorted) in labelled texts; without any, all terms weigh the same."""
        self.terms = terms
        if not len(labels):
            self.weights = np.concatenate([[-3.0], np.full(len(terms) + 2, 2.0)])
            return
        v = np.column_stack([votes(counts), labels.astype(np.float32)])  # who labelled the texts is a voter too
        target = LabelModel(v, labels).posterior(v)
        x = self.features(counts)
        self.weights = np.zeros(x.shape[1])
        pull = np.full(x.shape[1], 0.3)
        pull[0] = 1e-3
        for _ in range(30):  # Newton steps for ridge-penalised logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull)
            self.weights -= np.linalg.solve(curve, x.T @ (p - target) + pull * self.weights)

    @staticmethod
    def features(counts: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(counts)), np.log1p(counts), np.log1p((counts > 0).sum(axis=1)), np.log1p(counts.sum(axis=1))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(count_terms(texts, self.terms)) @ self.weights, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the ``toxic`` labels of at most ``most`` documents that aren't held out.

    Without any labels only the fixed insults count.
    """
    rows = training_rows(docs, labels, "toxic", most)
    terms = telling_terms(rows)
    return ToxicityModel(terms, *training_counts(rows, terms))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole ``text`` is toxic; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column("text")))], names=[*part.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
