"""Quality of documents, learned from labels of whole documents by multiple-instance learning.

A document is a bag of passages. Each passage is described by how it is written, not by what
it says, and encoded by a small layer. Gated attention weighs the passages, since a few may
give a document away, and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.labelled import TRAINING_ROWS, held_out, training_rows
from marketlens.llm.words import BETWEEN_SPACES, find_words, slices, text_bytes

PASSAGE_WORDS = 64
GOOD_FROM = 0.7
HIDDEN = 12
# Numbers that describe a passage.
FEATURES = 10


def byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


LETTERS = byte_set(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
CAPITALS, DIGITS = byte_set(bytes(range(65, 91))), byte_set(b"0123456789")
STOPS = byte_set(b".,;:?')")


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the n + 1 bounds of the documents in them.

    A document without words has one passage whose features are all 0.
    """
    data, _ = text_bytes(texts)
    words = find_words(texts, BETWEEN_SPACES)
    counts = np.diff(words.bounds)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    text_of = np.repeat(np.arange(len(counts)), counts)
    passage = bounds[text_of] + (np.arange(len(text_of)) - words.bounds[text_of]) // PASSAGE_WORDS
    first, last = words.first, words.last
    length = last - first + 1
    again = np.zeros(len(first), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    start, second, end = data[first], data[np.minimum(first + 1, last)], data[last]
    marks = ~(LETTERS | DIGITS | STOPS)
    seen = [np.ones(len(first)), again, CAPITALS[start] & CAPITALS[second] & (length > 1), marks[end], marks[start],
            (length == 1) & marks[start], DIGITS[start], STOPS[end], np.minimum(length, 40) / 10, length > 30]
    n = int(bounds[-1])
    sums = np.stack([np.bincount(passage, x, n) for x in seen], axis=1)
    size = sums[:, :1]
    return np.concatenate([np.log1p(size) / 4, sums[:, 1:] / np.maximum(size, 1)], axis=1), bounds


class AttentionModel:
    """Passage encoder, gated attention and the score of the weighted encoding."""

    def __init__(self, width: int, hidden: int = HIDDEN, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        shapes = {"encode": (width + 1, hidden), "tanh": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "out": (hidden + 1,)}
        self.weights = {k: random.normal(0, 0.5 / np.sqrt(s[0]), s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, bounds[:-1]
        of = np.repeat(np.arange(len(starts)), np.diff(bounds))
        h = np.tanh(x @ w["encode"][1:] + w["encode"][0])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = (t * g) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[of])
        a = e / np.add.reduceat(e, starts)[of]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"of": of, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["out"][1:] + w["out"][0], -30, 30)))}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, bounds)
        of, h, t, g, a = f["of"], f["h"], f["t"], f["g"], f["a"]
        miss = (f["p"] - y) / len(y)
        dz = miss[:, None] * w["out"][1:]
        da = (dz[of] * h).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, bounds[:-1])[of])
        dt, dg = de[:, None] * w["attend"] * g * (1 - t**2), de[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz[of] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h**2)
        return {"encode": np.vstack([dh.sum(axis=0), x.T @ dh]), "tanh": h.T @ dt, "gate": h.T @ dg,
                "attend": (t * g).T @ de, "out": np.concatenate([[miss.sum()], f["z"].T @ miss])}

    def fit(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, seed: int = 7) -> None:
        """Adam over small batches of documents."""
        random, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        epochs = max(epochs, 1500 * batch // max(len(y), 1))
        for epoch in range(epochs):
            for chosen in np.array_split(random.permutation(len(y)), -(-len(y) // batch)):
                rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in chosen])
                cuts = np.concatenate([[0], np.cumsum(np.diff(bounds)[chosen])])
                step += 1
                for k, d in self.gradients(x[rows], cuts, y[chosen]).items():
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.001 * (d**2 - square[k])
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= 0.02 * (1 - epoch / epochs) * change + 1e-5 * self.weights[k]

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.forward(*passages(texts))["p"] if len(texts) else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AttentionModel:
    """Learn from the ``quality`` labels of at most ``most`` documents that aren't held out.

    Spark describes their passages; only those numbers, not the texts, come to the driver.
    Without any labels the model scores every text 0.5.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            x, bounds = passages(part.column("text"))
            features = pa.ListArray.from_arrays(pa.array((bounds * FEATURES).astype(np.int32)), pa.array(x.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), features], names=["doc_id", "label", "features"])

    rows = training_rows(docs, labels, "quality", most).mapInArrow(describe, "doc_id bigint, label double, features array<double>")
    found = rows.toArrow().sort_by("doc_id").combine_chunks()
    model = AttentionModel(FEATURES)
    if len(found):
        features = found.column("features").combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(np.asarray(features.value_lengths()) // FEATURES)])
        model.fit(np.asarray(features.flatten()).reshape(-1, FEATURES), bounds, np.asarray(found.column("label")))
    else:
        model.weights["out"][:] = 0
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole ``text`` is of good quality.

    Null and empty texts get the score of a text without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column("text")))], names=[*part.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
