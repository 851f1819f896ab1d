"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers encode the same bytes. Where tokens of both end at the same byte, the text is cut
into groups; tokens of a group that share bytes are linked. Most groups are one token on each
side with the same bytes, and an array has the counterpart of every id of the first vocabulary.
Links of that kind are counted in a vector as long as this vocabulary. Only the other links, of
tokens that are cut differently, are shuffled as pairs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlens.llm.words import slices
from marketlens.session import scratch_path

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Text stretches whose groups are remembered by each worker.
REMEMBERED = 500_000

LINKS = "struct<same: array<struct<a: int, n: int>>, pairs: array<struct<a: int, b: int, n: int>>>"
ALIGNMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links " + LINKS


def byte_level(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(map(_byte_letters().__getitem__, token))


@cache
def _byte_letters() -> dict[str, int]:
    """The byte of each letter: letters up to 255 stand for themselves, the others for the rest in order."""
    letters = sorted(ByteLevel.alphabet())
    plain = {c: ord(c) for c in letters if ord(c) < 256}
    return plain | dict(zip(letters[len(plain):], sorted(set(range(256)) - set(plain.values())), strict=True))


class Aligner:
    """Groups and links of the tokens of a byte-level (A) and a piece (B) vocabulary."""

    # Neither tokenizer joins anything over these cuts: before a run of spaces and line breaks
    # that follows something else, and between letters and a mark.
    stretches = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!? \n])|[ \n]*[^ \n]+|[ \n]+").findall
    other_space = re.compile(r"[^\S \n]").search
    over_cut = re.compile(f"[^{SPACE}]{SPACE}|\n|[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?]").search

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a_lib = Tokenizer.from_file(byte_file)
        self.a_lib.encode_special_tokens = True  # their names in a text are ordinary text
        self.b_lib = lib = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        vocabulary = self.a_lib.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = byte_level(token)
        pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        # Pieces last: a byte has an id of its own only for characters without a piece.
        by_bytes = {self.b_bytes[i]: i for i in sorted(range(len(pieces)), key=lambda i: not lib.is_byte(i))}
        self.counterpart = np.array([by_bytes.get(x, -1) for x in self.a_bytes])
        self.can_cut = not any(self.over_cut(p) for p in pieces)
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    def cut(self, text: str) -> list[str]:
        return self.stretches(text) if self.can_cut and not self.other_space(text) else [text]

    def learn(self, stretches: list[str]) -> None:
        """Encode and align stretches. Those that either tokenizer changes get None."""
        of_a = self.a_lib.encode_batch_fast(stretches, add_special_tokens=False)
        # The library puts a space first; a line break keeps it apart, and both are left out again.
        of_b = self.b_lib.encode(["\n" + s for s in stretches], num_threads=1)
        for stretch, a, b in zip(stretches, of_a, of_b, strict=True):
            self.known[stretch] = self.align(stretch.encode(), a.ids, b[2:])

    def align(self, text: bytes, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """Tokens of each side, groups, the groups as text, and links as 64-bit numbers."""
        a_bytes, b_bytes = ([known[i] for i in ids] for known, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        if not b"".join(a_bytes) == text == b"".join(b_bytes):
            return None
        links, groups = [], []
        i = j = first_i = first_j = 0
        a_end, b_end, width = len(a_bytes[0]), len(b_bytes[0]), len(self.b_bytes)
        while True:
            links.append(a[i] * width + b[j])
            at = a_end, b_end
            if at[0] <= at[1]:
                i += 1
                a_end += len(a_bytes[i]) if i < len(a) else 0
            if at[1] <= at[0]:
                j += 1
                b_end += len(b_bytes[j]) if j < len(b) else 0
            if at[0] == at[1]:
                groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
                first_i, first_j = i, j
                if i == len(a):
                    return len(a), len(b), len(groups), ";".join(groups), np.array(links, "<i8").tobytes()

    def align_texts(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ALIGNMENT for some texts."""
        cut = [self.cut(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(list({s for parts in cut for s in parts if s not in self.known}))
        counts, groups, links = np.zeros((len(texts), 3), np.int64), [""] * len(texts), [b""] * len(texts)
        for row, parts in enumerate(cut):
            found = list(map(self.known.__getitem__, parts))
            if found and None not in found:
                *numbers, written, linked = zip(*found, strict=True)
                counts[row], groups[row], links[row] = [*map(sum, numbers)], ";".join(written), b"".join(linked)
        lengths = np.array([len(x) // 8 for x in links])
        width, kinds = len(self.b_bytes), len(self.a_bytes) * len(self.b_bytes)
        rows = np.repeat(np.arange(len(texts)), lengths)
        both, n = np.unique(rows * kinds + np.frombuffer(b"".join(links), "<i8"), return_counts=True)
        rows, a, b = both // kinds, both % kinds // width, both % width
        same = self.counterpart[a] == b

        def lists(keep: np.ndarray, **fields: np.ndarray) -> pa.Array:
            at = np.searchsorted(rows[keep], np.arange(len(texts) + 1)).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(x[keep].astype(np.int32)) for x in fields.values()], names=list(fields))
            return pa.ListArray.from_arrays(pa.array(at), values)

        linked = pa.StructArray.from_arrays([lists(same, a=a, n=n), lists(~same, a=a, b=b, n=n)], names=["same", "pairs"])
        return [*map(pa.array, counts.T), pa.array(lengths), pa.array(groups, pa.string()), linked]


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The tokenizers of two files, loaded once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return Aligner(*(f if os.path.exists(f) else SparkFiles.get(os.path.basename(f)) for f in (byte_file, piece_file)))


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Add the aligned tokens of each whole ``text``, with a space put first.

    ``groups`` lists the ids of every group, those of the byte-level tokenizer first, as
    ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count them. ``links``
    has each kind of link once, with how often it occurs: ``same`` for ids with equal bytes,
    ``pairs`` for the others. A text that is null or empty, or that one of the tokenizers doesn't
    give back byte for byte, has no tokens. Columns with these names are replaced; all others and
    the rows stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                new = aligner(byte_file, piece_file).align_texts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *added.names])

    added = StructType.fromDDL(ALIGNMENT)
    kept = docs.drop(*(name for name in added.names if name != "text"))
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are in the corpus.

    A link counts as often as there are rows that have it. ``count_sum`` adds this up over all
    links of a row; ``n_best`` tells how many of them no other link of the same first token
    exceeds. The rows are written once to the shared folder, as they are read several times.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "token-links")
    kept = [F.col(f"`{c}`") for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"), "links").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")

    def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.asarray(batch.column("same").flatten().field("a"))
            more = np.bincount(ids, minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], names=["a", "n"])

    same = rows.select("links.same").mapInArrow(count_same, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n"))
    pairs = rows.select(F.explode("links.pairs").alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n"))
    counts = same.select("a", F.lit(None).cast("int").alias("b"), "n").unionByName(pairs.withColumn("a", F.col("a").cast("bigint")))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).cast("bigint").alias("best")) \
        .write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    known = counts.where("b is null").select("a", "n", "best").toArrow()  # no longer than the vocabulary
    ids = np.asarray(known.column("a"))
    vectors = np.zeros((2, int(ids.max(initial=-1)) + 1), np.int64)
    vectors[:, ids] = known.column("best"), known.column("n")

    def score_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, at = batch.column("same").flatten(), np.cumsum([0, *batch.column("same").value_lengths().to_pylist()])
            sums = np.cumsum(np.asarray(links.field("n")) * vectors[:, np.asarray(links.field("a"))], axis=1)
            sums = np.diff(np.pad(sums, ((0, 0), (1, 0)))[:, at])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], names=["row", "n_best", "count_sum"])

    of_same = rows.select("row", "links.same").mapInArrow(score_same, "row bigint, n_best bigint, count_sum bigint")
    linked = rows.select("row", F.explode("links.pairs").alias("p")).select("row", "p.a", "p.b", F.col("p.n").alias("times"))
    of_pairs = linked.join(counts.where("b is not null"), ["a", "b"]) \
        .select("row", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = of_same.unionByName(of_pairs).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.select("row", "kept").join(sums, "row").select("kept.*", "n_best", "count_sum")


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its aligned tokens in numbers, and a digest of the groups."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_texts(docs, *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links")
    return score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
