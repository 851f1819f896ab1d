"""SentencePiece token ids for whole texts, and texts from token ids.

A merge-type ("BPE") model joins neighbouring pieces in order of their scores. The same
result follows without replaying the merges of a whole text: take the longest piece at each
position (all of them come from one Aho-Corasick pass), keep it if merging it together with
the piece before leaves both as they are, otherwise try the next shorter one, and go back
when none is left, marking the position as failed so that it is never tried again.

No piece has a space after another character, and none has a line break, so texts are cut
there and the ids of each stretch are remembered; a stretch is mostly one word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from marketlens.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Stretches whose ids are remembered by each worker.
REMEMBERED = 400_000


class Remembered(dict):
    """Results of a function by argument, up to a fixed number of them at a time."""

    def __init__(self, function: Callable, most: int = REMEMBERED) -> None:
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = out = self.function(key)
        return out


class PieceModel:
    """A merge-type model: ids of texts and texts of ids."""

    def __init__(self, path: str) -> None:
        lib = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(lib.get_piece_size())
        byte_ids = {int(lib.id_to_piece(i)[3:-1], 16): i for i in ids if lib.is_byte(i)}
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)}
        pieces = {lib.id_to_piece(i): i for i in ids if i not in special and not lib.is_byte(i)}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError(f"{path}: pieces reach over spaces or line breaks")
        self.scores = {p: lib.get_score(i) for p, i in pieces.items()}
        self.written = [b"" if i in special else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.written[lib.unk_id()] = " ⁇ ".encode()
        for byte, i in byte_ids.items():
            self.written[i] = bytes([byte])
        self.is_byte = np.zeros(len(self.written), bool)
        self.is_byte[list(byte_ids.values())] = True
        self.spaced = {i for p, i in pieces.items() if p[0] == SPACE}
        # A piece that its own merges never produce cannot occur in any encoding.
        usable = {p for p in pieces if len(p) == 1 or self.merge(p) == [p]}
        self.automaton = ahocorasick.Automaton()
        for p in usable:
            self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in usable), None) for p in usable}
        # For each state of the automaton on the way to a piece, the longest piece passed so far.
        self.prefixes = {p[:n]: p[:n] if p[:n] in usable else None for p in usable for n in range(len(p) + 1)}
        for p in sorted(self.prefixes, key=len)[1:]:
            self.prefixes[p] = self.prefixes[p] or self.prefixes[p[:-1]]
        self.most = max(map(len, usable))
        self.as_ids = Remembered(lambda p: np.array(
            [pieces[p]] if p in pieces else [byte_ids.get(b, lib.unk_id()) for b in p.encode()], "<i4").tobytes())
        self.compatible = Remembered(lambda pair: self.merge("".join(pair)) == list(pair))
        self.stretch_ids = Remembered(lambda stretch: b"".join(map(self.as_ids.__getitem__, self.split(stretch))))

    def merge(self, text: str) -> list[str]:
        """The merges themselves: join the best-scored neighbours, the leftmost first, until none fit."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i, pair in enumerate(map(str.__add__, parts[:-1], parts[1:])):
                if pair in scores and (best is None or scores[pair] > best):
                    best, at = scores[pair], i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def longest(self, text: str, at: int) -> str:
        """The longest piece at a position; a character that no piece has stands alone."""
        ahead = text[at : at + self.most]
        return self.prefixes.get(ahead[: self.automaton.longest_prefix(ahead)]) or text[at]

    def split(self, text: str) -> list[str]:
        """Pieces of one stretch by backtracking over the longest matches."""
        failed = bytearray(len(text) + 1)
        pieces, at, piece = [""], 0, self.longest(text, 0)
        while True:
            end = at + len(piece)
            if not failed[end] and (not at or self.compatible[pieces[-1], piece]):
                pieces.append(piece)
                if end == len(text):
                    return pieces[1:]
                at, piece = end, self.longest(text, end)
                continue
            piece = self.shorter.get(piece)
            while piece is None:  # nothing fits here: the piece before must become shorter
                failed[at] = 1
                last = pieces.pop()
                at -= len(last)
                piece = self.shorter.get(last)

    stretches = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit bytes."""
        if not text:
            return b""
        return b"".join(map(self.stretch_ids.__getitem__, self.stretches(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts first.

        Bytes that form no character become one replacement character each.
        """
        if not len(ids):
            return ""
        raw = b"".join(map(self.written.__getitem__, ids.tolist()))
        text = raw.decode("utf-8", "replace") if self.is_byte[ids].any() else raw.decode()
        if "�" in text:
            text = self._decode_bytes(ids)
        lead = next((i for i in ids[:64].tolist() if self.written[i]), None)
        return text[1:] if lead in self.spaced else text

    def _decode_bytes(self, ids: np.ndarray) -> str:
        cuts = np.flatnonzero(np.diff(self.is_byte[ids])) + 1
        out = []
        for run in np.split(ids, cuts):
            raw = b"".join(map(self.written.__getitem__, run.tolist()))
            while raw:
                try:
                    out.append(raw.decode())
                    break
                except UnicodeDecodeError as e:
                    out.append(raw[: e.start].decode() + "�")
                    raw = raw[e.start + 1 :]
        return "".join(out)


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per worker."""
    return PieceModel(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def _per_batch(df: DataFrame, column: str, new: pa.Field, kind: DataType, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Add a column that ``make`` computes from slices of each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column) if column == "text" else (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([*part.columns, make(part)], schema=part.schema.append(new))

    kept = df.drop(new.name)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField(new.name, kind)]))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``: the token ids of each whole ``text``, without begin or end ids.

    A null or empty text has no ids. Rows, their order within partitions and all other
    columns stay as they are; a column that is already called ``ids`` is replaced.
    """
    def make(part: pa.RecordBatch) -> pa.Array:
        model = piece_model(model_file)
        found = [model.encode(t) for t in part.column("text").to_pylist()]
        at = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return _per_batch(docs, "text", pa.field("ids", pa.list_(pa.int32())), ArrayType(IntegerType()), make)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``: the text of each row's ``ids``; no ids, or null, give an empty text."""
    def make(part: pa.RecordBatch) -> pa.Array:
        model, ids = piece_model(model_file), part.column("ids")
        flat, at = np.asarray(ids.flatten()), np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))])
        return pa.array([model.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())

    return _per_batch(encoded, "ids", pa.field("decoded", pa.string()), StringType(), make)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    both = decode_pieces(encode_pieces(docs, model_file).drop("text"), model_file)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
