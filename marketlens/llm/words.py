"""Words of many texts at once, as 64-bit hashes, straight from Arrow's buffers.

Splitting and hashing work on whole batches with numpy, so a task spends no Python step on
a word. The memory in use follows the slice of text being hashed, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text hashed in one go; a longer word or text still works, with more memory.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def folding(separators: bytes) -> np.ndarray:
    """Byte table for :func:`hash_words`: A-Z lower-cased, ``separators`` to 0.

    A zero byte that separates nothing becomes 255, which no UTF-8 text holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words of letters and digits, where every byte outside ASCII counts as a letter.
LETTERS_AND_DIGITS = folding(bytes(b for b in range(128) if not chr(b).isalnum()))
# Everything between ASCII white space.
BETWEEN_SPACES = folding(b" \t\n\v\f\r")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts in them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2**64, as far as asked for."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                                for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up, cls.down


class Words(NamedTuple):
    """Words of a run of texts: those of text i are at ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    first: np.ndarray  # positions of their first and last bytes in the bytes of all texts
    last: np.ndarray
    starts: dict[int, np.ndarray]  # hashes of the first n bytes of each word, by n


def find_words(texts: pa.Array, fold: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words:
    """Find and hash every word of every text; a null text has none."""
    data, at = text_bytes(texts)
    parts: list[list[np.ndarray]] = [[] for _ in range(3 + len(prefixes))]
    begin = 0
    while begin < len(data):
        end = begin + SLICE_BYTES
        while end < len(data):  # no word is cut: go on to the next separator
            near = np.flatnonzero(fold[data[end : end + 4096]] == 0)
            if len(near):
                end += int(near[0])
                break
            end += 4096
        end = min(end, len(data))
        part = fold[data[begin:end]]
        inner = at[(at > begin) & (at < end)] - begin
        is_word = np.concatenate([[False], part != 0, [False]])
        first, last = is_word[1:-1] & ~is_word[:-2], is_word[1:-1] & ~is_word[2:]
        first[inner] = is_word[inner + 1]
        last[inner - 1] = is_word[inner]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _Powers.to(len(part) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)], dtype=np.uint64)])
        ends = [last, *(np.minimum(last, first + n - 1) for n in prefixes)]
        found = [mixed((sums[e + 1] - sums[first]) * down[first]) for e in ends]
        for all_parts, new in zip(parts, [found[0], first + begin, last + begin, *found[1:]], strict=True):
            all_parts.append(new)
        begin = end
    kinds = [np.uint64, np.int64, np.int64] + [np.uint64] * len(prefixes)
    hashes, first, last, *starts = (np.concatenate([np.zeros(0, k), *p]) for k, p in zip(kinds, parts, strict=True))
    return Words(hashes, np.searchsorted(first, at), first, last, dict(zip(prefixes, starts, strict=True)))


def hash_words(texts: pa.Array, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of every text, and the n + 1 bounds of the texts in them."""
    words = find_words(texts, fold)
    return words.hashes, words.bounds


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive words; the i-th result starts at word i."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + count]
    return mixed(out)
