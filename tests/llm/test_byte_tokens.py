"""Byte-level token ids and aligned tokens against the tokenizer libraries and brute force."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import byte_pairs, token_links

# Made up for these tests: odd white space, marks, several scripts, names of special tokens.
TEXTS = [None, "", " ", "a", "the  the\n\n the", "it's 12.5%, isn't it?", "\t tab  and\x1c \x00", "日本語 text 😀é",
         "<|endoftext|> <s>", "▁ is a space to one of them", "ab" * 4000, "a" * 5001, "word, " * 3000, "it's 12.5%, isn't it?"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.byte_pairs(file(byte_pairs.RANKS_FILE))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=tokens.ranks, special_tokens={})


@pytest.fixture
def docs(spark):
    """A repeated row and columns with names that the operators use themselves."""
    rows = [(i, t, "own", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, ids string, row int")


def test_ids_equal_the_library_and_give_the_text_back(docs, library):
    path = file(byte_pairs.RANKS_FILE)
    rows = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode() and r["row"] == 7


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aabts '\n\té日.1"), max_size=40))
def test_joined_halves_equal_the_library(tokens, library, text):
    assert np.frombuffer(tokens.encode(text), "<i4").tolist() == library.encode_ordinary(text)


def test_joining_is_associative(tokens):
    a, b, c = (tokens.tokens(x.encode()) for x in ("unbeliev", "ableinter", "nationally"))
    assert tokens.join(tokens.join(a, b), c) == tokens.join(a, tokens.join(b, c)) == tokens.merge(b"unbelievableinternationally")


def brute_force(text: str | None):
    """Token counts, groups and links of one text, from the libraries and byte offsets alone."""
    by_bytes = Tokenizer.from_file(file(token_links.BYTE_FILE))
    by_bytes.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=file(token_links.PIECE_FILE))
    if not text:
        return 0, 0, "", []
    a, b = by_bytes.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    a_bytes = [token_links.byte_level(t) for t in a.tokens]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, pieces.id_to_piece(b), strict=True)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, "", []
    a_at, b_at = [0, *accumulate(map(len, a_bytes))], [0, *accumulate(map(len, b_bytes))]
    cuts = sorted({*a_at} & {*b_at})
    groups = [(a.ids[a_at.index(s) : a_at.index(e)], b[b_at.index(s) : b_at.index(e)]) for s, e in zip(cuts, cuts[1:])]
    owners = [np.repeat(np.arange(len(x)), list(map(len, x))) for x in (a_bytes, b_bytes)]
    links = [(a.ids[i], b[j]) for i, j in sorted(set(zip(*map(np.ndarray.tolist, owners))))]
    return len(a.ids), len(b), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups), links


def test_links_equal_brute_force(spark):
    texts = [t for t in TEXTS if len(t or "") < 1000] + ["thear tionstha", "x thear.", " aaa aaaaa aa"]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id bigint, text string, n_best string, kept string")
    aligned = token_links.align_texts(docs, file(token_links.BYTE_FILE), file(token_links.PIECE_FILE))
    found = {r.doc_id: r for r in token_links.score_links(aligned).collect()}
    expected = [brute_force(t) for t in texts]
    rows_with = Counter(link for *_, links in expected for link in set(links))
    highest = {a: max(n for (x, _), n in rows_with.items() if x == a) for a, _ in rows_with}
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[i]
        assert r.n_groups == len(groups.split(";")) * bool(groups)
        assert r.count_sum == sum(rows_with[x] for x in links)
        assert r.n_best == sum(rows_with[x] == highest[x[0]] for x in links)
        assert r.kept == "own"
    assert found[TEXTS.index("▁ is a space to one of them")].n_a == 0


def test_no_documents(docs):
    path = file(byte_pairs.RANKS_FILE)
    assert byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs.limit(0), path), path).count() == 0
    aligned = token_links.align_texts(docs.limit(0), file(token_links.BYTE_FILE), file(token_links.PIECE_FILE))
    assert token_links.score_links(aligned).count() == 0
