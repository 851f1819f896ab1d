"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import hard_negatives

SCHEMA = "id bigint, label int, vector array<double>, ranges string"


def brute_force(rows: list[tuple], anchors: range) -> set[tuple]:
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v, _ in rows}
    labels = {i: label for i, label, _, _ in rows}
    out = set()
    for anchor in anchors:
        scores = {i: int(whole[anchor] @ v) for i, v in whole.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            p = scores[positive]
            near = [i for i in order if labels[i] != labels[anchor] and 50 * p <= 100 * scores[i] <= 95 * p]
            out |= {(anchor, positive, n + 1, i, p, scores[i]) for n, i in enumerate(near[:3])}
    return out


@pytest.mark.parametrize("block_bytes", [hard_negatives.BLOCK_BYTES, 4000])
def test_equal_to_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(400, 12)) + 2 * np.eye(12)[np.arange(400) % 4]
    vectors[200:300] = vectors[1]  # many equal scores
    vectors[7] = -vectors[0]
    rows = [(i, i * 7 % 5, v.round(3).tolist(), "own") for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0] * 12, ""), (901, 1, None, ""), (902, 1, [float("nan")] * 12, ""), (903, 1, [None] * 12, ""), rows[0], rows[3]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table.where("id % 40 = 0"), table).collect()
    assert {tuple(r) for r in found} == brute_force(rows, range(0, 400, 40))
    assert len(found) == len(set(found)) > 50


def test_small_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [], ""), (2, 2, [0.5, 3.0], "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert hard_negatives.mine_hard_negatives(one, none).count() == 0
    assert hard_negatives.mine_hard_negatives(one, one).collect() == [(1, 0, 1, 2, 0, 0)]
