"""Releases replace product and airports together, or not at all."""

from __future__ import annotations

import pytest

from marketlens.operators.editions import route_changes
from marketlens.operators.universe import grain_duplicates, product_summary
from marketlens.plans import releases
from marketlens.plans.tables import GateError
from marketlens.schema import MAIN_MEASURES


def test_route_changes(spark):
    def product(rows):
        full = [(route, month, *[p] * len(MAIN_MEASURES)) for route, month, p in rows]
        return spark.createDataFrame(full, f"ROTA_DIRECIONAL string, PERIODO string, {', '.join(f'{m} bigint' for m in MAIN_MEASURES)}")

    old = product([("A", "1", 5), ("A", "2", 5), ("B", "1", 1), ("C", None, 3), ("D", "1", None), ("E", "1", None)])
    new = product([("A", "1", 2), ("A", "1", 3), ("A", "2", 6), ("A", "3", 1), ("C", None, 4), ("D", "1", None), ("E", "1", 0), ("F", "1", 2)])
    assert {tuple(r) for r in route_changes(old, new).collect()} == {
        ("A", "REVISTA", 2, 10, 12), ("B", "RETIRADA", 1, 1, None), ("C", "REVISTA", 1, 3, 4), ("D", "IGUAL", 0, None, None),
        ("E", "REVISTA", 1, None, 0), ("F", "NOVA", 1, None, 2)}


def test_a_failed_release_changes_nothing_and_earlier_ones_stay(spark, sf0001, tmp_path):
    root = str(tmp_path)
    assert {r.SITUACAO for r in releases.release_edition(spark, sf0001, root).collect()} == {"NOVA"}
    first = releases.edition_in_use(spark, root)
    with pytest.raises(GateError, match="statistics differ"):
        releases.release_edition(spark, sf0001, root, expected={"REGISTROS": -1})
    assert releases.edition_in_use(spark, root) == first
    assert {r.SITUACAO for r in releases.release_edition(spark, sf0001, root).collect()} == {"IGUAL"}
    second = releases.edition_in_use(spark, root)
    releases.use_edition(spark, root, first)
    assert first != second and releases.edition_in_use(spark, root) == first
    assert all(first in table.inputFiles()[0] for table in releases.read_released(spark, root))
    with pytest.raises(ValueError, match="no complete"):
        releases.use_edition(spark, root, "unknown")
