"""Network and edition queries against plain Python over the same rows, and their laws."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ingest_checks as chk
from marketlens.operators import network as net
from marketlens.operators.editions import edition_changes, merged_records
from marketlens.plans.tables import TrafficTables
from marketlens.schema import DIMENSIONS, MAIN_MEASURES, SUMMED_MEASURES

PRODUCT = ("ANO bigint, MES bigint, AEROPORTO_DE_ORIGEM_SIGLA string, AEROPORTO_DE_DESTINO_SIGLA string, PASSAGEIROS_PAGOS bigint, "
           "DECOLAGENS bigint, EMPRESA_ID string")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return TrafficTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def product(spark, rows):
    return spark.createDataFrame(rows, PRODUCT).withColumns({
        "PERIODO": F.make_date("ANO", "MES", F.lit(1)), "ROTA_DIRECIONAL": F.concat_ws(">", "AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_DESTINO_SIGLA")})


def legs_of(rows, year):
    legs = Counter()
    for r in rows:
        if r.ANO == year and r.PASSAGEIROS_PAGOS is not None:
            legs[r.AEROPORTO_DE_ORIGEM_SIGLA, r.AEROPORTO_DE_DESTINO_SIGLA] += r.PASSAGEIROS_PAGOS
    return {k: v for k, v in legs.items() if v > 0}


@pytest.mark.parametrize("connections_per_task", [net.CONNECTIONS_PER_TASK, 7])
def test_unserved_pairs_equal_a_search_of_all_connections(tables, connections_per_task):
    found = net.unserved_pairs(tables.product, connections_per_task).collect()
    years = {r.ANO for r in found}
    assert len(years) == 1
    legs = legs_of(tables.product.collect(), *years)
    after = defaultdict(list)
    for a, b in legs:
        after[a].append(b)
    ways = defaultdict(list)
    for a, via in legs:
        for b in after[via]:
            if a != b and (a, b) not in legs:
                ways[a, b].append((-min(legs[a, via], legs[via, b]), via))
    assert {(r.ORIGEM_ICAO, r.DESTINO_ICAO): (r.CONEXOES, r.MELHOR_CONEXAO, r.PASSAGEIROS_TRECHO_MENOR) for r in found} == {
        pair: (len(w), min(w)[1], -min(w)[0]) for pair, w in ways.items()}
    assert len(found) == len(ways) > 20


def test_no_complete_year_has_no_unserved_pairs(spark):
    assert net.unserved_pairs(product(spark, [(2024, 1, "A", "B", 5, 1, "X"), (2024, 1, "B", "C", 5, 1, "X")])).count() == 0


def test_entries_and_exits(spark):
    rows = [(2024, m, "A", "B", 5, 1, "X") for m in range(1, 7)]  # all along: neither counts
    rows += [(2024, 2, "A", "C", 5, 1, "X"), (2024, 4, "A", "C", 5, 1, "X"), (2024, 3, "A", "C", 0, 1, "X")]  # a pause
    rows += [(2024, 4, "B", "C", 1, 1, "X"), (2024, 4, "B", "D", None, 1, "X"), (None, None, "B", "E", 9, 1, "X")]
    rows += [(2024, 1, "B", "C", 2, 1, None), (2024, 2, "B", "C", 2, 1, None), (2024, 2, "A", "B", -2, 1, "Y")]
    found = {(r.EMPRESA_ID, r.PERIODO.month): (r.ROTAS_INICIADAS, r.ROTAS_ENCERRADAS) for r in net.company_route_entries(product(spark, rows)).collect()}
    assert found == {("X", 2): (["A>C"], []), ("X", 4): (["B>C"], ["A>C", "B>C"]), (None, 2): ([], ["B>C"])}


def test_companies_enter_and_leave_a_route_once(tables):
    entries = net.company_route_entries(tables.product)
    for kind in ("ROTAS_INICIADAS", "ROTAS_ENCERRADAS"):
        routes = entries.select("EMPRESA_ID", F.explode(kind).alias("R"))
        assert 0 < routes.count() == routes.distinct().count()


def test_rankings(spark):
    rows = [(2024, 1, "A", "B", 1, 6, "X"), (2024, 1, "B", "A", 1, 3, "X"), (2024, 1, "C", "A", 1, 3, "X"), (2024, 1, "D", "A", 1, None, "X"),
            (2024, 2, "A", "B", 1, 0, "X")]
    found = {(r.PERIODO.month, r.ICAO): tuple(r)[2:] for r in net.airport_rankings(product(spark, rows)).collect()}
    assert found == {(1, "A"): (6, 6, 50.0, 50.0, 1, 1), (1, "B"): (3, 6, 25.0, 50.0, 2, 1), (1, "C"): (3, None, 25.0, None, 2, None),
                     (1, "D"): (None, None, None, None, None, None), (2, "A"): (0, None, None, None, 1, None), (2, "B"): (None, 0, None, None, None, 1)}


def test_shares_of_each_month_sum_to_one_hundred(tables):
    sums = net.airport_rankings(tables.product).groupBy("PERIODO").agg(F.sum("PARTICIPACAO_PARTIDAS_PCT"), F.sum("PARTICIPACAO_CHEGADAS_PCT")).collect()
    assert sums and all(s is None or s == pytest.approx(100) for _, *both in sums for s in both)


def test_merged_records_equal_grouping_in_order(tables):
    found = {r.LINHA_DADOS: tuple(r)[1:] for r in merged_records(tables.prepared).collect()}
    groups = defaultdict(list)
    for r in tables.prepared.orderBy("LINHA_DADOS").collect():
        groups[tuple(r[c] for c in DIMENSIONS)].append(r)
    expected = {}
    for records in (g for g in groups.values() if len(g) > 1):
        seen = set()
        for r in records:
            measures = tuple(r[c] for c in SUMMED_MEASURES)
            expected[r.LINHA_DADOS] = (records[0].LINHA_DADOS, len(records), r.PASSAGEIROS_PAGOS, measures in seen)
            seen.add(measures)
    assert found == expected
    merged = chk.ingest_processed_summary(tables.processed).first().GRUPOS_AGREGADOS
    assert len({first for first, *_ in found.values()}) == merged > 0


def test_edition_changes_equal_two_sums(tables):
    old, new = (tables.prepared.where(f"LINHA_DADOS % 10 <> {digit}") for digit in (7, 3))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in edition_changes(old, new).collect()}
    sums = []
    for edition in (old, new):
        totals = edition.groupBy("PERIODO", "ROTA_DIRECIONAL", "EMPRESA_ID").agg(*[F.sum(m) for m in MAIN_MEASURES])
        sums.append({tuple(r)[:3]: tuple(r)[3:] for r in totals.collect()})
    expected = {}
    for key in {*sums[0], *sums[1]}:
        before, after = (s.get(key, (None,) * 5) for s in sums)
        kind = "NOVO" if key not in sums[0] else "RETIRADO" if key not in sums[1] else "REVISTO"
        if kind != "REVISTO" or before != after:
            expected[key] = (kind, *(x for pair in zip(before, after) for x in pair))
    assert found == expected
    assert {kind for kind, *_ in found.values()} == {"NOVO", "RETIRADO", "REVISTO"}
    assert edition_changes(old, old).count() == 0
