"""Closed airports and catchment areas against searches in plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from math import asin, cos, radians, sin, sqrt

import pytest

from marketlens.operators import connections as con
from marketlens.plans.tables import TrafficTables

PRODUCT = "ANO bigint, MES bigint, AEROPORTO_DE_ORIGEM_SIGLA string, AEROPORTO_DE_DESTINO_SIGLA string, EMPRESA_ID string, PASSAGEIROS_PAGOS bigint"


def flights(spark, pairs):
    """A complete year in which each pair (origin, destination, passengers, company) flies in January."""
    months = [(2024, m, "A", "B", "X", None) for m in range(1, 13)]
    return spark.createDataFrame(months + [(2024, 1, a, b, c, p) for a, b, p, c in pairs], PRODUCT)


def lost_by_closing(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)

    def reach(start, closed=None):
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen - {closed}
            seen |= new
            todo += new
        return seen

    result = {}
    for airport in near:
        others, parts = reach(airport) - {airport}, []
        while others:
            parts.append(sorted(reach(min(others), airport)))
            others -= set(parts[-1])
        stays = min(parts, key=lambda part: (-len(part), part[0]))
        result[airport] = (len(near[airport]), sorted(x for part in parts if part is not stays for x in part))
    return result


def closures(product):
    return {r.ICAO: (r.LIGACOES, r.AEROPORTOS_ISOLADOS) for r in con.hub_closure_impact(product).collect()}


def test_closed_airports_equal_searches_of_random_networks(spark):
    draw = random.Random(5)
    links = {("A", "B"), ("C", "A"), ("A", "D"), ("D", "A")}
    for network in range(12):  # twelve networks beside each other, from sparse to dense
        names = [f"{network:02}{x}" for x in "ABCDEFGHI"]
        links |= {tuple(draw.sample(names, 2)) for _ in range(7 + network // 2)}
    idle = [("A", "E", 0, "X"), ("E", "E", 5, "X"), ("F", "B", None, "X")]
    found = closures(flights(spark, [(a, b, 1, "X") for a, b in links] + idle))
    assert found == lost_by_closing(links)
    assert found["A"] == (3, ["C", "D"])


def test_closed_airports_of_the_product(spark, sf001):
    product = TrafficTables(spark, sf001).product
    rows = con.last_complete_year(product).groupBy("AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_DESTINO_SIGLA").agg({"PASSAGEIROS_PAGOS": "sum"}).collect()
    assert closures(product) == lost_by_closing([(a, b) for a, b, p in rows if p and p > 0 and a != b])


def test_no_complete_year_has_no_closures(spark):
    assert con.hub_closure_impact(flights(spark, [("A", "B", 5, "X")]).where("MES < 12")).count() == 0


def distance(a, b):
    (la, lo), (lb, lp) = (map(radians, x) for x in (a, b))
    return 2 * 6371 * asin(sqrt(sin((la - lb) / 2) ** 2 + cos(la) * cos(lb) * sin((lo - lp) / 2) ** 2))


def test_nearby_airports_also_at_the_poles_and_the_date_line(spark):
    draw = random.Random(3)
    places = {f"P{i}": (draw.uniform(88.5, 90), draw.uniform(-180, 180)) for i in range(40)}
    places |= {f"D{i}": (draw.uniform(-2, 2), draw.choice([-1, 1]) * draw.uniform(179, 180)) for i in range(40)}
    rows = [(k, *v) for k, v in places.items()] + [("NONE", None, 1.0), ("NULL", None, None)]
    found = {tuple(r) for r in con.nearby_airports(spark.createDataFrame(rows, "ICAO string, LATITUDE double, LONGITUDE double")).collect()}
    near = {(a, b) for a in places for b in places if a == b or distance(places[a], places[b]) <= 100}
    assert found == near | {("NONE", "NONE"), ("NULL", "NULL")} and len(near) > 200


def test_markets_equal_sums_over_nearby_routes(spark):
    draw = random.Random(8)
    places = {x: (draw.uniform(0, 2), draw.uniform(0, 2)) for x in "ABCDEFGH"}
    pairs = [(*draw.sample("ABCDEFGH", 2), draw.choice([None, 0, 5, 70]), draw.choice(["X", "Y", "Z", None])) for _ in range(40)] + [("A", "B", 5, "X")]
    airports = spark.createDataFrame([(k, *v) for k, v in places.items()], "ICAO string, LATITUDE double, LONGITUDE double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in con.catchment_competition(flights(spark, pairs), airports).collect()}

    def figures(rows):
        sums = defaultdict(list)
        for *_, p, company in rows:
            sums[company] += [] if p is None else [p]
        known = [sum(v) for v in sums.values() if v]
        total = sum(known)
        return total if known else None, sum(x > 0 for x in known), sum((x / total * 100) ** 2 for x in known) if total else None

    expected = {}
    for a, b in {x[:2] for x in pairs}:
        market = [x for x in pairs if distance(places[x[0]], places[a]) <= 100 and distance(places[x[1]], places[b]) <= 100]
        own, together = figures([x for x in pairs if x[:2] == (a, b)]), figures(market)
        expected[a, b] = (len({x[:2] for x in market}), *(pytest.approx(x) for both in zip(own, together) for x in both))
    assert found == expected and max(x[0] for x in found.values()) > 3
