"""Seasons, growth drivers, unusual months and fuel use, against plain Python and by their laws."""

from __future__ import annotations

import os
from collections import defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from marketlens.operators import trends
from marketlens.plans.tables import TrafficTables
from marketlens.schema import MAIN_MEASURES

ROWS = ("ROTA_DIRECIONAL string, ANO bigint, MES bigint, EMPRESA_ID string, PASSAGEIROS_PAGOS bigint, ASSENTOS bigint, DECOLAGENS bigint, "
        "ASK bigint, RPK bigint, COMBUSTIVEL_LITROS bigint, FLAG_COMBUSTIVEL_NEGATIVO boolean")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def product(request, spark):
    return TrafficTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param)).product


def table(spark, rows):
    """Rows given as route, year, month, company and any measures by name."""
    full = [(*r[:4], *(r[4].get(c) for c in (*MAIN_MEASURES, "COMBUSTIVEL_LITROS")), r[4].get("COMBUSTIVEL_LITROS", 0) < 0) for r in rows]
    return spark.createDataFrame(full, ROWS).withColumn("PERIODO", F.make_date("ANO", "MES", F.lit(1)))


def test_only_complete_years_have_seasons(spark):
    rows = [("A>B", 2020, m, "X", {"PASSAGEIROS_PAGOS": 10}) for m in range(1, 13)] + [("A>B", 2020, 1, "Y", {"PASSAGEIROS_PAGOS": 120})]
    rows += [("A>B", 2021, m, "X", {"PASSAGEIROS_PAGOS": 20}) for m in range(1, 13)]
    rows += [("A>B", 2022, m, "X", {"PASSAGEIROS_PAGOS": None if m == 5 else 9}) for m in range(1, 13)]  # a month without a value
    rows += [("A>C", 2020, m, "X", {"PASSAGEIROS_PAGOS": 0}) for m in range(1, 13)] + [("A>C", 2021, 1, "X", {"PASSAGEIROS_PAGOS": 5})]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in trends.route_seasonality(table(spark, rows)).collect()}
    assert len(found) == 36
    assert found["A>B", 2020, 1] == pytest.approx((130, 130 / 240 * 100, 150 / 480 * 100, 2))
    assert found["A>B", 2021, 2] == pytest.approx((20, 20 / 240 * 100, 30 / 480 * 100, 2))
    assert found["A>C", 2020, 7] == (0, None, None, 1)


def test_shares_of_a_year_sum_to_one_hundred(product):
    sums = trends.route_seasonality(product).groupBy("ROTA_DIRECIONAL", "ANO").agg(
        F.count("*").alias("N"), F.sum("PARTICIPACAO_PCT").alias("A"), F.sum("PARTICIPACAO_HISTORICA_PCT").alias("B")).collect()
    assert all(r.N == 12 and all(x is None or x == pytest.approx(100) for x in (r.A, r.B)) for r in sums)


def test_growth_is_split_without_a_rest(spark):
    def month(p, s, d):
        return {"PASSAGEIROS_PAGOS": p, "ASSENTOS": s, "DECOLAGENS": d}

    rows = [("A>B", 2020, 1, "X", month(100, 200, 2)), ("A>B", 2021, 1, "X", month(100, 300, 2)), ("A>B", 2021, 1, "Y", month(200, 300, 4)),
            ("A>B", 2022, 1, "X", month(300, 500, 5)), ("A>B", 2023, 1, "X", month(0, 10, 1)), ("A>B", 2024, 1, "X", month(None, 10, 1)),
            ("A>B", 2024, 1, "Y", month(7, 10, 1)), ("A>B", 2020, 2, "X", month(1, 1, 1)), ("A>B", 2021, 3, "X", month(1, 1, 1))]
    found = {r.PERIODO.year: tuple(r)[2:] for r in trends.growth_drivers(table(spark, rows)).collect()}
    mean = 200 / log(3)
    assert found[2021] == pytest.approx((200, mean * log(3), 0, mean * log(1)), abs=1e-9)
    assert found[2022] == pytest.approx((0, 300 * log(5 / 6), 300 * log(1), 300 * log(6 / 5)), abs=1e-9)
    assert found[2023] == (-300, None, None, None) and found[2024] == (None,) * 4 and len(found) == 4


def test_effects_sum_to_the_change(product):
    rows = trends.growth_drivers(product).collect()
    assert rows and all(r.EFEITO_TAMANHO is None or r.VARIACAO_PASSAGEIROS == pytest.approx(sum(tuple(r)[3:]), abs=1e-3) for r in rows)


def test_unusual_months_equal_sorted_histories(product):
    months = defaultdict(lambda: defaultdict(list))
    for r in product.where("PERIODO is not null").collect():
        for m in MAIN_MEASURES:
            if r[m] is not None:
                months[r.ROTA_DIRECIONAL, m][r.PERIODO].append(r[m])
    expected = set()
    for (route, measure), history in months.items():
        values = sorted(sum(v) for v in history.values())
        q1, q3 = (values[int(q * (len(values) - 1) + 0.5)] for q in (0.25, 0.75))
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        expected |= {(route, p, measure, sum(v), low, high, len(values)) for p, v in history.items() if not low <= sum(v) <= high}
    assert {tuple(r) for r in trends.route_history_outliers(product).collect()} == expected


def test_fuel_is_compared_on_the_same_routes(spark):
    rows = [("A>B", 2020, 1, "X", {"COMBUSTIVEL_LITROS": 10, "ASK": 100}), ("A>B", 2020, 2, "Y", {"COMBUSTIVEL_LITROS": 50, "ASK": 200}),
            ("A>C", 2020, 1, "X", {"COMBUSTIVEL_LITROS": 7, "ASK": 70}), ("A>C", 2020, 1, "Z", {"COMBUSTIVEL_LITROS": -7, "ASK": 70}),
            ("A>C", 2020, 1, "Y", {"ASK": 70}), ("A>D", 2021, 1, "Y", {"COMBUSTIVEL_LITROS": 0, "ASK": 9}), ("A>D", 2021, 1, "X", {"COMBUSTIVEL_LITROS": 3, "ASK": 0})]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in trends.company_fuel_efficiency(table(spark, rows)).collect()}
    assert found == {("X", 2020): pytest.approx((17, 170, 10.0, 27.0, 17 / 27 * 100)), ("Y", 2020): pytest.approx((50, 200, 25.0, 40.0, 125.0)),
                     ("Y", 2021): (0, 9, 0.0, 0.0, None)}


def test_expected_fuel_equals_burned_fuel_each_year(product):
    years = trends.company_fuel_efficiency(product).groupBy("ANO").agg(F.sum("COMBUSTIVEL_LITROS"), F.sum("LITROS_ESPERADOS")).collect()
    assert years and all(burned == pytest.approx(expected) for _, burned, expected in years)
