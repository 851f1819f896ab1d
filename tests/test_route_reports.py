"""Reports of all routes equal the reports of single routes, and the stored product skips other routes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.formatting import format_full_number
from marketlens.operators import metrics as met
from marketlens.operators import report as rep
from marketlens.plans import jobs
from marketlens.plans.tables import TrafficTables
from marketlens.schema import ANOMALY_FLAGS, DESTINATION_CODE, MAIN_MEASURES, ORIGIN_CODE, PERIOD
from marketlens.sources import product_store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, tmp_path_factory):
    return TrafficTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param), str(tmp_path_factory.mktemp("product")))


def close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and a == pytest.approx(b))


def some_routes(rows) -> list:
    """The busiest, some short and some middling routes."""
    ordered = sorted(rows, key=lambda r: (-r.REGISTROS, r[ORIGIN_CODE], r[DESTINATION_CODE]))
    return [ordered[0], *ordered[len(ordered) // 2 :][:2], ordered[-1]]


def test_every_route_has_the_report_of_its_own(spark, tables):
    product = tables.product.cache()
    window_rows = rep.report_rows(product)
    companies, series, quality = (f(window_rows).cache() for f in (rep.route_companies, rep.route_series, rep.route_quality))
    airports = spark.createDataFrame([], "ICAO string, IATA string, MUNICIPIO string, NOME_AEROPORTO string, UF string")
    reports = rep.all_route_reports(product, companies, airports).collect()
    pairs = product.where(F.col(PERIOD).isNotNull()).select(ORIGIN_CODE, DESTINATION_CODE).distinct().count()
    assert len(reports) == pairs
    for r in some_routes(reports):
        route = r[ORIGIN_CODE], r[DESTINATION_CODE]
        of_route = (F.col(ORIGIN_CODE) == route[0]) & (F.col(DESTINATION_CODE) == route[1])
        default = met.default_period_start(product, *route).first()
        assert (r.INICIO, r.FIM) == (default.INICIO_PADRAO, default.FIM_PADRAO)
        parts = {k: v.collect() for k, v in rep.route_report(product, *route, r.INICIO, r.FIM).items()}
        expected = {**parts["summary"][0].asDict(), **parts["hhi"][0].asDict(),
                    **{k: parts["comparison"][0][k] for k in ("TIPO_COMPARACAO", "CRESCIMENTO_PCT")}}
        assert all(close(r[k], v) for k, v in expected.items() if k != "NUMERO_ROTAS"), (route, r, expected)
        found = {tuple(x) for x in series.where(of_route).select(*parts["series"][0].asDict()).collect()}
        assert found == {tuple(x) for x in parts["series"]}
        assert {(x.FLAG, x.OCORRENCIAS) for x in quality.where(of_route).collect()} == {tuple(x) for x in parts["quality"]}
        shares = {x.EMPRESA_ID: x for x in companies.where(of_route).collect()}
        assert len(shares) == len(parts["operators"])
        assert all(close(shares[x.EMPRESA_ID][k], x[k]) for x in parts["operators"] for k in x.asDict())


def test_one_route_reads_only_its_files(spark, tables):
    origin, destination = tables.reference_route
    route = tables.route(origin, destination)
    files = {r[0] for r in route.select(F.input_file_name()).distinct().collect()}
    parts = {f.split(product_store.ROUTE_PART)[1].split("/")[0] for f in files}
    assert len(parts) == 1
    scan = route._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull({product_store.ROUTE_PART}" in scan
    same = tables.product.where((F.col(ORIGIN_CODE) == origin) & (F.col(DESTINATION_CODE) == destination))
    assert route.exceptAll(same).count() == same.exceptAll(route).count() == 0
    assert met.basic_metrics(route).first() == met.basic_metrics(tables.product, met.Slice(origin, destination)).first()


def test_product_is_found_by_the_session_setting(spark, tables):
    with pytest.raises(ValueError, match="set spark.marketlens.product"):
        product_store.read_product(spark)
    spark.conf.set(product_store.PRODUCT_SETTING, tables.stored_product)
    assert product_store.read_product(spark).count() == tables.product.count()
    spark.conf.unset(product_store.PRODUCT_SETTING)


def test_complete_report_is_one_row(spark, tables):
    if tables.data_dir.endswith("odd"):
        pytest.skip("its registries repeat codes, which stops the airport dimension")
    origin, destination = tables.reference_route
    start, end = tables.report_window
    product = tables.route(origin, destination)
    row, = rep.complete_route_report(product, tables.dimension, origin, destination, start, end).collect()
    assert row.ROTA and row.LOCAL_ORIGEM and " — " in row.PERIODO_FMT
    assert [x.PERIODO for x in row.SERIE] == [x.PERIODO for x in met.series_calendar(product, origin, destination, start, end).collect()]
    assert [x.EMPRESA_ID for x in row.COMPANHIAS] == [x.EMPRESA_ID for x in met.operator_table(product, origin, destination, start, end).collect()]
    assert sum(x.MARKET_SHARE_PCT or 0 for x in row.PARTICIPACOES) == pytest.approx(100)
    assert {x.FLAG for x in row.QUALIDADE} == set(ANOMALY_FLAGS)


def test_publishing_writes_every_table(spark, sf0001, tmp_path):
    jobs.build_product(spark, sf0001, str(tmp_path))
    reports = jobs.publish_route_reports(spark, str(tmp_path))
    assert reports.columns == rep.REPORT_COLUMNS and reports.count() > 0
    assert reports.where("ROTA is null or LOCAL_ORIGEM is null or LOCAL_DESTINO is null").count() == 0
    assert {"route_companies", "route_series", "route_quality", "route_reports"} <= set(os.listdir(tmp_path))


def test_totals_by_name(spark, tables):
    totals = {r.MEDIDA: r.TOTAL for r in met.metric_total(tables.product).collect()}
    assert totals == {m: met.basic_metrics(tables.product).first()[m] for m in MAIN_MEASURES}
    assert [r.MEDIDA for r in met.metric_total(tables.product, ["ASK", "ASK"]).collect()] == ["ASK"]
    with pytest.raises(ValueError, match="not a measure"):
        met.metric_total(tables.product, ["ask"])


def test_route_periods(spark):
    rows = [("A", "B", "2024-03-01"), ("A", "B", "2024-01-01"), ("A", "B", "2024-03-01"), ("A", "B", None), ("B", "A", None)]
    product = spark.createDataFrame(rows, f"{ORIGIN_CODE} string, {DESTINATION_CODE} string, p string") \
        .withColumn(PERIOD, F.to_date("p"))
    assert {(r[0], r[1], tuple(map(str, r.MESES))) for r in rep.route_periods(product).collect()} == {
        ("A", "B", ("2024-01-01", "2024-03-01")), ("B", "A", ())}


def test_a_year_without_readable_months_compares_nothing(spark):
    product = spark.createDataFrame([(2025, None, 5), (2024, 1, 7)], "ANO bigint, MES bigint, PASSAGEIROS_PAGOS bigint")
    assert tuple(met.annual_comparison(product).first()) == (2025, 2024, None, None, None, None, "YTD")


def test_full_numbers(spark):
    table = spark.createDataFrame([(1234567,), (None,)], "n bigint")
    assert [r[0] for r in table.select(format_full_number("n")).collect()] == ["1.234.567", "Sem informação"]
