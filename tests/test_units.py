"""Operator cases on small literal rows built by the tests (all content made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.formatting import format_compact, format_integer, format_month, format_percent
from marketlens.functions.numbers import growth_percent, parse_decimal_comma, parse_integer, safe_ratio
from marketlens.functions.text import clean_text, company_display_name, record_digest, title_case
from marketlens.operators import audit as aud
from marketlens.operators import metrics as met
from marketlens.operators.editions import merged_records
from marketlens.operators.ingest_checks import fingerprint
from marketlens.operators.prepare import prepare_traffic
from marketlens.operators.routes import aggregate_routes, outlier_thresholds
from marketlens.operators.universe import add_universe_flags, geography_scope
from marketlens.schema import RAW_TEXT_COLUMNS, RECORD_NUMBER
from marketlens.sources.delimited import csv_lines

RAW_SCHEMA = ", ".join([f"{RECORD_NUMBER} bigint"] + [f"`{c}` string" for c in RAW_TEXT_COLUMNS])


def raw_rows(spark, overrides: list[dict]):
    """Raw extract records: a default domestic regular record, with per-row overrides."""
    base = {c: None for c in RAW_TEXT_COLUMNS}
    base.update({
        "EMPRESA_SIGLA": "TST", "EMPRESA_NOME": "EMPRESA TESTE", "EMPRESA_NACIONALIDADE": "BRASILEIRA",
        "ANO": "2024", "MES": "1", "AEROPORTO_DE_ORIGEM_SIGLA": "QAAA", "AEROPORTO_DE_ORIGEM_NOME": "ALFA",
        "AEROPORTO_DE_ORIGEM_UF": "PA", "AEROPORTO_DE_ORIGEM_REGIAO": "NORTE", "AEROPORTO_DE_ORIGEM_PAIS": "BRASIL",
        "AEROPORTO_DE_DESTINO_SIGLA": "QBBB", "AEROPORTO_DE_DESTINO_NOME": "BETA", "AEROPORTO_DE_DESTINO_UF": "SP",
        "AEROPORTO_DE_DESTINO_REGIAO": "SUDESTE", "AEROPORTO_DE_DESTINO_PAIS": "BRASIL", "NATUREZA": "DOMÉSTICA",
        "GRUPO_DE_VOO": "REGULAR",
    })
    rows = []
    for i, o in enumerate(overrides, start=1):
        r = dict(base)
        r.update(o)
        rows.append(tuple([i] + [r[c] for c in RAW_TEXT_COLUMNS]))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_text_and_number_parsing(spark):
    df = spark.createDataFrame(
        [("  x\t", "409,08", " 12 "), ("   ", "1.234,5", "12.0"), (None, None, "N/I"), ("a", "12.5", "-7")],
        "t string, h string, i string")
    out = df.select(clean_text("t").alias("t"), parse_decimal_comma("h").alias("h"),
                    parse_integer("i").alias("i")).collect()
    assert [r.t for r in out] == ["x", None, None, "a"]
    assert [r.h for r in out] == [409.08, 1234.5, None, 125.0]
    assert [r.i for r in out] == [12, None, None, -7]


def test_prepare_keys_and_flags(spark):
    raw = raw_rows(spark, [{}, {"AEROPORTO_DE_ORIGEM_SIGLA": None}, {"MES": "13", "PASSAGEIROS_GRATIS": "3"}])
    rows = prepare_traffic(raw).orderBy(RECORD_NUMBER).collect()
    assert rows[0].ROTA_DIRECIONAL == "QAAA>QBBB" and rows[0].EMPRESA_ID == "TST|EMPRESA TESTE"
    assert rows[0].PERIODO == dt.date(2024, 1, 1)
    assert rows[1].ROTA_DIRECIONAL is None
    assert rows[2].PERIODO is None and rows[2].FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS
    assert rows[0].FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS is False and rows[0].FLAG_UNIVERSO_MVP is False


def test_aggregation_keeps_missing_as_null(spark):
    raw = raw_rows(spark, [
        {"PASSAGEIROS_PAGOS": "10", "COMBUSTIVEL_LITROS": "-5"},
        {"PASSAGEIROS_PAGOS": "15"},
    ])
    row = aggregate_routes(prepare_traffic(raw)).collect()
    assert len(row) == 1
    r = row[0]
    assert r.PASSAGEIROS_PAGOS == 25 and r.ASSENTOS is None and r.QTD_REGISTROS_FONTE == 2
    assert r.FLAG_COMBUSTIVEL_NEGATIVO and r.QTD_REGISTROS_COMBUSTIVEL_NEGATIVO == 1
    assert r.COMBUSTIVEL_NEGATIVO_MIN == -5


def test_records_are_dealt_out_before_they_are_grouped(spark):
    grouped = aggregate_routes(prepare_traffic(raw_rows(spark, [{"ASK": "1"}, {"ASK": "2"}, {"ANO": "2023"}])))
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted(r.QTD_REGISTROS_FONTE for r in grouped.collect()) == [1, 2]


@pytest.mark.parametrize("n,stat,expected", [(11, "Q1", 3), (5, "Q3", 3), (51, "P99", 50), (1, "Q1", 0)])
def test_quantiles_round_half_positions_up(spark, n, stat, expected):
    rows = spark.range(n).select(F.col("id").alias("ASK"), F.lit(None).cast("bigint").alias("RPK"))
    found = {r.METRICA: r for r in outlier_thresholds(rows, ["ASK", "RPK"]).collect()}
    assert found["ASK"][stat] == expected and found["ASK"].MAX == n - 1
    assert found["RPK"][1:] == (None,) * 6


def test_quantiles_of_skewed_and_negative_values(spark):
    values = sorted([-5000, -3, -1] + [7] * 50 + [10**9 + i for i in range(40)] + [3 * i for i in range(107)])
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "ASK bigint")
    row = outlier_thresholds(rows, ["ASK"]).first()
    assert row[1:6] == tuple(values[int(q * 199 + 0.5)] for q in (0.25, 0.75, 0.99, 0.999, 1))


def test_ratios_and_growth(spark):
    df = spark.createDataFrame([(80, 100), (120, 100), (10, 0), (None, 100), (5, -3)], "n long, d long")
    lf = [r[0] for r in df.select(safe_ratio("n", "d", 100.0)).collect()]
    assert lf == [80.0, 120.0, None, None, None]
    g = spark.createDataFrame([(110, 100), (5, 0), (None, 3), (6, -3)], "c long, p long")
    assert [r[0] for r in g.select(growth_percent("c", "p")).collect()] == [10.0, None, None, -300.0]


def test_geography_scope(spark):
    df = spark.createDataFrame([("BRASIL", "BRASIL"), ("BRASIL", "FRANÇA"), ("FRANÇA", "ALEMANHA"), ("BRASIL", None)],
                               "AEROPORTO_DE_ORIGEM_PAIS string, AEROPORTO_DE_DESTINO_PAIS string")
    assert [r[0] for r in df.select(geography_scope()).collect()] == [
        "DOMESTICA_BRASILEIRA", "INTERNACIONAL_ENVOLVE_BRASIL", "DEMAIS_CASOS", "DEMAIS_CASOS"]


def test_history_recovers_months_without_evidence(spark):
    raw = raw_rows(spark, [{"PASSAGEIROS_PAGOS": "50", "MES": "1"}, {"PASSAGEIROS_PAGOS": "0", "MES": "2"}])
    agg = aggregate_routes(prepare_traffic(raw)).withColumn("FLAG_POSSIVEL_OUTLIER", F.lit(False))
    rows = add_universe_flags(agg).orderBy("MES").collect()
    assert [r.FLAG_UNIVERSO_MVP_RECOMENDADO for r in rows] == [True, True]
    assert [r.FLAG_UNIVERSO_MVP for r in rows] == [True, False]


# Year, month, company, passengers and seats on a made-up route with uneven months.
ROUTE_RECORDS = [
    (2030, 1, "X", 60, 100), (2030, 2, "Y", 40, 50), (2030, 3, "Y", 5, 50),
    (2031, 1, "X", 90, 120), (2031, 1, "Y", 30, 40), (2031, 2, "X", 20, 40), (2031, 2, "Y", 10, 20),
]


def route_product(spark, records=ROUTE_RECORDS):
    rows = spark.createDataFrame(records, "ANO long, MES long, EMPRESA_ID string, PASSAGEIROS_PAGOS long, ASSENTOS long")
    flags = ["FLAG_RPK_MAIOR_ASK", "FLAG_PASSAGEIROS_MAIOR_ASSENTOS", "FLAG_ASK_ZERO_RPK_POSITIVO",
             "FLAG_DECOLAGENS_ZERO_PASSAGEIROS_POSITIVOS", "FLAG_ASSENTOS_ZERO_PASSAGEIROS_POSITIVOS"]
    return rows.withColumns({
        "PERIODO": F.make_date("ANO", "MES", F.lit(1)), "ROTA_DIRECIONAL": F.lit("QQNA>QQSB"),
        "AEROPORTO_DE_ORIGEM_SIGLA": F.lit("QQNA"), "AEROPORTO_DE_DESTINO_SIGLA": F.lit("QQSB"),
        "EMPRESA_SIGLA": F.col("EMPRESA_ID"), "EMPRESA_NOME": F.col("EMPRESA_ID"), "DECOLAGENS": F.lit(2).cast("long"),
        "RPK": F.col("PASSAGEIROS_PAGOS") * 300, "ASK": F.col("ASSENTOS") * 300, **{f: F.lit(False) for f in flags}})


def test_shares_hhi_and_company_filter(spark):
    product = route_product(spark).where("ANO = 2031")
    shares = {r.EMPRESA_ID: r.MARKET_SHARE_PCT for r in met.market_share(product).collect()}
    assert shares == {"X": pytest.approx(1100 / 15), "Y": pytest.approx(400 / 15)}
    assert met.market_hhi(product).first().HHI == pytest.approx((110**2 + 40**2) / 1.5**2)
    three = spark.createDataFrame([("A", 50), ("B", 30), ("C", 20)], "EMPRESA_ID string, PASSAGEIROS_PAGOS long") \
        .withColumns({"EMPRESA_SIGLA": F.col("EMPRESA_ID"), "EMPRESA_NOME": F.col("EMPRESA_ID")})
    assert met.market_hhi(three).first().HHI == pytest.approx(3800.0)
    nulls = three.withColumn("PASSAGEIROS_PAGOS", F.lit(None).cast("long"))
    assert met.market_hhi(nulls).first().HHI is None
    null_slice = route_product(spark, [(2031, 1, "X", None, 10)])
    assert met.basic_metrics(null_slice).first().PASSAGEIROS_PAGOS is None
    assert met.basic_metrics(null_slice).first().LOAD_FACTOR_PCT is None


def test_series_calendar_keeps_gaps(spark):
    product = route_product(spark, [r for r in ROUTE_RECORDS if r[:2] != (2031, 1)])
    rows = met.series_calendar(product, "QQNA", "QQSB", "2030-12-01", "2031-02-01").collect()
    assert [r.PERIODO for r in rows] == [dt.date(2030, 12, 1), dt.date(2031, 1, 1), dt.date(2031, 2, 1)]
    assert rows[0].PASSAGEIROS_PAGOS is None and rows[1].PASSAGEIROS_PAGOS is None
    assert rows[2].PASSAGEIROS_PAGOS == 30
    assert met.series_calendar(product, "QQXX", "QQSB", "2030-12-01", "2031-02-01").count() == 0


def test_route_report_growth_hidden_for_short_selection(spark):
    product = route_product(spark)
    shown = met.route_report_comparison(product, "QQNA", "QQSB", "2031-01-01", "2031-02-01").first()
    assert shown.CRESCIMENTO_PCT == pytest.approx(50)
    hidden = met.route_report_comparison(product, "QQNA", "QQSB", "2031-02-01", "2031-02-01").first()
    assert hidden.CRESCIMENTO_PCT is None and hidden.VALOR_ATUAL == 150


def test_formatting(spark):
    df = spark.createDataFrame([(1234567, 1245310, 8430, 85.5792, dt.date(2026, 7, 1))],
                               "i long, a long, b long, p double, d date")
    r = df.select(format_integer("i"), format_compact("a"), format_compact("b"), format_percent("p"),
                  format_month("d")).first()
    assert tuple(r) == ("1.234.567", "1,25 mi", "8,43 mil", "85,6%", "jul/2026")


def test_title_case_and_display_names(spark):
    df = spark.createDataFrame(
        [("SÃO JOSÉ-DO NORTE", "ABC", "ÁGUA-BRANCA S.A."), (None, "XYZ", "VIAÇÃO EXEMPLO LINHAS AÉREAS S/A"),
         ("", None, None), ("x", "LNG", "EMPRESA DE NOME MUITO MAS MUITO COMPRIDO")],
        "t string, code string, name string")
    out = df.select(title_case("t").alias("t"), company_display_name("code", "name").alias("n")).collect()
    assert [r.t for r in out] == ["São José-Do Norte", None, "", "X"]
    assert [r.n for r in out] == ["Água-Branca S.A.", "Viação Exemplo", "Companhia", "LNG"]


def test_csv_lines_are_spreadsheet_safe(spark):
    df = spark.createDataFrame([("Belém", 1.5), ("=1+1", None), ('a;"b"', 12345678.0)], "Nome string, Valor double")
    lines = [r.TEXTO for r in csv_lines(df, [F.col("Nome")]).orderBy("NUMERO_LINHA").collect()]
    assert lines[0] == "﻿Nome;Valor"
    assert set(lines[1:]) == {"Belém;1,5", "'=1+1;", '"a;""b""";12345678,0'}


def test_fingerprint_ignores_order_and_sees_changes(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "b"), (2, None, "b")], "k long, x string, y string")
    fp = fingerprint(df).first()
    assert fingerprint(df.orderBy(F.desc("k")).repartition(3)).first() == fp
    assert fingerprint(df.limit(2)).first().IMPRESSAO != fp.IMPRESSAO
    swapped = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (2, None, "b")], "k long, x string, y string")
    assert fingerprint(swapped).first().IMPRESSAO != fp.IMPRESSAO
    assert fingerprint(df.withColumnRenamed("y", "z")).first().IMPRESSAO != fp.IMPRESSAO


def shuffled_by(table) -> list[str]:
    """What the plan of a table deals rows out by, one text for each shuffle."""
    return [line for line in table._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]


def test_repeated_records_are_found_by_digest(spark):
    rows = raw_rows(spark, [{}, {}, {"UNKNOWN": 1}, {"ASK": ""}, {"ASK": "1", "RPK": "2"}, {"ASK": "12", "RPK": ""}, {"ASK": "12"}])
    counts = aud.audit_duplicates(rows)
    assert tuple(counts.first()) == (7, 5, 2)
    assert not any("EMPRESA_NOME" in keys for keys in shuffled_by(counts))


def test_digests_tell_texts_with_the_same_joined_form_apart(spark):
    pairs = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), (None, None), ("", ""), ("1:a", None), ("a1:", "b"), ("-", None), ("é", "b")]
    table = spark.createDataFrame(pairs, "a string, b string").select(record_digest(["a", "b"]).alias("d"))
    assert table.distinct().count() == len(pairs) and {len(r.d) for r in table.collect()} == {32}


def test_merged_records_are_shuffled_without_their_key_columns(spark):
    merged = merged_records(prepare_traffic(raw_rows(spark, [{"ASK": "1"}, {"ASK": "1"}, {"ASK": "2"}, {"ANO": "2023"}])))
    assert {tuple(r) for r in merged.collect()} == {(1, 1, 3, None, False), (2, 1, 3, None, True), (3, 1, 3, None, False)}
    assert not any("EMPRESA_NOME" in keys for keys in shuffled_by(merged))
