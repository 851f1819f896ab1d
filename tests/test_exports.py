"""Exported numbers and text, approximate limits, streams over folders and window catalogues."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.formatting import plain_double_text
from marketlens.functions.text import formula_safe
from marketlens.operators.routes import approx_outlier_thresholds
from marketlens.plans import runs
from marketlens.schema import MAIN_MEASURES
from marketlens.streaming import traffic_stream


def test_doubles_keep_all_their_digits(spark):
    values = {1e-20: "0.00000000000000000001", -1.5e-7: "-0.00000015", 0.001: "0.001", 1.5: "1.5", 0.0: "0.0", 12345678.0: "12345678.0",
              -12345678.25: "-12345678.25", 1e21: "1000000000000000000000.0", 1.2345e10: "12345000000.0", 0.1 + 0.2: "0.30000000000000004"}
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in table.select(plain_double_text("v")).collect()] == list(values.values())


def test_formulas_behind_any_white_space_are_guarded(spark):
    texts = ["=1+1", " \t@x", " =1", " -1", "a=1", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(formula_safe("t")).collect()] == [f"'{t}" for t in texts[:4]] + texts[4:]


@pytest.mark.parametrize("n", [1, 5, 200])
def test_approximate_limits_take_the_exact_rank_on_small_tables(spark, n):
    table = spark.range(n).select(*[F.col("id").alias(m) for m in MAIN_MEASURES])
    for r in approx_outlier_thresholds(table).collect():
        assert (r.Q1, r.Q3, r.MAX) == (int((n - 1) / 4 + 0.5), int(3 * (n - 1) / 4 + 0.5), n - 1)


@pytest.mark.parametrize("stream", [runs.stream_record_quality, runs.stream_route_month_totals])
def test_streams_read_folders_of_files(spark, sf0001, tmp_path, stream):
    spark.read.parquet(f"{sf0001}/traffic_raw.parquet").repartition(3).write.parquet(f"{tmp_path}/traffic_raw.parquet")
    rows, expected = stream(spark, str(tmp_path)), stream(spark, sf0001)
    assert 0 < rows.count() == expected.count()
    assert rows.exceptAll(expected).count() == 0


def test_a_stream_writes_its_table_once_for_many_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/traffic_raw.parquet").repartition(3).write.parquet(f"{tmp_path}/landing")
    traffic_stream.stream_route_month_totals(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/table")
    assert len(list((tmp_path / "table").glob("version=*"))) == 1


@pytest.mark.parametrize("name", ["stream_record_quality", "stream_route_month_totals"])
def test_a_stream_goes_on_with_the_records_that_are_new(spark, sf0001, tmp_path, name):
    records, kept = spark.read.parquet(f"{sf0001}/traffic_raw.parquet"), []
    for i in (0, 1):
        records.where(f"LINHA_DADOS % 3 {'=' if i else '<>'} 0").coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        rows = getattr(traffic_stream, name)(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/table")
        totals = spark.read.parquet(f"{tmp_path}/checkpoint/totals/{i}")
        kept.append(totals.agg(F.sum("REGISTROS" if "REGISTROS" in totals.columns else "QTD_REGISTROS_FONTE")).first()[0])
    assert kept == [records.where(f"LINHA_DADOS % 3 {sign} 0").count() for sign in ("<>", "=")]
    expected = getattr(runs, name)(spark, sf0001)
    assert rows.dtypes == expected.dtypes and rows.count() == expected.count() and rows.exceptAll(expected).count() == 0


def test_window_keys_are_whole_numbers_of_one_type(spark, sf0001):
    windows = runs.catalogue_all_windows(spark, sf0001)
    assert [windows.schema[c].dataType.simpleString() for c in ("ANO_JANELA", "MES_FINAL", "FIM")] == ["bigint", "bigint", "date"]
    row = windows.first()
    assert row.FIM == dt.date(row.ANO_JANELA, row.MES_FINAL, 1)
