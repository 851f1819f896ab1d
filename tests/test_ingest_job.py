"""The ingest job: gates, side outputs and how often it reads the extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ingest_checks as chk
from marketlens.plans import jobs
from marketlens.plans.tables import GateError, TrafficTables
from marketlens.sources.tables import read_current


def test_side_outputs_equal_their_own_scans(spark, sf0001, tmp_path):
    processed = jobs.build_processed_routes(spark, sf0001, str(tmp_path))
    t = TrafficTables(spark, sf0001)
    assert processed.exceptAll(t.processed.select(*processed.columns)).count() == 0
    expected = {"ingest_raw_summary": chk.ingest_raw_summary(t.prepared), "reconciliation": chk.reconciliation(t.prepared, processed),
                "outlier_thresholds": t.thresholds, "ingest_processed_summary": chk.ingest_processed_summary(processed)}
    for name, table in expected.items():
        assert sorted(read_current(spark, f"{tmp_path}/{name}").collect()) == sorted(table.collect()), name


def test_the_extract_is_read_twice(spark, sf0001, tmp_path, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    raw = spark.read.parquet(f"{sf0001}/traffic_raw.parquet")
    rows = raw.count()

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(TrafficTables, "raw_all", raw.mapInArrow(counted, raw.schema))
    monkeypatch.setattr(TrafficTables, "raw", raw.mapInArrow(counted, raw.schema))
    jobs.build_processed_routes(spark, sf0001, str(tmp_path))
    assert reads.value == 2 * rows


def test_lost_records_stop_the_job(spark, sf0001, tmp_path, monkeypatch):
    grouped = jobs.aggregate_routes
    monkeypatch.setattr(jobs, "aggregate_routes", lambda rows: grouped(rows).where(F.col("MES") != 3))
    with pytest.raises(GateError, match="reconciliation failed"):
        jobs.build_processed_routes(spark, sf0001, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_fingerprint_follows_content_only(spark):
    table = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "x int, y string")
    mark = chk.fingerprint(table).first()
    assert chk.fingerprint(table.repartition(3).orderBy(F.desc("x"))).first() == mark
    for other in (table.limit(2), table.withColumnRenamed("x", "z"), table.withColumn("x", F.col("x").cast("bigint")),
                  table.unionByName(table.limit(1)), table.fillna("c")):
        assert chk.fingerprint(other).first().IMPRESSAO != mark.IMPRESSAO


def test_an_extract_without_records(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/traffic_raw.parquet").limit(0).write.parquet(f"{tmp_path}/in/traffic_raw.parquet")
    assert jobs.build_processed_routes(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0
