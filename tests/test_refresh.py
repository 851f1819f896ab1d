"""Extracts that change or restate months: results follow the files and no record is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators.prepare import prepare_traffic
from marketlens.operators.routes import add_outlier_flag, aggregate_routes, outlier_thresholds
from marketlens.plans.jobs import incremental_month_load
from marketlens.plans.tables import TrafficTables


def records(df):
    return df.agg(F.sum("QTD_REGISTROS_FONTE")).first()[0]


def test_replaced_extract_gives_new_counts(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/traffic_raw.parquet")
    file = f"{tmp_path}/traffic_raw.parquet"
    for rows in (raw, raw.orderBy("LINHA_DADOS").limit(300)):
        rows.write.mode("overwrite").parquet(file)
        assert records(TrafficTables(spark, str(tmp_path)).processed) == rows.count()


def test_load_keeps_stored_records_without_a_month(spark, sf0001):
    prepared = prepare_traffic(spark.read.parquet(f"{sf0001}/traffic_raw.parquet"))
    prepared = prepared.withColumn("PERIODO", F.when(F.col("LINHA_DADOS") % 50 > 0, F.col("PERIODO")))
    month = prepared.agg(F.max("PERIODO")).first()[0]
    grouped = aggregate_routes(prepared)
    undated = prepared.where("PERIODO is null").count()
    new = prepared.where(F.col("PERIODO") == F.lit(month)).unionByName(prepared.where("PERIODO is null").limit(1))
    merged = incremental_month_load(add_outlier_flag(grouped, outlier_thresholds(grouped)), new)
    assert records(merged.where("PERIODO is null")) == undated + 1
    assert records(merged) == prepared.count() + 1


def test_grouped_rows_are_read_from_files_by_later_steps(spark, sf0001):
    tables = TrafficTables(spark, sf0001)
    assert all(f.endswith(".parquet") and "grouped-routes" in f for f in tables.aggregated.inputFiles()) and tables.aggregated.inputFiles()
    assert records(tables.aggregated) == tables.raw.count()


def test_a_load_groups_each_record_once(spark, sf0001):
    prepared = prepare_traffic(spark.read.parquet(f"{sf0001}/traffic_raw.parquet"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    stored = add_outlier_flag(grouped := aggregate_routes(prepared), outlier_thresholds(grouped)).localCheckpoint()
    merged = incremental_month_load(stored.mapInArrow(counted, stored.schema), prepared.limit(0))
    assert merged.count() == stored.count() == seen.value
