"""Whole jobs: ingest, product build, discovery, audit, window catalogues, incremental load.

Jobs write their tables as new versions under an output root (see
:mod:`marketlens.sources.tables`), check their gates, and prove their source unchanged
with a content fingerprint taken before and after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import audit as aud
from marketlens.operators import dimension as dim_ops
from marketlens.operators import discovery as disc
from marketlens.operators import ingest_checks as chk
from marketlens.operators import report as rep
from marketlens.operators import universe as uni
from marketlens.operators import validation as val
from marketlens.operators.companies import company_dimension
from marketlens.operators.metrics import series_calendar
from marketlens.operators.prepare import prepare_traffic
from marketlens.operators.routes import add_outlier_flag, aggregate_routes, outlier_thresholds, regroup_routes
from marketlens.plans.tables import GateError, TrafficTables
from marketlens.schema import DIMENSIONS, PERIOD, PROCESSED_COLUMNS, READ_COLUMNS, RECORD_NUMBER
from marketlens.session import ensure_checkpoint_dir, store_once
from marketlens.sources.delimited import csv_lines, write_csv_file
from marketlens.sources.tables import current_version, read_current, write_version
from marketlens.sources.traffic import file_edition


def _fingerprint(df: DataFrame) -> tuple:
    row = chk.fingerprint(df).first()
    return row["LINHAS"], row["IMPRESSAO"]


def _root(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def build_processed_routes(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Raw extract -> processed monthly route × company table, with its gates.

    The extract is read twice: once for its fingerprint, and once to group it. While it is grouped,
    the same pass takes the totals of the records and the fingerprint of what was read, so the
    gates need no scan of their own. Tasks that run again after an executor was lost are counted
    again; totals that don't match are therefore taken anew before the job fails.

    The grain table is stored in the shared checkpoint folder, the reconciliation must show
    zero differences, and the table is written once as a new version with its side outputs beside it.
    """
    t = TrafficTables(spark, data_dir)
    before, edition = _fingerprint(t.raw_all), file_edition(spark, data_dir, "traffic_raw")
    content, records = Observation(), Observation()
    read = t.raw_all.observe(content, *chk.content_sums(t.raw_all)).select(RECORD_NUMBER, *READ_COLUMNS)
    aggregated = store_once(aggregate_routes(prepare_traffic(read).observe(records, *chk.record_totals())), "grouped-routes")

    def taken(seen: Observation, aggregates: list, table: DataFrame) -> DataFrame:
        if not before[0]:  # nothing is observed without rows
            return table.agg(*aggregates)
        return spark.createDataFrame([tuple(seen.get.values())], table.limit(0).agg(*aggregates).schema)

    totals = taken(records, chk.record_totals(), t.prepared)
    grouped = aggregated.agg(F.sum("QTD_REGISTROS_FONTE").alias("S")).first()["S"] or 0
    thresholds = outlier_thresholds(aggregated).cache()
    processed = add_outlier_flag(aggregated, thresholds).select(*PROCESSED_COLUMNS)
    recon = chk.reconcile_totals(totals, aggregated).cache()
    if totals.first()["LINHAS"] != grouped or recon.where("DIFERENCA <> 0").count():
        totals = t.prepared.agg(*chk.record_totals()).cache()
        recon = chk.reconcile_totals(totals, aggregated).cache()
        bad, count = recon.where("DIFERENCA <> 0").collect(), totals.first()["LINHAS"]
        if bad or count != grouped:
            raise GateError(f"reconciliation failed: {bad}, records {grouped} vs {count}")
    grouped_from = chk.fingerprint_of(t.raw_all, taken(content, chk.content_sums(t.raw_all), t.raw_all)).first()
    if (tuple(grouped_from) != before and _fingerprint(t.raw_all) != before) or file_edition(spark, data_dir, "traffic_raw") != edition:
        raise GateError("the traffic extract changed during the ingest job")
    path = write_version(processed, _root(out_root, "processed_routes"), sort_by=DIMENSIONS)
    write_version(thresholds, _root(out_root, "outlier_thresholds"))
    write_version(chk.ingest_raw_summary(aggregated, totals), _root(out_root, "ingest_raw_summary"))
    written = spark.read.parquet(path)
    write_version(chk.ingest_processed_summary(written), _root(out_root, "ingest_processed_summary"))
    write_version(recon, _root(out_root, "reconciliation"))
    return written


def _fail_if_rows(df: DataFrame, what: str) -> None:
    rows = df.limit(20).collect()
    if rows:
        raise GateError(f"{what}: {[tuple(r) for r in rows]}")


def write_airport_dimension(dimension: DataFrame, out_root: str) -> DataFrame:
    """Write the airport dimension and its coverage statistics; return the written dimension."""
    path = write_version(dimension, _root(out_root, "airport_dimension"))
    written = dimension.sparkSession.read.parquet(path)
    write_version(dim_ops.dim_stats(written), _root(out_root, "dim_stats"))
    return written


def write_company_dimension(processed: DataFrame, out_root: str) -> DataFrame:
    """Write the company dimension of a processed table; return the written one."""
    return processed.sparkSession.read.parquet(write_version(company_dimension(processed), _root(out_root, "company_dimension")))


def build_product(spark: SparkSession, data_dir: str, out_root: str,
                  expected: dict | None = None) -> DataFrame:
    """Processed table -> product (recommended domestic universe) and airport dimension.

    Reads the current processed version (building it first if there is none), writes the
    product ordered by the 20 dimensions, and passes the grain, expectation, dimension
    completeness and reference-mapping gates; flag matrix and product summary are written
    as side outputs; the processed table must be unchanged at the end.
    """
    processed_root = _root(out_root, "processed_routes")
    if current_version(spark, processed_root) is None:
        build_processed_routes(spark, data_dir, out_root)
    processed = read_current(spark, processed_root)
    before = _fingerprint(processed)
    flagged = uni.add_product_flags(uni.add_universe_flags(processed))
    ensure_checkpoint_dir(spark)
    product = store_once(uni.select_product(flagged), "selected-product")
    keys = uni.grain_duplicates(product).checkpoint()
    _fail_if_rows(keys.where(F.col("DUPLICADOS") != 0), "repeated grain keys")
    summary = uni.product_summary(product, keys).checkpoint()
    _fail_if_rows(val.expect_stats(product, expected, summary), "product statistics differ from expected")
    t = TrafficTables(spark, data_dir)
    t.check_registries()
    dimension = dim_ops.build_airport_dimension(product, t.registry_national, t.registry_open).checkpoint()
    _fail_if_rows(dim_ops.dim_completeness(dimension, product), "airport dimension incomplete")
    _fail_if_rows(dim_ops.expect_mapping(dimension, t.watch_routes), "reference IATA mapping")
    if _fingerprint(processed) != before:
        raise GateError("the processed table changed during the product build")
    # Readers see new versions only from here on, when every gate has passed.
    write_airport_dimension(dimension, out_root)
    write_version(uni.flag_matrix(flagged), _root(out_root, "flag_matrix"))
    write_version(summary, _root(out_root, "product_summary"))
    return spark.read.parquet(write_version(product.orderBy(*DIMENSIONS), _root(out_root, "product")))


def publish_route_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """Report of every directional route over its default window, from the stored product.

    Reads the current product and airport dimension under ``out_root`` and writes four tables
    beside them: ``route_companies``, ``route_series``, ``route_quality`` and, last,
    ``route_reports``, which is returned.
    """
    product, airports = (read_current(spark, _root(out_root, name)) for name in ("product", "airport_dimension"))
    rows = rep.report_rows(product)
    companies = spark.read.parquet(write_version(rep.route_companies(rows), _root(out_root, "route_companies")))
    write_version(rep.route_series(rows), _root(out_root, "route_series"))
    write_version(rep.route_quality(rows), _root(out_root, "route_quality"))
    reports = rep.all_route_reports(product, companies, airports)
    return spark.read.parquet(write_version(reports, _root(out_root, "route_reports")))


def export_markets_csv(filtered: DataFrame, path: str | None = None, order: str = "Mais passageiros") -> DataFrame:
    """Lines of the spreadsheet-safe CSV of a filtered catalogue; written when a path is given."""
    lines = csv_lines(filtered, disc.order_columns(order))
    if path:
        write_csv_file(lines, path)
    return lines


def market_discovery(product: DataFrame, dimension: DataFrame, year: int, final_month: int,
                     export_path: str | None = None, **filters) -> DataFrame:
    """Catalogue -> labels -> filter and rank -> CSV export; returns the ranked markets."""
    order = filters.get("order", "Mais passageiros")
    labelled = disc.label_markets(disc.market_catalogue(product, year, final_month), dimension)
    filtered = disc.filter_markets(labelled, **filters).cache()
    if export_path:
        export_markets_csv(filtered, export_path, order)
    return filtered


def export_series(product: DataFrame, origin: str, destination: str, start, end,
                  company: str | None = None, path: str | None = None) -> DataFrame:
    """Gap-filled series with the selection on every row; written as CSV when a path is given."""
    from marketlens.operators.metrics import as_month
    series = series_calendar(product, origin, destination, start, end, company).select(
        PERIOD, "PASSAGEIROS_PAGOS", "ASSENTOS", "DECOLAGENS", "ASK", "RPK", "LOAD_FACTOR_PCT",
        "SOBRA_ASSENTOS")
    rows = series.withColumns({
        "ORIGEM_ICAO": F.lit(origin), "DESTINO_ICAO": F.lit(destination),
        "INICIO_RECORTE": F.lit(as_month(start)), "FIM_RECORTE": F.lit(as_month(end)),
        "COMPANHIA_RECORTE": F.lit(company if company is not None else "TODAS"),
    })
    if path:
        write_csv_file(csv_lines(rows, [F.col(PERIOD)]), path)
    return rows


# Sections made from the profile by column, which one pass takes for all of them.
COLUMN_SECTIONS = {"audit_missing", "audit_incomplete_rows", "audit_replacement_chars", "audit_numeric", "audit_numeric_text",
                   "audit_inferred_types"}
AUDIT_SECTIONS = {
    "audit_missing": aud.audit_missing,
    "audit_incomplete_rows": aud.audit_incomplete_rows,
    "audit_replacement_chars": aud.audit_replacement_chars,
    "audit_period": aud.audit_period,
    "audit_distinct": aud.audit_distinct,
    "audit_numeric": aud.audit_numeric,
    "audit_numeric_text": aud.audit_numeric_text,
    "audit_name_conflicts": aud.audit_name_conflicts,
    "audit_duplicates": aud.audit_duplicates,
    "approx_duplicate_estimate": aud.approx_duplicate_estimate,
    "audit_inferred_types": aud.audit_inferred_types,
    "audit_head": aud.audit_head,
}


def audit_raw_traffic(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Every profile of the raw extract written as a table; returns an index of them.

    The profiles by column share one pass. The others read only the columns that they need, so the
    extract is never held as a whole.
    """
    t = TrafficTables(spark, data_dir)
    raw = t.raw_all
    before = _fingerprint(raw)
    profile = store_once(aud.column_profile(raw), "column-profile")
    index = []
    for name, fn in AUDIT_SECTIONS.items():
        section = fn(raw, profile=profile) if name in COLUMN_SECTIONS else fn(raw)
        path = write_version(section, _root(out_root, f"audit/{name}"))
        index.append((name, spark.read.parquet(path).count(), path))
    if _fingerprint(t.raw_all) != before:
        raise GateError("the traffic extract changed during the audit")
    return spark.createDataFrame(index, "SECAO string, LINHAS bigint, CAMINHO string")


def write_window_catalogues(catalogues: DataFrame, root: str) -> str:
    """Write the per-window catalogues partitioned by window; a rerun replaces only the
    windows it writes (dynamic partition overwrite). Rows are clustered by window first so
    each window is one file (a window holds one row per route)."""
    catalogues.repartition("ANO_JANELA", "MES_FINAL") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .option("compression", "zstd").partitionBy("ANO_JANELA", "MES_FINAL").parquet(root)
    return root


def incremental_month_load(processed: DataFrame, new_prepared: DataFrame) -> DataFrame:
    """Merge a newly published extract into the processed table.

    Months present in the new extract replace the stored months; other months are kept.
    Records without a readable month restate nothing: stored ones stay, and new ones are
    added to them. The outlier flag is recomputed over the merged grain because its limits
    depend on the whole table; the grain is stored first, as the limits read it several times.
    """
    new = aggregate_routes(new_prepared)
    restated = new_prepared.where(F.col(PERIOD).isNotNull()).select(PERIOD).distinct()
    kept = processed.select(*new.columns).join(restated, PERIOD, "left_anti").select(*new.columns)
    both = store_once(kept.unionByName(new), "merged-months")
    merged = both.where(F.col(PERIOD).isNotNull()).unionByName(regroup_routes(both.where(F.col(PERIOD).isNull())))
    return add_outlier_flag(merged, outlier_thresholds(merged))
