"""Standard runs of every query over a folder of input tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from the folder and
returns a lazy DataFrame. Parameters a user would choose (a route, a window, a year) are
resolved from the data by fixed rules: the first reference route of ``watch_routes``,
the product's latest year and month, and a report window from January two years before
the route's last month to that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import connections as con
from marketlens.operators import dimension as dim_ops
from marketlens.operators import discovery as disc
from marketlens.operators import editions
from marketlens.operators import metrics as met
from marketlens.operators import network as net
from marketlens.operators import trends
from marketlens.operators import routes as rt
from marketlens.operators import universe as uni
from marketlens.plans.tables import TrafficTables
from marketlens.sources import registries as reg
from marketlens.sources.traffic import read_table, table_path
from marketlens.operators import audit as aud
from marketlens.operators import ingest_checks as chk
from marketlens.operators import report as rep
from marketlens.operators import validation as val
from marketlens.plans import jobs
from marketlens.session import scratch_path
from marketlens.streaming import traffic_stream as stream


def _t(spark: SparkSession, data_dir: str) -> TrafficTables:
    return TrafficTables(spark, data_dir)


def _route(t: TrafficTables) -> DataFrame:
    return t.route(*t.reference_route)


# -- ingest -----------------------------------------------------------------------------

def prepare_traffic(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir).prepared


def aggregate_routes(spark, data_dir) -> DataFrame:
    return rt.aggregate_routes(_t(spark, data_dir).prepared)


def outlier_thresholds(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir).thresholds


def approx_outlier_thresholds(spark, data_dir) -> DataFrame:
    return rt.approx_outlier_thresholds(_t(spark, data_dir).aggregated)


def outlier_candidates(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return rt.outlier_candidates(t.aggregated, t.thresholds)


# -- universe and product -----------------------------------------------------------------

def universe_history(spark, data_dir) -> DataFrame:
    return uni.universe_history(_t(spark, data_dir).processed)


def universe_flags(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir).universe


def product_flags(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir).product_flagged


def year_coverage(spark, data_dir) -> DataFrame:
    return uni.year_coverage(_t(spark, data_dir).product)


def universe_summary(spark, data_dir) -> DataFrame:
    return uni.universe_summary(_t(spark, data_dir).universe)


def flag_audit(spark, data_dir) -> DataFrame:
    return uni.flag_audit(_t(spark, data_dir).universe)


def flag_matrix(spark, data_dir) -> DataFrame:
    return uni.flag_matrix(_t(spark, data_dir).product_flagged)


def product_summary(spark, data_dir) -> DataFrame:
    return uni.product_summary(_t(spark, data_dir).product)


def grain_duplicates(spark, data_dir) -> DataFrame:
    return uni.grain_duplicates(_t(spark, data_dir).processed)


def ytd_universe(spark, data_dir) -> DataFrame:
    return uni.ytd_universe(_t(spark, data_dir).universe)


# -- metrics of a slice -------------------------------------------------------------------

def basic_metrics(spark, data_dir) -> DataFrame:
    return met.basic_metrics(_route(_t(spark, data_dir)))


def market_share(spark, data_dir) -> DataFrame:
    return met.market_share(_route(_t(spark, data_dir)))


def market_hhi(spark, data_dir) -> DataFrame:
    return met.market_hhi(_route(_t(spark, data_dir)))


def period_coverage(spark, data_dir) -> DataFrame:
    return met.period_coverage(_route(_t(spark, data_dir)))


def annual_comparison(spark, data_dir) -> DataFrame:
    return met.annual_comparison(_route(_t(spark, data_dir)))


def quality_summary(spark, data_dir) -> DataFrame:
    return met.quality_summary(_route(_t(spark, data_dir)))


def monthly_series(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    return met.monthly_series(t.route(o, d), o, d)


def series_calendar(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return met.series_calendar(t.route(o, d), o, d, start, end)


def missing_values(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return met.missing_values(t.route(o, d), o, d, start, end)


def company_display_names(spark, data_dir) -> DataFrame:
    return met.company_display_names(_t(spark, data_dir).product)


def operator_table(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return met.operator_table(t.route(o, d), o, d, start, end)


def route_report_comparison(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return met.route_report_comparison(t.route(o, d), o, d, start, end)


def route_pairs(spark, data_dir) -> DataFrame:
    return met.route_pairs(_t(spark, data_dir).product)


def available_destinations(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return met.available_destinations(t.product, t.reference_route[0])


def route_company_options(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return met.route_company_options(t.route(o, d), o, d, start, end)


def default_period_start(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    return met.default_period_start(t.route(o, d), o, d)


def load_factor_over_100(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    return met.load_factor_over_100(t.route(o, d), o, d)


def monthly_hhi_trend(spark, data_dir) -> DataFrame:
    return met.monthly_hhi_trend(_t(spark, data_dir).product)


def airport_month_totals(spark, data_dir) -> DataFrame:
    return met.airport_month_totals(_t(spark, data_dir).product)


def company_annual_growth(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    y, m = t.latest_window
    return met.company_annual_growth(t.product, y, m)


def route_month_panel(spark, data_dir) -> DataFrame:
    return met.route_month_panel(_t(spark, data_dir).product)


def unserved_pairs(spark, data_dir) -> DataFrame:
    return net.unserved_pairs(_t(spark, data_dir).product)


def company_route_entries(spark, data_dir) -> DataFrame:
    return net.company_route_entries(_t(spark, data_dir).product)


def airport_rankings(spark, data_dir) -> DataFrame:
    return net.airport_rankings(_t(spark, data_dir).product)


def hub_closure_impact(spark, data_dir) -> DataFrame:
    return con.hub_closure_impact(_t(spark, data_dir).product)


def catchment_competition(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return con.catchment_competition(t.product, t.dimension)


# -- trends ------------------------------------------------------------------------------

def route_seasonality(spark, data_dir) -> DataFrame:
    return trends.route_seasonality(_t(spark, data_dir).product)


def growth_drivers(spark, data_dir) -> DataFrame:
    return trends.growth_drivers(_t(spark, data_dir).product)


def route_history_outliers(spark, data_dir) -> DataFrame:
    return trends.route_history_outliers(_t(spark, data_dir).product)


def company_fuel_efficiency(spark, data_dir) -> DataFrame:
    return trends.company_fuel_efficiency(_t(spark, data_dir).product)


# -- discovery ---------------------------------------------------------------------------

def competition(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    y, m = t.latest_window
    return disc.competition(t.product, y, m)


def market_catalogue(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    y, m = t.latest_window
    return disc.market_catalogue(t.product, y, m)


def _labelled(t: TrafficTables) -> DataFrame:
    y, m = t.latest_window
    return disc.label_markets(disc.market_catalogue(t.product, y, m), t.dimension)


def label_markets(spark, data_dir) -> DataFrame:
    return _labelled(_t(spark, data_dir))


def filter_markets(spark, data_dir) -> DataFrame:
    return disc.filter_markets(_labelled(_t(spark, data_dir)))


def top_markets(spark, data_dir) -> DataFrame:
    return disc.top_markets(disc.filter_markets(_labelled(_t(spark, data_dir))))


def markets_card(spark, data_dir) -> DataFrame:
    return disc.markets_card(disc.filter_markets(_labelled(_t(spark, data_dir))))


def catalogue_all_windows(spark, data_dir) -> DataFrame:
    """Writes one catalogue per window (partitioned by window) and reads them back."""
    from marketlens.plans.jobs import write_window_catalogues
    root = scratch_path(spark, "catalogues")
    write_window_catalogues(disc.catalogue_all_windows(_t(spark, data_dir).product), root)
    keys = {c: F.col(c).cast("bigint") for c in ("ANO_JANELA", "MES_FINAL")}  # read back from folder names
    return spark.read.parquet(root).withColumns(keys).select(*disc.catalogue_all_windows_columns())


# -- airport dimension ---------------------------------------------------------------------

def registry_national_clean(spark, data_dir) -> DataFrame:
    return reg.registry_national_clean(read_table(spark, data_dir, "airport_registry"))


def registry_open_clean(spark, data_dir) -> DataFrame:
    return reg.registry_open_clean(read_table(spark, data_dir, "airport_open_data"))


def registry_key_duplicates(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return reg.registry_key_duplicates(t.registry_national, t.registry_open)


def build_airport_dimension(spark, data_dir) -> DataFrame:
    return jobs.write_airport_dimension(_t(spark, data_dir).dimension, scratch_path(spark, "airports"))


def dim_stats(spark, data_dir) -> DataFrame:
    return dim_ops.dim_stats(_t(spark, data_dir).dimension)


def dim_duplicate_iata(spark, data_dir) -> DataFrame:
    return dim_ops.dim_duplicate_iata(_t(spark, data_dir).dimension)


def dim_completeness(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return dim_ops.dim_completeness(t.dimension, t.product)


def expect_mapping(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return dim_ops.expect_mapping(t.dimension, t.watch_routes)


# -- ingest checks -------------------------------------------------------------------------



def ingest_raw_summary(spark, data_dir) -> DataFrame:
    return chk.ingest_raw_summary(_t(spark, data_dir).prepared)


def ingest_processed_summary(spark, data_dir) -> DataFrame:
    return chk.ingest_processed_summary(_t(spark, data_dir).processed)


def reconciliation(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return chk.reconciliation(t.prepared, t.processed)


def merged_records(spark, data_dir) -> DataFrame:
    return editions.merged_records(_t(spark, data_dir).prepared)


def core_grain(spark, data_dir) -> DataFrame:
    return chk.core_grain(_t(spark, data_dir).processed)


def operation_crosstab(spark, data_dir) -> DataFrame:
    return chk.operation_crosstab(_t(spark, data_dir).prepared)


def ambiguous_companies(spark, data_dir) -> DataFrame:
    return chk.ambiguous_companies(_t(spark, data_dir).prepared)


def negative_fuel(spark, data_dir) -> DataFrame:
    return chk.negative_fuel(_t(spark, data_dir).prepared)


def airports_distinct(spark, data_dir) -> DataFrame:
    return chk.airports_distinct(_t(spark, data_dir).processed)


def ingest_result(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return chk.ingest_result(t.raw, t.prepared, t.processed)


def distinct_values(spark, data_dir) -> DataFrame:
    return chk.distinct_values(_t(spark, data_dir).processed, "GRUPO_DE_VOO")


def fingerprint(spark, data_dir) -> DataFrame:
    return chk.fingerprint(_t(spark, data_dir).processed)


def approx_distinct_counts(spark, data_dir) -> DataFrame:
    return chk.approx_distinct_counts(_t(spark, data_dir).processed)


# -- validation ------------------------------------------------------------------------------

def _validation(t: TrafficTables) -> DataFrame:
    return val.validate_universe(t.universe, t.watch_routes, t.processed)


def validate_universe(spark, data_dir) -> DataFrame:
    return _validation(_t(spark, data_dir))


def route_summaries(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return val.route_summaries(t.universe, t.watch_routes)


def last12_totals(spark, data_dir) -> DataFrame:
    return val.last12_totals(_validation(_t(spark, data_dir)))


def metric_example(spark, data_dir) -> DataFrame:
    return val.metric_example(_validation(_t(spark, data_dir)))


def busiest_contested_route(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return val.busiest_contested_route(t.universe, t.watch_routes, t.processed)


def anomaly_summary(spark, data_dir) -> DataFrame:
    return val.anomaly_summary(_t(spark, data_dir).universe)


def anomaly_top_years(spark, data_dir) -> DataFrame:
    return val.anomaly_top_years(_t(spark, data_dir).universe)


def airport_code_names(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return val.airport_code_names(t.processed, t.watch_routes)


def quality_flagged_rows(spark, data_dir) -> DataFrame:
    return val.quality_flagged_rows(_t(spark, data_dir).product)


def expect_stats(spark, data_dir) -> DataFrame:
    return val.expect_stats(_t(spark, data_dir).product)


def coverage_card(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return val.coverage_card(t.product, t.dimension)


# -- audit of the raw extract -------------------------------------------------------------------

def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "traffic_raw")


def audit_missing(spark, data_dir) -> DataFrame:
    return aud.audit_missing(_raw(spark, data_dir))


def audit_incomplete_rows(spark, data_dir) -> DataFrame:
    return aud.audit_incomplete_rows(_raw(spark, data_dir))


def audit_replacement_chars(spark, data_dir) -> DataFrame:
    return aud.audit_replacement_chars(_raw(spark, data_dir))


def audit_period(spark, data_dir) -> DataFrame:
    return aud.audit_period(_raw(spark, data_dir))


def audit_distinct(spark, data_dir) -> DataFrame:
    return aud.audit_distinct(_raw(spark, data_dir))


def audit_numeric(spark, data_dir) -> DataFrame:
    return aud.audit_numeric(_raw(spark, data_dir))


def audit_numeric_text(spark, data_dir) -> DataFrame:
    return aud.audit_numeric_text(_raw(spark, data_dir))


def audit_name_conflicts(spark, data_dir) -> DataFrame:
    return aud.audit_name_conflicts(_raw(spark, data_dir))


def audit_duplicates(spark, data_dir) -> DataFrame:
    return aud.audit_duplicates(_raw(spark, data_dir))


def approx_duplicate_estimate(spark, data_dir) -> DataFrame:
    return aud.approx_duplicate_estimate(_raw(spark, data_dir))


def audit_head(spark, data_dir) -> DataFrame:
    return aud.audit_head(_raw(spark, data_dir))


def audit_raw_traffic(spark, data_dir) -> DataFrame:
    return jobs.audit_raw_traffic(spark, data_dir, scratch_path(spark, "audit"))


# -- jobs, reports and exports ----------------------------------------------------------------

def build_processed_routes(spark, data_dir) -> DataFrame:
    return jobs.build_processed_routes(spark, data_dir, scratch_path(spark, "ingest"))


def build_product(spark, data_dir) -> DataFrame:
    return jobs.build_product(spark, data_dir, scratch_path(spark, "product"))


def build_company_dimension(spark, data_dir) -> DataFrame:
    return jobs.write_company_dimension(_t(spark, data_dir).processed, scratch_path(spark, "companies"))


def route_report(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return rep.complete_route_report(t.route(o, d), t.dimension, o, d, start, end)


def publish_route_reports(spark, data_dir) -> DataFrame:
    root = scratch_path(spark, "reports")
    jobs.build_product(spark, data_dir, root)
    return jobs.publish_route_reports(spark, root)


def route_periods(spark, data_dir) -> DataFrame:
    return rep.route_periods(_t(spark, data_dir).product)


def metric_total(spark, data_dir) -> DataFrame:
    return met.metric_total(_t(spark, data_dir).product)


def market_discovery(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    y, m = t.latest_window
    path = scratch_path(spark, "discovery") + "/mercados.csv"
    return jobs.market_discovery(t.product, t.dimension, y, m, export_path=path)


def export_markets_csv(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    filtered = disc.filter_markets(_labelled(t))
    return jobs.export_markets_csv(filtered, scratch_path(spark, "export") + "/mercados.csv")


def export_series(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    o, d = t.reference_route
    start, end = t.report_window
    return jobs.export_series(t.route(o, d), o, d, start, end,
                              path=scratch_path(spark, "export") + "/serie.csv")


def format_ptbr(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    y, m = t.latest_window
    return rep.format_ptbr(disc.market_catalogue(t.product, y, m))


def stream_route_month_totals(spark, data_dir) -> DataFrame:
    base = scratch_path(spark, "stream-totals")
    return stream.stream_route_month_totals(spark, table_path(data_dir, "traffic_raw"), f"{base}/checkpoint", f"{base}/table")


def stream_record_quality(spark, data_dir) -> DataFrame:
    base = scratch_path(spark, "stream-quality")
    return stream.stream_record_quality(spark, table_path(data_dir, "traffic_raw"), f"{base}/checkpoint", f"{base}/table")
