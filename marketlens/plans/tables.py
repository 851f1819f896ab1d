"""Lazily built tables of one data folder: processed rows, product, airport dimension."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import dimension as dim_ops
from marketlens.operators.prepare import prepare_traffic
from marketlens.operators.routes import add_outlier_flag, aggregate_routes, outlier_thresholds
from marketlens.operators.universe import add_product_flags, add_universe_flags, select_product
from marketlens.session import ensure_checkpoint_dir, store_once
from marketlens.sources.product_store import read_product, write_product
from marketlens.sources.registries import (
    registry_key_duplicates, registry_national_clean, registry_open_clean,
)
from marketlens.sources.tables import current_version
from marketlens.sources.traffic import file_edition, read_table, read_traffic_extract


class GateError(RuntimeError):
    """A data gate found problems; the job must stop."""


class TrafficTables:
    """Derived tables of one folder holding traffic_raw, the registries and watch_routes.

    The grain table is read more than once, for the outlier limits among others, so it is
    stored on first use. The files belong to this object: another one over the same
    folder reads the extract anew and sees what has changed since.

    The product is stored once per edition of the extract, under ``product_root`` or the shared
    checkpoint folder. A changed extract is another edition, so nobody reads an outdated product.
    """

    def __init__(self, spark: SparkSession, data_dir: str, product_root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.product_root = product_root

    # -- inputs -------------------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return read_traffic_extract(self.spark, self.data_dir)

    @cached_property
    def raw_all(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "traffic_raw")

    @cached_property
    def watch_routes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "watch_routes")

    @cached_property
    def registry_national(self) -> DataFrame:
        return registry_national_clean(read_table(self.spark, self.data_dir, "airport_registry"))

    @cached_property
    def registry_open(self) -> DataFrame:
        return registry_open_clean(read_table(self.spark, self.data_dir, "airport_open_data"))

    # -- processed chain ----------------------------------------------------------------
    @cached_property
    def prepared(self) -> DataFrame:
        return prepare_traffic(self.raw)

    @cached_property
    def aggregated(self) -> DataFrame:
        return store_once(aggregate_routes(self.prepared), "grouped-routes")

    @cached_property
    def thresholds(self) -> DataFrame:
        return outlier_thresholds(self.aggregated)

    @cached_property
    def processed(self) -> DataFrame:
        return add_outlier_flag(self.aggregated, self.thresholds)

    @cached_property
    def universe(self) -> DataFrame:
        return add_universe_flags(self.processed)

    @cached_property
    def product_flagged(self) -> DataFrame:
        return add_product_flags(self.universe)

    @cached_property
    def stored_product(self) -> str:
        """Folder of the stored product of this edition; written first if there is none."""
        base = self.product_root or f"{ensure_checkpoint_dir(self.spark).rstrip('/')}/marketlens/products"
        root = f"{base.rstrip('/')}/edition={file_edition(self.spark, self.data_dir, 'traffic_raw')}"
        if current_version(self.spark, root) is None:
            write_product(select_product(self.product_flagged), root)
        return root

    @cached_property
    def product(self) -> DataFrame:
        return read_product(self.spark, self.stored_product)

    def route(self, origin: str, destination: str) -> DataFrame:
        """Product rows of one directional route, read from that route's files only."""
        return read_product(self.spark, self.stored_product, origin, destination)

    # -- airport dimension ----------------------------------------------------------------
    def check_registries(self) -> None:
        dups = registry_key_duplicates(self.registry_national, self.registry_open).limit(20).collect()
        if dups:
            raise GateError(f"airport registries repeat ICAO codes: {[tuple(r) for r in dups]}")

    @cached_property
    def dimension(self) -> DataFrame:
        self.check_registries()
        return dim_ops.build_airport_dimension(self.product, self.registry_national, self.registry_open)

    # -- default parameters ---------------------------------------------------------------
    @cached_property
    def reference_route(self) -> tuple[str, str]:
        """The reference route with the most product rows (ties by its display code):
        origin and destination ICAO. Falls back to the first reference route."""
        w = self.watch_routes.select(
            "ROTA_IATA", "ICAO_ORIGEM", "ICAO_DESTINO",
            F.concat("ICAO_ORIGEM", F.lit(">"), "ICAO_DESTINO").alias("ROTA_DIRECIONAL"))
        counts = self.product.groupBy("ROTA_DIRECIONAL").agg(F.count(F.lit(1)).alias("N"))
        row = w.join(counts, "ROTA_DIRECIONAL", "left") \
            .orderBy(F.coalesce(F.col("N"), F.lit(0)).desc(), F.col("ROTA_IATA").asc()) \
            .select("ICAO_ORIGEM", "ICAO_DESTINO").first()
        if row is None:
            raise ValueError("no reference route available")
        return row["ICAO_ORIGEM"], row["ICAO_DESTINO"]

    @cached_property
    def latest_window(self) -> tuple[int, int]:
        """Latest year of the product and its greatest month, over rows with a valid month."""
        dated = self.product.where(F.col("PERIODO").isNotNull())
        latest = dated.agg(F.max(F.struct("ANO", "MES")).alias("L")).first()["L"]
        if latest is None:
            raise ValueError("the product has no dated row")
        return int(latest["ANO"]), int(latest["MES"])

    @cached_property
    def report_window(self):
        """Default report window: January two years before the route's last month, to
        its last month (a fixed rule over the data, so gaps and comparisons show)."""
        o, d = self.reference_route
        last = self.route(o, d).agg(F.max("PERIODO").alias("P")).first()["P"]
        if last is None:
            last = self.product.agg(F.max("PERIODO").alias("P")).first()["P"]
        return last.replace(year=last.year - 2, month=1, day=1), last
