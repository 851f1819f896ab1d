"""The product as a stored table, laid out so that one route is read without the others.

Rows are spread over a fixed number of folders by route and sorted by route and month inside. A
reader that knows the route opens one folder, and there only the stretches of files whose
statistics cover the route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schema import DESTINATION_CODE, ORIGIN_CODE, PERIOD, PRODUCT_COLUMNS
from marketlens.sources.tables import read_current, write_version

# Session setting that names the folder of the stored product, for readers that give none.
PRODUCT_SETTING = "spark.marketlens.product"
ROUTE_PART = "PARTE_ROTA"
ROUTE_PARTS = 32


def _part(origin: Column, destination: Column) -> Column:
    return F.pmod(F.xxhash64(origin, destination), F.lit(ROUTE_PARTS)).cast("int")


def write_product(product: DataFrame, root: str) -> str:
    """Write a new version of the stored product under ``root``; return its path.

    Parts are balanced while they are written: a busy route's part is split over several tasks.
    """
    rows = product.select(*PRODUCT_COLUMNS).withColumn(ROUTE_PART, _part(F.col(ORIGIN_CODE), F.col(DESTINATION_CODE)))
    return write_version(rows.hint("rebalance", ROUTE_PART), root,
                         sort_by=[ROUTE_PART, ORIGIN_CODE, DESTINATION_CODE, PERIOD], partition_by=[ROUTE_PART])


def read_product(spark: SparkSession, root: str | None = None,
                 origin: str | None = None, destination: str | None = None) -> DataFrame:
    """The newest version of the stored product, whole or one directional route of it.

    Without ``root``, the session's setting ``spark.marketlens.product`` names the folder.
    """
    root = root or spark.conf.get(PRODUCT_SETTING, None)
    if root is None:
        raise ValueError(f"give the folder of the stored product or set {PRODUCT_SETTING}")
    rows = read_current(spark, root)
    if origin is not None and destination is not None:
        rows = rows.where(F.col(ROUTE_PART) == _part(F.lit(origin), F.lit(destination)))
    for column, code in ((ORIGIN_CODE, origin), (DESTINATION_CODE, destination)):
        rows = rows if code is None else rows.where(F.col(column) == code)
    return rows.select(*PRODUCT_COLUMNS)
