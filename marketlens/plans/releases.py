"""Releases: product and airport dimension of one edition of the extract, replaced together.

Each edition is built in a folder of its own. Readers follow a single pointer, a small table that
names the edition in use, so they never see the product of one edition with the airports of
another, and a failed or stopped run leaves them where they were. Earlier editions stay for going back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.editions import route_changes
from marketlens.plans.jobs import build_product
from marketlens.sources.tables import current_version, read_current, write_version

RELEASED_TABLES = ("product", "airport_dimension")


def _pointer(root: str) -> str:
    return f"{root.rstrip('/')}/release"


def _folder(root: str, edition: str, table: str) -> str:
    return f"{root.rstrip('/')}/editions/{edition}/{table}"


def edition_in_use(spark: SparkSession, root: str) -> str | None:
    """Name of the released edition under ``root``; None before the first release."""
    if current_version(spark, _pointer(root)) is None:
        return None
    return read_current(spark, _pointer(root)).first()["EDICAO"]


def use_edition(spark: SparkSession, root: str, edition: str) -> None:
    """Point readers to an edition that was built before, for a release or for going back."""
    missing = [t for t in RELEASED_TABLES if current_version(spark, _folder(root, edition, t)) is None]
    if missing:
        raise ValueError(f"edition {edition} has no complete {missing}")
    write_version(spark.createDataFrame([(edition,)], "EDICAO string").coalesce(1), _pointer(root))


def read_released(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Product and airport dimension of the edition in use."""
    edition = edition_in_use(spark, root)
    if edition is None:
        raise FileNotFoundError(f"nothing released under {root}")
    product, airports = (read_current(spark, _folder(root, edition, t)) for t in RELEASED_TABLES)
    return product, airports


def release_edition(spark: SparkSession, data_dir: str, root: str, expected: dict | None = None) -> DataFrame:
    """Build, check and release a new edition of the extract; return what it changes for each route.

    All gates of the product job come first, then the report, and the pointer moves last.
    """
    before, edition = edition_in_use(spark, root), uuid.uuid4().hex[:12]
    new = build_product(spark, data_dir, _folder(root, edition, "").rstrip("/"), expected)
    old = new.limit(0) if before is None else read_current(spark, _folder(root, before, "product"))
    report = write_version(route_changes(old, new), _folder(root, edition, "route_changes"))
    use_edition(spark, root, edition)
    return spark.read.parquet(report)
