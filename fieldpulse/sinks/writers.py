"""Parquet and JSON sinks with per-partition overwrite.

Layout below a data root:

* ``landing/fields/aoi_id=A/``      field master snapshot of each AOI
* ``landing/scene_meta/date=D/``   one JSON scene record per AOI and date
* ``landing/scenes/``              four-band scene images (see ``rasters``)
* ``product/field_days/date=D/``   the field-day product (Parquet)
* ``reports/date=D/``              daily task reports (JSON)
* ``rejections/``                  AOIs rejected by the last build
* ``quarantine/field_master/``      field master rows failing their checks
* ``quarantine/<table>/``           rejected files of a table, whole
* ``landing/areas/``               name and bounding box of loaded field masters
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.dates import partition_key
from fieldpulse.schemas import FIELD_DAYS_COLUMNS


def landing_fields_path(root: str) -> str:
    return f"{root.rstrip('/')}/landing/fields"


def scene_meta_path(root: str) -> str:
    return f"{root.rstrip('/')}/landing/scene_meta"


def product_path(root: str) -> str:
    return f"{root.rstrip('/')}/product/field_days"


def reports_path(root: str) -> str:
    return f"{root.rstrip('/')}/reports"


def rejections_path(root: str) -> str:
    return f"{root.rstrip('/')}/rejections"


def quarantine_path(root: str, name: str = "field_master") -> str:
    return f"{root.rstrip('/')}/quarantine/{name}"


def areas_path(root: str) -> str:
    return f"{root.rstrip('/')}/landing/areas"


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def replace_without_rows(rows: DataFrame, path: str, dates: Iterable[date]) -> None:
    """Replace the partitions of those ``dates`` that have no row in ``rows``
    by empty ones: an overwrite alone leaves them as they were.  The list of
    dates is one build's, at most one entry per day of its range."""
    filled = {r["date"] for r in rows.select("date").distinct().collect()}
    empty = rows.limit(0).drop("date")
    for day in sorted(set(dates) - filled):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/date={day}")


def write_product(product: DataFrame, root: str, dates: Iterable[date] = (), keys: tuple[str, ...] = ()) -> str:
    """Store field-days as typed Parquet partitioned by date.

    Rows are rebalanced on ``date`` first: adaptive execution sends each
    date to one task and splits a date larger than the advisory partition
    size over several, so a date becomes as many files as its size needs
    instead of every task writing a small file for every date.  Only the
    dates present and those in ``dates``, the dates that were built, are
    replaced.  ``keys`` are columns to store beside the product's own.
    """
    path = product_path(root)
    rows = product.select(*keys, *FIELD_DAYS_COLUMNS)
    _dynamic(rows.hint("rebalance", "date").write.partitionBy("date")).parquet(path)
    replace_without_rows(rows, path, dates)
    return path


def write_landing_fields(features: DataFrame, root: str) -> str:
    """Snapshot field master rows, replacing each written AOI's last snapshot."""
    path = landing_fields_path(root)
    rows = features.select("field_id", "aoi_id", "crop_type", "planting_date",
                           "field_name", "geometry").hint("rebalance", "aoi_id")
    _dynamic(rows.write.partitionBy("aoi_id")).parquet(path)
    return path


def write_scene_records(records: DataFrame, root: str) -> str:
    """One JSON record per AOI and date, partitioned by date.

    NULL band values are left out of a record, so a missing scene's record
    carries no bands.
    """
    path = scene_meta_path(root)
    rows = records.select("aoi_id", "date", "status", "red", "nir").hint("rebalance", "date")
    _dynamic(rows.write.partitionBy("date")).option("ignoreNullFields", "true").json(path)
    return path


def write_rejections(rejections: DataFrame, root: str) -> str:
    path = rejections_path(root)
    rejections.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_areas(areas: DataFrame, root: str) -> str:
    path = areas_path(root)
    areas.write.mode("overwrite").parquet(path)
    return path


def write_quarantine(bad_rows: DataFrame, root: str, name: str = "field_master") -> str:
    path = quarantine_path(root, name)
    bad_rows.write.mode("overwrite").parquet(path)
    return path


def report_uri(date_col) -> F.Column:
    return F.concat(F.lit("reports/"), partition_key(date_col), F.lit("/report.json"))


def write_daily_reports(report: DataFrame, root: str) -> DataFrame:
    """One JSON report per date under ``reports/date=D/``; returns the
    report rows with their ``report_uri``."""
    path = reports_path(root)
    rows = report.hint("rebalance", "date")
    _dynamic(rows.write.partitionBy("date")).json(path)
    return report.withColumn("report_uri", report_uri(F.col("date")))
