"""Read the stored field-day product back as the ``field_days`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.schemas import FIELD_DAYS, FIELD_DAYS_COLUMNS


class ProductNotFound(FileNotFoundError):
    """No product files exist below the given path."""


def product_scan(spark: SparkSession, path: str) -> DataFrame:
    """The stored product with its six typed columns in product order.

    Spark keeps ``date`` only in the ``date=`` folder names and returns it
    last; the column order is restored here.  A missing path and a folder
    without data files are both errors, not an empty table.
    """
    try:
        df = spark.read.schema(FIELD_DAYS).parquet(path)
        files = df.inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise ProductNotFound(f"no field-day product at {path}") from exc
        raise
    if not files:
        raise ProductNotFound(f"no field-day product files at {path}")
    return df.select(*FIELD_DAYS_COLUMNS)


def register_product(spark: SparkSession, path: str, view: str = "field_days") -> DataFrame:
    df = product_scan(spark, path)
    df.createOrReplaceTempView(view)
    return df
