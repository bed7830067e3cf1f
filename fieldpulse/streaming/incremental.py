"""Incremental field-days: rebuild the dates whose catalog entries arrive.

For every AOI and in-range date that has received at least one canonical
catalog entry, the product holds the rows a daily run of that date would
build from all entries received so far; AOIs failing that date's checks
contribute no rows for it.  The daily status rollup of the touched dates is
kept current beside the product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.functions.dates import check_range, strict_date
from fieldpulse.operators.rollups import daily_status_rollup
from fieldpulse.plans.field_day_plan import FieldDayPlan
from fieldpulse.schemas import FIELD_DAYS_COLUMNS, SCENE_CATALOG
from fieldpulse.session import checkpointed
from fieldpulse.sinks import writers
from fieldpulse.sources.catalog import canonical_entries
from fieldpulse.sources.product import product_scan
from fieldpulse.sources.tables import Inputs


def catalog_log_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/catalog_log"


def status_rollup_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/status_rollup"


def log_entries(entries: DataFrame, data_root: str, batch_id: int) -> None:
    """Add a batch's entries, which have a ``date``, to the log of their dates.
    A batch that is run again replaces its own files."""
    (entries.withColumn("batch_id", F.lit(batch_id)).repartition("date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(catalog_log_path(data_root)))


def logged_entries(spark: SparkSession, data_root: str, dates: list[date]) -> DataFrame:
    """All entries received for these dates; the files of others are not touched."""
    folders = [f"{catalog_log_path(data_root)}/date={day.isoformat()}" for day in dates]
    return spark.read.schema(SCENE_CATALOG).option("basePath", catalog_log_path(data_root)).parquet(*folders).select(*SCENE_CATALOG.names)


def _rebuild(spark: SparkSession, inputs: Inputs, data_root: str, dates: list[date], static: FieldDayPlan):
    """Rebuild the touched dates, and no others, from the entries logged for them.

    Fields, masks and zonal NDVI are built once when the stream starts, so a
    batch reads scenes only.  A touched date that ends without rows replaces
    its old partition too.
    """
    log = logged_entries(spark, data_root, dates)
    plan = FieldDayPlan(inputs.with_catalog(log), dates[0], dates[-1],
                        fields=static.fields, mask=static.mask, zonal=static.zonal.where(F.col("date").isin(dates)), dates=dates)
    received = canonical_entries(log).select("aoi_id", "date").distinct()
    rows = plan.daily_product_with_aoi.join(received, ["aoi_id", "date"], "left_semi")
    rows = checkpointed(rows.select(*FIELD_DAYS_COLUMNS))
    writers.write_product(rows, data_root, dates)
    rollup = daily_status_rollup(rows)
    (rollup.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(status_rollup_path(data_root)))
    writers.replace_without_rows(rollup, status_rollup_path(data_root), dates)


def start_incremental_field_days(spark: SparkSession, inputs: Inputs, arrivals_path: str,
                                 data_root: str, checkpoint_location: str, start, end,
                                 files_per_batch: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the stream over catalog files landing in ``arrivals_path``.

    ``inputs`` supplies the static tables (AOIs, field master, pixels); its
    catalog is replaced by the arrival log.  With ``available_now`` the
    stream processes what has landed and stops; otherwise it keeps running.
    """
    s, e = check_range(start, end)
    static = FieldDayPlan(inputs, s, e)
    static.zonal  # built here, not in the first batch
    reader = spark.readStream.schema(SCENE_CATALOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(arrivals_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = (batch.withColumn("date", strict_date(F.col("date_key")))
                   .where(F.col("date").between(F.lit(s), F.lit(e))))
        dates = sorted(r["date"] for r in entries.select("date").distinct().collect())  # at most one per day of the range
        if dates:
            log_entries(entries, data_root, batch_id)
            _rebuild(batch.sparkSession, inputs, data_root, dates, static)

    writer = (feed.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_incremental_product(spark: SparkSession, data_root: str) -> DataFrame:
    return product_scan(spark, writers.product_path(data_root))


def read_status_rollup(spark: SparkSession, data_root: str) -> DataFrame:
    df = spark.read.parquet(status_rollup_path(data_root))
    return df.select("date", "status", "field_days", "mean_ndvi")
