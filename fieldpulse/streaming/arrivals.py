"""Hourly catalog arrivals per AOI, kept current by a stream.

Every batch's entries are logged under its id, by day of arrival; then the
days it touched are counted anew from the log.  So an entry counts however
late it comes, and replayed files, restarts and repeated batches change
nothing.  Hours and days are those of UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.functions.dates import strict_date
from fieldpulse.schemas import SCENE_CATALOG

SECONDS_PER_DAY = 86_400
LOG_COLUMNS = "aoi_id long, date_key string, received_at timestamp, entry_seq long"


def hourly_counts_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/arrivals_hourly"


def arrivals_log_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/arrivals_log"


def utc_day(moment: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY)


def arrivals_hourly(entries: DataFrame) -> DataFrame:
    """Entries per AOI and hour of arrival, copies counted once; ``n_late``
    counts those whose date lies more than two days before they arrived."""
    entries = entries.dropDuplicates(["aoi_id", "entry_seq"])
    key_day = F.datediff(strict_date(F.col("date_key")), F.lit("1970-01-01").cast("date"))
    late = F.coalesce(utc_day(F.col("received_at")) - key_day > 2, F.lit(False))
    return (entries.groupBy("aoi_id", F.window("received_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_entries"), F.count_if(late).alias("n_late"))
            .select("aoi_id", F.col("w.start").alias("window_start"), "n_entries", "n_late"))


def start_arrivals_hourly(spark: SparkSession, arrivals_path: str, data_root: str,
                          checkpoint_location: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCENE_CATALOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = arrivals_log_path(data_root)
        (batch.withColumn("day", utc_day(F.col("received_at"))).write.mode("overwrite")
         .partitionBy("day").parquet(f"{log}/batch_id={batch_id}"))
        days = batch.select(utc_day(F.col("received_at")).alias("day")).distinct()
        logged = batch.sparkSession.read.schema(f"{LOG_COLUMNS}, batch_id long, day long").parquet(log)
        counts = arrivals_hourly(logged.join(days, "day", "left_semi"))
        (counts.withColumn("day", utc_day(F.col("window_start"))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(hourly_counts_path(data_root)))

    writer = (reader.parquet(arrivals_path).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_arrivals_hourly(spark: SparkSession, data_root: str) -> DataFrame:
    """Current counts of every AOI and hour with an entry."""
    return spark.read.parquet(hourly_counts_path(data_root)).select("aoi_id", "window_start", "n_entries", "n_late")
