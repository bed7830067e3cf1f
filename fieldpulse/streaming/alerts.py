"""Alerts for fields that go too long without a usable scene.

A usable scene covers the days on which it keeps its AOI from being stale: from
the day after it arrived, and after its own date, to ``max_days`` after that
date.  Every batch logs the days that its entries cover and moves the clock to
its latest arrival; all days up to the clock are decided.  Then it writes the
alerts that were raised or cleared since the clock stood before, so its output
grows with what changes and not with the number of fields.

Catalog files must land in the order of arrival.  An entry that lands after
newer ones counts for the days not yet decided, so an alert is never taken
back.  Replayed files cover days that are covered already, and a batch that
runs again replaces what it wrote.  Days are those of UTC, counted from 1970.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from fieldpulse.functions.dates import check_range, strict_date
from fieldpulse.schemas import SCENE_CATALOG, SCENE_PRESENT
from fieldpulse.streaming.arrivals import utc_day

MAX_DAYS = 14
COVERED = "aoi_id long, first int, last int, clock int, batch_id long"
ALERTS = "aoi_id long, field_id string, alert_day int, cleared_day int, batch_id long"


def covered_days_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/covered_days"


def stale_alerts_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/stale_alerts"


def _number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _covered(entries: DataFrame, clock: int, max_days: int) -> DataFrame:
    """Days covered by the usable entries that arrive when the clock stands at
    ``clock``, and the latest arrival, in a row without days if need be."""
    scene = F.when(F.col("status") == SCENE_PRESENT, F.unix_date(strict_date(F.col("date_key"))))
    arrived = utc_day(F.col("received_at")).cast("int")
    last = F.when(arrived.isNotNull(), scene + max_days)
    first = F.when(last.isNotNull(), F.greatest(scene, arrived, F.lit(clock)) + 1)
    usable = first <= last
    return (entries.groupBy("aoi_id", F.when(usable, first).alias("first"), F.when(usable, last).alias("last"))
            .agg(F.max(arrived).alias("clock")))


def _changes(fields: DataFrame, covered: DataFrame, start: int, before: int, clock: int, max_days: int) -> DataFrame:
    """Alerts raised or cleared after day ``before``, up to ``clock``."""
    days = covered.where(F.col("first") <= clock).groupBy("aoi_id", "first").agg(F.max("last").alias("last"))
    ends = fields.select("aoi_id", F.lit(clock + 1).alias("first"), F.lit(clock + 1).alias("last")).distinct()
    earlier = Window.partitionBy("aoi_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.max("last").over(earlier), F.lit(start + max_days - 1))
    gaps = (days.unionByName(ends).withColumn("stale", reached + 1).where("stale < first")
            .select("aoi_id", "stale", F.when(F.col("first") <= clock, F.col("first")).alias("cleared_day")))
    watched = F.greatest(F.unix_date("planting_date"), F.lit(start))
    return (fields.select("aoi_id", "field_id", (watched + max_days).alias("due")).join(gaps, "aoi_id")
            .select("aoi_id", "field_id", F.greatest("stale", "due").alias("alert_day"), "cleared_day")
            .where((F.col("alert_day") < F.coalesce("cleared_day", F.lit(clock + 1)))
                   & ((F.col("alert_day") > before) | (F.col("cleared_day") > before))))


def _clock(covered: DataFrame) -> int:
    return covered.agg(F.max("clock")).first()[0]


def start_stale_alerts(spark: SparkSession, fields: DataFrame, arrivals_path: str, data_root: str,
                       checkpoint_location: str, start, end, max_days: int = MAX_DAYS,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over catalog files landing in ``arrivals_path``.

    ``fields`` has ``aoi_id``, ``field_id`` and ``planting_date`` (a date); each
    is watched from its planting or from ``start``, whichever is later.
    """
    first, last = map(_number, check_range(start, end))
    log, alerts = covered_days_path(data_root), stale_alerts_path(data_root)
    # Before anything arrives, the clock stands before the first day and no alert is raised.
    nothing = spark.createDataFrame([(None, None, None, first - 1)], COVERED.removesuffix(", batch_id long"))
    nothing.write.mode("overwrite").parquet(f"{log}/batch_id=-1")
    spark.createDataFrame([], ALERTS.removesuffix(", batch_id long")).write.mode("overwrite").parquet(f"{alerts}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        logged = batch.sparkSession.read.schema(COVERED).parquet(log)
        before = _clock(logged.where(F.col("batch_id") < batch_id))
        _covered(batch, before, max_days).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        covered = batch.sparkSession.read.schema(COVERED).parquet(log).where(F.col("batch_id") <= batch_id)
        now = min(_clock(covered), last)
        if now > before:
            _changes(fields, covered, first, before, now, max_days).write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    reader = spark.readStream.schema(SCENE_CATALOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(arrivals_path).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stale_alerts(spark: SparkSession, fields: DataFrame, data_root: str, start, end,
                      max_days: int = MAX_DAYS) -> DataFrame:
    """``field_id``, ``alert_date`` and ``cleared_date`` of every alert up to
    ``end``.  Days after the last arrival pass without scenes; ``cleared_date`` is
    null while an alert stands.  Takes the parameters of the stream; an earlier
    ``end`` than the stream has reached changes nothing.
    """
    first, last = map(_number, check_range(start, end))
    covered = spark.read.schema(COVERED).parquet(covered_days_path(data_root))
    clock = _clock(covered)
    found = spark.read.schema(ALERTS).parquet(stale_alerts_path(data_root)).drop("batch_id")
    if clock < last:
        found = found.unionByName(_changes(fields, covered, first, clock, last, max_days))
    return (found.groupBy("aoi_id", "field_id", "alert_day").agg(F.max("cleared_day").alias("cleared_day"))
            .select("field_id", F.date_from_unix_date("alert_day").alias("alert_date"),
                    F.date_from_unix_date("cleared_day").alias("cleared_date")))
