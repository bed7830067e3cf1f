"""Raster landing: mark scene dates ready as their pixel rows land.

Each batch logs its distinct pixels as bits, and for each scene how many of
them no earlier batch has brought.  The sum of these numbers counts every pixel
once, also when it is delivered again in a later batch.  A batch that is
repeated after a stop replaces its own part of both logs, and what it writes
grows with its own rows, not with what landed before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.schemas import SCENE_PIXELS
from fieldpulse.session import broadcast_if_small
from fieldpulse.sources.pixels import PIXEL_BLOCK, pixel_blocks

BLOCKS = "aoi_id long, scene_date date, px_row int, px_block int, bits long, batch_id long"


def pixel_log_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/pixel_blocks"


def ready_scenes_path(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/stream/ready_scenes"


def start_raster_landing(spark: SparkSession, pixels_path: str, data_root: str,
                         checkpoint_location: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCENE_PIXELS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(pixels_path).select("aoi_id", "scene_date", "px_row", "px_col")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, log = batch.sparkSession, pixel_log_path(data_root)
        part = f"{log}/batch_id={batch_id}"
        pixel_blocks(batch.where("aoi_id IS NOT NULL AND scene_date IS NOT NULL")).write.mode("overwrite").parquet(part)
        landed = session.read.schema(BLOCKS).parquet(part).drop("batch_id")
        first, last = landed.agg(F.min("scene_date"), F.max("scene_date")).first()
        # Only earlier pixels in blocks that this batch brings again matter.
        earlier = session.read.schema(BLOCKS).parquet(log).where(
            (F.col("batch_id") < batch_id) & F.col("scene_date").between(F.lit(first), F.lit(last)))
        same = [F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}")) for c in PIXEL_BLOCK]
        again = (earlier.alias("e").join(broadcast_if_small(landed.select(*PIXEL_BLOCK)).alias("l"), same, "left_semi")
                 .groupBy(*PIXEL_BLOCK).agg(F.bit_or("bits").alias("known")))
        same = [F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) for c in PIXEL_BLOCK]
        new = F.col("l.bits").bitwiseAND(F.bitwise_not(F.coalesce("a.known", F.lit(0).cast("long"))))
        (landed.alias("l").join(again.alias("a"), same, "left").groupBy("l.aoi_id", F.col("l.scene_date").alias("date"))
         .agg(F.sum(F.bit_count(new).cast("long")).alias("n_pixels"))
         .write.mode("overwrite").parquet(f"{ready_scenes_path(data_root)}/batch_id={batch_id}"))

    writer = (feed.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ready_scenes(spark: SparkSession, data_root: str) -> DataFrame:
    """Scene dates with landed pixels, and how many distinct ones."""
    landed = spark.read.parquet(ready_scenes_path(data_root))
    return landed.groupBy("aoi_id", "date").agg(F.sum("n_pixels").alias("n_pixels"))
