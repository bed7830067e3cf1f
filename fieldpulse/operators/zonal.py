"""Zonal statistics: NDVI and band statistics over each field's mask pixels.

Pixel rows are joined to the mask on ``(aoi_id, px_row, px_col)`` first, so
pixels outside every field are dropped before anything else; with a broadcast
mask they never leave the task that read them.  Copies are then removed among
the rows left, partitioned by field, date and pixel row: a field's pixels stay
together enough for partial aggregates to shrink them, and a large field is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.bands import pixel_ndvi
from fieldpulse.schemas import OBSERVED
from fieldpulse.sources.pixels import PIXEL_KEY, pixel_rows


def field_pixels(mask: DataFrame, pixels: DataFrame, start=None, end=None) -> DataFrame:
    """Mask pixels with a raster row, copies removed: field_id, aoi_id, date,
    px_row, px_col, red, nir, ndvi."""
    inside = pixel_rows(pixels, start, end).join(mask.select("field_id", *PIXEL_KEY), PIXEL_KEY)
    uniq = (inside.repartition("field_id", "scene_date", "px_row")
            .dropDuplicates(["field_id", "scene_date", *PIXEL_KEY]))
    return uniq.select("field_id", "aoi_id", F.col("scene_date").alias("date"), "px_row", "px_col",
                       F.col("b04").alias("red"), F.col("b08").alias("nir"),
                       pixel_ndvi(F.col("b08"), F.col("b04")).alias("ndvi"))


ZONAL_COLUMNS = ["field_id", "date", "mean_ndvi", "n_pixels", "n_valid"]


def zonal_ndvi_of(field_px: DataFrame) -> DataFrame:
    """Mean of per-pixel NDVI per field and date (0.0 when no pixel is
    valid), with pixel counts and the NDVI range of the valid pixels."""
    return field_px.groupBy("field_id", "date").agg(
        F.coalesce(F.avg("ndvi"), F.lit(0.0)).alias("mean_ndvi"),
        F.count(F.lit(1)).alias("n_pixels"),
        F.count("ndvi").alias("n_valid"),
        F.min("ndvi").alias("min_ndvi"),
        F.max("ndvi").alias("max_ndvi"),
    )


def zonal_ndvi(mask: DataFrame, pixels: DataFrame, start=None, end=None) -> DataFrame:
    """One row per field and scene date with at least one mask pixel landed.

    The mean is of per-pixel ratios, not the ratio of mean bands; pixels
    with ``b04 + b08 = 0`` are left out of it, and when none is left the
    mean is 0.0.  The catalog plays no part here.
    """
    return zonal_ndvi_of(field_pixels(mask, pixels, start, end)).select(*ZONAL_COLUMNS)


def zonal_band_stats(mask: DataFrame, pixels: DataFrame, start=None, end=None) -> DataFrame:
    """Red, NIR and NDVI min / max / mean / population std per field and date."""
    px = field_pixels(mask, pixels, start, end)
    return px.groupBy("field_id", "date").agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.min("red").alias("red_min"), F.max("red").alias("red_max"),
        F.avg("red").alias("red_mean"), F.stddev_pop("red").alias("red_std"),
        F.min("nir").alias("nir_min"), F.max("nir").alias("nir_max"),
        F.avg("nir").alias("nir_mean"), F.stddev_pop("nir").alias("nir_std"),
        F.min("ndvi").alias("ndvi_min"), F.max("ndvi").alias("ndvi_max"),
        F.coalesce(F.avg("ndvi"), F.lit(0.0)).alias("ndvi_mean"),
        F.stddev_pop("ndvi").alias("ndvi_std"),
    )


def within_field_variation(field_px: DataFrame, product: DataFrame) -> DataFrame:
    """How each pixel of a field compares with the field itself: the pixel's
    mean NDVI over its valid observed dates, the field's mean over the same
    dates, and their ratio.  A pixel shared by fields has a row for each."""
    days = (product.where(F.col("status") == OBSERVED)
            .select("field_id", "date", F.col("ndvi").alias("field_ndvi")))
    valid = field_px.where(F.col("ndvi").isNotNull()).join(days, ["field_id", "date"])
    return valid.groupBy("field_id", "px_row", "px_col").agg(
        F.count(F.lit(1)).alias("n_dates"), F.avg("ndvi").alias("pixel_mean"),
        F.avg("field_ndvi").alias("field_mean"),
    ).withColumn("relative_ndvi", F.try_divide("pixel_mean", "field_mean"))


# Reference SQL (DuckDB).  CTEs: upix, zonal (needs mask).
ZONAL_CTE = """
upix AS (SELECT DISTINCT aoi_id, scene_date, px_row, px_col, b04, b08 FROM scene_pixels),
zonal AS (
  SELECT m.field_id, u.scene_date AS date,
         coalesce(avg(CASE WHEN u.b04 + u.b08 <> 0 THEN (u.b08 - u.b04)::DOUBLE / (u.b08 + u.b04) END), 0.0) AS mean_ndvi,
         count(*) AS n_pixels,
         count(*) FILTER (WHERE u.b04 + u.b08 <> 0) AS n_valid
  FROM mask m JOIN upix u ON u.aoi_id = m.aoi_id AND u.px_row = m.px_row AND u.px_col = m.px_col
  GROUP BY ALL
)"""

ZONAL_NDVI_SQL = "SELECT field_id, date, mean_ndvi, n_pixels, n_valid FROM zonal"
WITHIN_FIELD_VARIATION_SQL = """
SELECT m.field_id, m.px_row, m.px_col, count(*) AS n_dates, avg((b08 - b04)::DOUBLE / (b08 + b04)) AS pixel_mean,
       avg(p.ndvi) AS field_mean,
       CASE WHEN avg(p.ndvi) <> 0 THEN avg((b08 - b04)::DOUBLE / (b08 + b04)) / avg(p.ndvi) END AS relative_ndvi
FROM product p JOIN mask m ON m.field_id = p.field_id
JOIN upix u ON u.aoi_id = m.aoi_id AND u.px_row = m.px_row AND u.px_col = m.px_col AND u.scene_date = p.date
WHERE p.status = 'observed' AND b04 + b08 <> 0 GROUP BY ALL"""
ZONAL_BAND_STATS_SQL = """
SELECT m.field_id, u.scene_date AS date, count(*) AS n_pixels,
       min(u.b04) AS red_min, max(u.b04) AS red_max, avg(u.b04) AS red_mean, stddev_pop(u.b04) AS red_std,
       min(u.b08) AS nir_min, max(u.b08) AS nir_max, avg(u.b08) AS nir_mean, stddev_pop(u.b08) AS nir_std,
       min(n.ndvi) AS ndvi_min, max(n.ndvi) AS ndvi_max, coalesce(avg(n.ndvi), 0.0) AS ndvi_mean,
       stddev_pop(n.ndvi) AS ndvi_std
FROM mask m JOIN upix u ON u.aoi_id = m.aoi_id AND u.px_row = m.px_row AND u.px_col = m.px_col,
     LATERAL (SELECT CASE WHEN u.b04 + u.b08 <> 0
                          THEN (u.b08 - u.b04)::DOUBLE / (u.b08 + u.b04) END AS ndvi) n
GROUP BY m.field_id, u.scene_date"""
