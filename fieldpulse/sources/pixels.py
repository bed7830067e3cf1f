"""Raster samples as pixel rows, with duplicate deliveries removed.

``scene_pixels`` is by far the largest table.  A pixel row delivered twice
is an identical copy, so removing copies is a shuffle keyed by the pixel.
The shuffle is hashed on ``(aoi_id, px_row, px_col)``, not on ``(aoi_id,
date)``, which spreads a large AOI over every task.  Jobs that need only the
pixels of some fields start from ``pixel_rows`` and remove copies after the
join that drops the others (see ``operators/zonal.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.bands import pixel_ndvi
from fieldpulse.functions.dates import check_range

PIXEL_KEY = ["aoi_id", "px_row", "px_col"]


def _in_range(pixels: DataFrame, start, end) -> DataFrame:
    if start is None and end is None:
        return pixels
    s, e = check_range(start, end)
    return pixels.where(F.col("scene_date").between(F.lit(s), F.lit(e)))


def pixel_rows(pixels: DataFrame, start=None, end=None,
               bands: tuple[str, ...] = ("b04", "b08")) -> DataFrame:
    """Pixel rows as delivered, copies included, with the given bands.

    Only the requested bands are read from Parquet, and a date range is
    pushed into the scan.
    """
    return _in_range(pixels, start, end).select("scene_date", *PIXEL_KEY, *bands)


def distinct_pixels(pixels: DataFrame, start=None, end=None,
                    bands: tuple[str, ...] = ("b04", "b08")) -> DataFrame:
    """One row per (aoi_id, scene_date, px_row, px_col) with the given bands."""
    return (pixel_rows(pixels, start, end, bands).repartition(*PIXEL_KEY)
            .dropDuplicates(["aoi_id", "scene_date", "px_row", "px_col"]))


# Up to 64 neighbouring pixels of an image row.
PIXEL_BLOCK = ["aoi_id", "scene_date", "px_row", "px_block"]


def pixel_blocks(pixels: DataFrame) -> DataFrame:
    """The distinct pixels of each scene as ``bits`` of one number for each
    ``PIXEL_BLOCK``.

    Copies set the same bit, and partial aggregation leaves a small part of the rows
    for the shuffle, so counting pixels takes neither memory nor traffic for each of them.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(F.col("px_col"), F.lit(0)).bitwiseAND(63))
    return (pixels.groupBy("aoi_id", "scene_date", "px_row", F.shiftright("px_col", 6).alias("px_block"))
            .agg(F.bit_or(bit).alias("bits")))


def pixel_counts(pixels: DataFrame) -> DataFrame:
    """Number of distinct pixels (``n_pixels``) of each landed scene."""
    return pixel_blocks(pixels).groupBy("aoi_id", F.col("scene_date").alias("date")).agg(
        F.sum(F.bit_count("bits").cast("long")).alias("n_pixels"))


def raster_scan(pixels: DataFrame) -> DataFrame:
    """Raster samples as one row per pixel and scene with named bands."""
    uniq = distinct_pixels(pixels, bands=("b02", "b03", "b04", "b08"))
    return uniq.select(
        "aoi_id", F.col("scene_date").alias("date"), "px_row", "px_col",
        F.col("b02").alias("blue"), F.col("b03").alias("green"),
        F.col("b04").alias("red"), F.col("b08").alias("nir"))


def pixel_ndvi_table(pixels: DataFrame) -> DataFrame:
    """Per-pixel NDVI of every distinct raster sample (NULL when b04 + b08 = 0)."""
    uniq = distinct_pixels(pixels)
    return uniq.select("aoi_id", "scene_date", "px_row", "px_col",
                       pixel_ndvi(F.col("b08"), F.col("b04")).alias("ndvi"))


# Reference SQL (DuckDB) of the pixel scans: copies count once.
PIXEL_NDVI_SQL = """
SELECT DISTINCT aoi_id, scene_date, px_row, px_col,
       CASE WHEN b04 + b08 <> 0 THEN (b08 - b04)::DOUBLE / (b08 + b04) END AS ndvi
FROM scene_pixels"""
RASTER_SCAN_SQL = """
SELECT DISTINCT aoi_id, scene_date AS date, px_row, px_col, b02 AS blue, b03 AS green,
       b04 AS red, b08 AS nir
FROM scene_pixels"""
