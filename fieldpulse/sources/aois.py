"""AOIs: name, bounding box, fixed coordinate system and pixel grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fieldpulse.schemas import DEFAULT_AOI_NAME, GRID_CRS
from fieldpulse.session import spread


def aoi_scan(aois: DataFrame) -> DataFrame:
    """One row per AOI with its grid geometry.

    The declared CRS text is ignored: every grid is EPSG:4326.  Pixel size
    is ``dx = (east - west) / width`` and ``dy = (north - south) / height``;
    row 0 is the north edge.
    """
    b = F.col("bbox")
    return aois.select(
        "aoi_id",
        F.coalesce("aoi_name", F.lit(DEFAULT_AOI_NAME)).alias("aoi_name"),
        b[0].alias("west"), b[1].alias("south"), b[2].alias("east"), b[3].alias("north"),
        F.lit(GRID_CRS).alias("crs"),
        ((b[2] - b[0]) / F.col("width")).alias("dx"),
        ((b[3] - b[1]) / F.col("height")).alias("dy"),
    )


def aoi_grids(aois: DataFrame) -> DataFrame:
    """Grid parameters per AOI, as the spatial operators use them."""
    return aoi_scan(aois).join(aois.select("aoi_id", "width", "height"), "aoi_id")


def pixel_x(west: Column, dx: Column, px_col: Column) -> Column:
    """Longitude of a pixel centre."""
    return west + (px_col.cast("double") + 0.5) * dx


def pixel_y(north: Column, dy: Column, px_row: Column) -> Column:
    """Latitude of a pixel centre (row 0 is the north edge)."""
    return north - (px_row.cast("double") + 0.5) * dy


def grid_cells(aois: DataFrame) -> int:
    """Number of pixels of all AOI grids."""
    return aois.agg(F.sum(F.col("width").cast("long") * F.col("height"))).first()[0] or 0


def pixel_grid(aois: DataFrame) -> DataFrame:
    """Every pixel of every AOI grid with its centre coordinates.

    Grid rows are generated first and spread over tasks; each task then
    generates their pixels, so one large grid is the work of many tasks.
    """
    grids = aoi_grids(aois).where((F.col("width") > 0) & (F.col("height") > 0))
    by_row = grids.select("aoi_id", "west", "north", "dx", "dy", "width",
                          F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("px_row"))
    by_row = spread(by_row, grid_cells(aois), "aoi_id", "px_row")
    cells = by_row.select("aoi_id", "px_row", "west", "north", "dx", "dy",
                          F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("px_col"))
    return cells.select(
        "aoi_id", "px_row", "px_col",
        pixel_x(F.col("west"), F.col("dx"), F.col("px_col")).alias("x"),
        pixel_y(F.col("north"), F.col("dy"), F.col("px_row")).alias("y"),
    )


# Reference SQL (DuckDB).
AOI_SCAN_SQL = """
SELECT aoi_id, coalesce(aoi_name, 'aoi') AS aoi_name, bbox[1] AS west, bbox[2] AS south,
       bbox[3] AS east, bbox[4] AS north, 'EPSG:4326' AS crs,
       (bbox[3] - bbox[1]) / width AS dx, (bbox[4] - bbox[2]) / height AS dy
FROM aois"""

PIXEL_GRID_SQL = """
SELECT a.aoi_id, CAST(r.px_row AS INTEGER) AS px_row, CAST(c.px_col AS INTEGER) AS px_col,
       a.bbox[1] + (c.px_col + 0.5) * ((a.bbox[3] - a.bbox[1]) / a.width) AS x,
       a.bbox[4] - (r.px_row + 0.5) * ((a.bbox[4] - a.bbox[2]) / a.height) AS y
FROM aois a, LATERAL (SELECT unnest(range(a.height)) AS px_row) r,
     LATERAL (SELECT unnest(range(a.width)) AS px_col) c"""
