"""Fields that were delivered more than once, found by the ground they cover.

Fields that share most of their ground have similar areas.  So each is laid over a
grid whose cells are about as large as the field, and over the next coarser ones, and
fields are compared only if they meet in a cell of the grid that suits the larger of
them.  What both hold of each cell bounds the ground they can share, which rules out
neighbours that merely touch.  The shared area of the others is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fieldpulse.functions.geometry import bounds, edges, parse_geometry
from fieldpulse.operators.coverage import pixel_weights, trapezoids
from fieldpulse.session import checkpointed, ship_library, spread

MIN_SHARE = 0.5
# Generated rows that take as long as an edge.
EDGE_WORK = 64


def covered_area(*shapes: np.ndarray) -> float:
    """Area of the ground that at least one of the shapes covers.

    A shape is a row of ``part, x1, y1, x2, y2`` for each edge.
    """
    # Parts are united, and so are shapes if their parts differ.
    part = np.concatenate([len(shapes) * shape[:, 0] + k for k, shape in enumerate(shapes)])
    _, x1, y1, x2, y2 = np.concatenate(shapes).T
    used = y1 != y2
    if not used.any():
        return 0.0
    # Near the origin little precision is lost.
    x0, y0 = x1.min(), y1.min()
    part, x1, y1, x2, y2 = part[used], x1[used] - x0, y1[used] - y0, x2[used] - x0, y2[used] - y0
    slope = (x2 - x1) / (y2 - y1)
    x = x1 - slope * y1
    return float(sum(((end - start) * (x[right] - x[left] + (slope[right] - slope[left]) * (start + end) / 2)).sum()
                     for start, end, left, right in trapezoids(part, np.minimum(y1, y2), np.maximum(y1, y2), x, slope)))


def _edges(column: pa.Array, k: int) -> np.ndarray:
    found = column[k].values
    return np.stack([found.field(c).to_numpy().astype(float) for c in ("part", "x1", "y1", "x2", "y2")], axis=1)


def _areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [covered_area(_edges(batch.column("edges"), k)) for k in range(batch.num_rows)]
        yield pa.record_batch({"aoi_id": batch.column("aoi_id"), "field_id": batch.column("field_id"), "area": pa.array(found, pa.float64())})


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        either = np.array([covered_area(_edges(batch.column("edges_a"), k), _edges(batch.column("edges_b"), k)) for k in range(batch.num_rows)])
        share = np.clip(batch.column("areas").to_numpy() / either - 1, 0, 1)
        yield pa.record_batch({c: batch.column(c) for c in ("aoi_a", "field_a", "aoi_b", "field_b")} | {"overlap_share": pa.array(share, pa.float64())})


def _cells(fields: DataFrame, coarser: int) -> DataFrame:
    """The cells of each field, in the grid that suits its ``level`` and in coarser
    ones, with the area it holds of each."""
    size = F.pow(F.lit(2.0), F.col("cell_level"))
    box = bounds(F.col("parts"))
    laid = fields.withColumn("cell_level", F.explode(F.sequence("level", F.col("level") + coarser))).withColumn("dx", size).withColumn("box", box)
    west, south = F.floor(F.col("box.min_x") / F.col("dx")), F.floor(F.col("box.min_y") / F.col("dx"))
    east, north = F.floor(F.col("box.max_x") / F.col("dx")) + 1, F.floor(F.col("box.max_y") / F.col("dx")) + 1
    keys = F.struct("aoi_id", "field_id", "level", "area", "cell_level", west.alias("col"), north.alias("row"))
    # The weights carry one text key; here it stands for the field in one of its grids.
    grids = laid.select(F.to_json(keys).alias("field_id"), F.lit(0).cast("long").alias("aoi_id"), "parts", "dx", F.col("dx").alias("dy"),
                        (west * F.col("dx")).alias("west"), (north * F.col("dx")).alias("north"),
                        (east - west).cast("int").alias("width"), (north - south).cast("int").alias("height"))
    key = F.from_json("field_id", "aoi_id long, field_id string, level int, area double, cell_level int, col long, row long")
    return pixel_weights(grids).withColumn("key", key).select(
        "key.aoi_id", "key.field_id", "key.level", "key.area", "key.cell_level", (F.col("key.col") + F.col("px_col")).alias("col"),
        (F.col("key.row") - F.col("px_row")).alias("row"), (F.col("weight") * F.pow(F.lit(4.0), F.col("key.cell_level"))).alias("held"))


def _before(a: str, b: str) -> Column:
    return F.struct(f"{a}.aoi_id", f"{a}.field_id") < F.struct(f"{b}.aoi_id", f"{b}.field_id")


def matching_fields(fields: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of fields whose shared ground makes up at least ``min_share`` of the ground
    that either covers.

    ``fields`` has ``aoi_id``, ``field_id`` and ``geometry`` (GeoJSON text).  The field of
    the lower ``aoi_id``, then ``field_id``, comes first.  Fields without area match nothing.
    """
    ship_library(fields.sparkSession)
    shapes = checkpointed(fields.select("aoi_id", "field_id", parse_geometry(F.col("geometry"))["parts"].alias("parts")).withColumn("edges", edges("parts")))
    # A few large shapes take most of the time, so even a small table is the work of many tasks.
    work = EDGE_WORK * (shapes.agg(F.sum(F.size("edges").cast("long"))).first()[0] or 0)
    areas = spread(shapes.select("aoi_id", "field_id", "edges"), work, "aoi_id", "field_id").mapInArrow(_areas, "aoi_id long, field_id string, area double").where("area > 0")
    # Areas of a pair differ by a factor of 1 / min_share at most, so their levels by half its logarithm.
    sized = shapes.select("aoi_id", "field_id", "parts").join(
        areas.withColumn("level", F.ceil(F.log2("area") / 2).cast("int")), ["aoi_id", "field_id"])
    cells = checkpointed(_cells(sized, ceil(log2(1 / min_share) / 2)))
    meet = F.expr("a.cell_level = b.cell_level AND a.col = b.col AND a.row = b.row AND a.cell_level = greatest(a.level, b.level)")
    pairs = cells.alias("a").join(cells.alias("b"), meet & _before("a", "b")).groupBy(
        F.col("a.aoi_id").alias("aoi_a"), F.col("a.field_id").alias("field_a"), F.col("b.aoi_id").alias("aoi_b"), F.col("b.field_id").alias("field_b"),
        (F.col("a.area") + F.col("b.area")).alias("areas")).agg(F.sum(F.least("a.held", "b.held")).alias("most"))
    likely = checkpointed(pairs.where(F.col("most") >= (min_share - 1e-6) * (F.col("areas") - F.col("most"))).drop("most"))
    for side in "ab":
        likely = likely.join(shapes.select(F.col("aoi_id").alias(f"aoi_{side}"), F.col("field_id").alias(f"field_{side}"), F.col("edges").alias(f"edges_{side}")),
                             [f"aoi_{side}", f"field_{side}"])
    return spread(likely, work, "aoi_a", "field_a", "aoi_b", "field_b").mapInArrow(_shares, "aoi_a long, field_a string, aoi_b long, field_b string, overlap_share double").where(F.col("overlap_share") >= min_share)
