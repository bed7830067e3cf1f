"""How much of each pixel lies inside a field, and NDVI weighted by it.

Pixel centres tell little about fields a few pixels wide.  Here each field is cut
along the pixel rows.  Within a row it is cut again wherever an edge starts, ends or
crosses another, so that between two cuts it consists of trapezoids, whose area in
each pixel is exact.  A group is one row of one field, as for the masks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.bands import pixel_ndvi
from fieldpulse.functions.geometry import edges
from fieldpulse.session import ship_library
from fieldpulse.sources.pixels import PIXEL_KEY, pixel_rows

MIN_COVERED = 0.001


# Edges between two cuts that are held at once; a longer shape is worked off in steps.
EDGES_AT_ONCE = 1 << 20


def _strips(top: np.ndarray, bottom: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The edges between each two cuts, as pairs of the strip's number and the edge."""
    low, high = np.searchsorted(cuts, top), np.searchsorted(cuts, bottom)
    held = np.cumsum(np.cumsum(np.bincount(low, minlength=len(cuts)) - np.bincount(high, minlength=len(cuts))))
    steps = np.flatnonzero(np.diff(held // EDGES_AT_ONCE)) + 1
    for first, last in zip([0, *steps], [*steps, len(cuts)]):
        start = np.clip(low, first, last)
        count = np.clip(high, first, last) - start
        edge = np.repeat(np.arange(len(low)), count)
        if len(edge):
            yield np.arange(len(edge)) - np.repeat(np.cumsum(count) - count - start, count), edge


def _crossings(strip: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where edges cross within their strip, as pairs of the strip and the share of its height.

    Edges that cross change places between the start and the end of a strip.  They
    are no further apart than twice the most places that an edge of it moves.
    """
    order = np.lexsort((ends, begins, strip))
    strip, begins, ends = strip[order], begins[order], ends[order]
    place = np.empty(len(strip), np.int64)
    place[np.lexsort((ends, strip))] = np.arange(len(strip))
    first = np.flatnonzero(np.diff(strip, prepend=-1))
    reach = 2 * np.repeat(np.maximum.reduceat(np.abs(place - np.arange(len(strip))), first), np.diff(first, append=len(strip)))
    found, a, apart = [np.empty((2, 0))], np.flatnonzero(reach), 1
    while len(a := a[(reach[a] > apart) & (a + apart < len(strip))]):
        a = a[strip[a] == strip[a + apart]]
        i = a[place[a] > place[a + apart]]
        before, after = begins[i + apart] - begins[i], ends[i] - ends[i + apart]
        crossing = (before > 0) & (after > 0)
        found.append(np.stack([strip[i], before / np.where(crossing, before + after, 1)])[:, crossing])
        apart += 1
    return np.concatenate(found, axis=1)


def _united(strip: np.ndarray, part: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left and right ends of the stretches inside a shape, for edges in order of strip,
    part and place.  Within a part every second edge leads out; parts are united."""
    right = np.flatnonzero((np.arange(len(strip)) - np.searchsorted(strip, strip)) % 2)
    left = right - 1
    if not len(right) or part.min() == part.max():
        return left, right
    order = np.lexsort((at[left], strip[left]))
    left, right = left[order], right[order]
    # The rightmost end so far in the strip.
    by_end = np.lexsort((at[right], strip[right]))
    place = np.empty(len(right), np.int64)
    place[by_end] = np.arange(len(right))
    right = right[by_end[np.maximum.accumulate(place)]]
    apart = (strip[left[1:]] != strip[left[:-1]]) | (at[left[1:]] > at[right[:-1]])
    return left[np.append(True, apart)], right[np.append(apart, True)]


def trapezoids(parts: np.ndarray, top: np.ndarray, bottom: np.ndarray, x: np.ndarray, slope: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """What a shape consists of when it is cut wherever an edge starts, ends or crosses
    another: the heights between which each trapezoid lies, its left and its right edge.

    ``x`` is where each edge is at height 0.
    """
    def ordered(strip: np.ndarray, edge: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        at = x[edge] + slope[edge] * (start + end) / 2
        order = np.lexsort((at, parts[edge], strip) if several else (at, strip))
        return strip[order], edge[order], start[order], end[order], at[order]

    def inside(strip: np.ndarray, edge: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        left, right = _united(strip, parts[edge], at)
        return start[left], end[left], edge[left], edge[right]

    several = len(parts) and parts.min() != parts.max()
    cuts = np.unique(np.concatenate([top, bottom]))
    for strip, edge in _strips(top, bottom, cuts):
        found = ordered(strip, edge, cuts[strip], cuts[strip + 1])
        strip, edge, start, end, at = found
        begins, ends = x[edge] + slope[edge] * start, x[edge] + slope[edge] * end
        # Edges that meet in a vertex seem to cross there by rounding.
        rounding = 1e-14 * max(np.abs(begins).max(), np.abs(ends).max())
        by_place = np.lexsort((at, strip)) if several else slice(None)
        in_strip = np.diff(strip) == 0
        swapped = in_strip & ((np.diff(begins[by_place]) < -rounding) | (np.diff(ends[by_place]) < -rounding))
        crossed = np.isin(strip, strip[1:][swapped]) if swapped.any() else np.zeros(len(strip), bool)
        yield inside(*(c[~crossed] for c in found))
        if crossed.any():
            strip, edge, start, end, _ = (c[crossed] for c in found)
            where, share = _crossings(strip, begins[crossed], ends[crossed])
            where = where.astype(np.int64)
            finer = np.unique(np.concatenate([start, end, cuts[where] + share * (cuts[where + 1] - cuts[where])]))
            for strip, k in _strips(start, end, finer):
                yield inside(*ordered(strip, edge[k], finer[strip], finer[strip + 1]))


def _mean_right_of(column: np.ndarray, x0: np.ndarray, x1: np.ndarray) -> np.ndarray:
    """Mean width of each pixel left of a line that runs from ``x0`` to ``x1``."""
    low, high = np.minimum(x0, x1), np.maximum(x0, x1)
    with np.errstate(divide="ignore", invalid="ignore"):
        enters, leaves = (np.clip((column + k - low) / (high - low), 0, 1) for k in (0, 1))
    ends = [np.clip(low + t * (high - low) - column, 0, 1) for t in (enters, leaves)]
    return np.where(high == low, np.clip(low - column, 0, 1), (leaves - enters) * (ends[0] + ends[1]) / 2 + 1 - leaves)


def row_weights(parts: np.ndarray, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pixels of a row that are touched, and the share of each that lies inside.

    Edges are in pixels: the row reaches from height 0 to 1, its pixels from 0 to ``width``.
    """
    top, bottom = np.clip(np.minimum(y1, y2), 0, 1), np.clip(np.maximum(y1, y2), 0, 1)
    used = bottom > top
    parts, top, bottom = parts[used], top[used], bottom[used]
    slope = ((x2 - x1)[used]) / ((y2 - y1)[used])
    x = x1[used] - slope * y1[used]
    columns, shares = [np.empty(0, np.int64)], [np.empty(0)]
    for start, end, *sides in trapezoids(parts, top, bottom, x, slope):
        lines = [(x[k] + slope[k] * start, x[k] + slope[k] * end) for k in sides]
        first = np.clip(np.floor(np.minimum(*lines[0])), 0, width).astype(np.int64)
        count = np.maximum(np.clip(np.ceil(np.maximum(*lines[1])), 0, width).astype(np.int64) - first, 0)
        k = np.repeat(np.arange(len(count)), count)
        column = np.arange(len(k)) - np.repeat(np.cumsum(count) - count - first, count)
        (a, b), (c, d) = lines
        touched, place = np.unique(column, return_inverse=True)
        columns.append(touched)
        shares.append(np.bincount(place, (end - start)[k] * (_mean_right_of(column, c[k], d[k]) - _mean_right_of(column, a[k], b[k])), len(touched)))
    touched, place = np.unique(np.concatenate(columns), return_inverse=True)
    return touched, np.bincount(place, np.concatenate(shares), len(touched))


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            edge = {c: row["edges"].values.field(c).to_numpy() for c in ("part", "x1", "y1", "x2", "y2")}
            column, weights = row_weights(edge["part"], edge["x1"], edge["y1"], edge["x2"], edge["y2"], row["width"].as_py())
            column, weights = column[weights > 0], weights[weights > 0]
            yield pa.record_batch({
                "field_id": pa.array([row["field_id"].as_py()] * len(column), pa.string()), "aoi_id": pa.array(np.full(len(column), row["aoi_id"].as_py())),
                "px_row": pa.array(np.full(len(column), row["px_row"].as_py(), np.int32)), "px_col": pa.array(column.astype(np.int32)),
                "weight": pa.array(np.minimum(weights, 1.0))})


def pixel_weights(fields: DataFrame) -> DataFrame:
    """``(field_id, aoi_id, px_row, px_col, weight)`` of every pixel that a field
    touches, for typed fields with ``parts`` and their grid."""
    ship_library(fields.sparkSession)
    grid = ["field_id", "aoi_id", "width", "height"]
    e = fields.select(*grid, "west", "north", "dx", "dy", F.explode(edges("parts")).alias("e"))

    def in_pixels(k: int) -> list:
        return [((F.col(f"e.x{k}") - F.col("west")) / F.col("dx")).alias(f"x{k}"), ((F.col("north") - F.col(f"e.y{k}")) / F.col("dy")).alias(f"y{k}")]

    e = e.select(*grid, "e.part", *in_pixels(1), *in_pixels(2)).where("y1 != y2")
    height = F.col("height").cast("double")
    first = F.floor(F.greatest(F.least("y1", "y2"), F.lit(0.0))).cast("int")
    last = F.ceil(F.least(F.greatest("y1", "y2"), height)).cast("int") - 1
    e = e.withColumn("first", first).withColumn("last", last).where("first <= last").select(
        *grid, "part", "x1", "y1", "x2", "y2", F.explode(F.sequence("first", "last")).alias("px_row"))
    rows = e.groupBy("field_id", "aoi_id", "px_row").agg(F.first("width").alias("width"), F.collect_list(F.struct(
        "part", "x1", (F.col("y1") - F.col("px_row")).alias("y1"), "x2", (F.col("y2") - F.col("px_row")).alias("y2"))).alias("edges"))
    return rows.mapInArrow(_weigh, "field_id string, aoi_id long, px_row int, px_col int, weight double")


def area_weighted_ndvi(weights: DataFrame, pixels: DataFrame, field_days: DataFrame, start=None, end=None) -> DataFrame:
    """Mean NDVI of ``field_days`` (``field_id``, ``date``), each pixel weighted by its
    share inside the field; ``covered_pixels`` is the sum of these shares.

    Field-days whose landed pixels cover less than ``MIN_COVERED`` have no row.  Pixels
    without data are left out of the mean, which is 0.0 if none is left.
    """
    inside = (pixel_rows(pixels, start, end).join(weights, PIXEL_KEY)
              .repartition("field_id", "scene_date", "px_row").dropDuplicates(["field_id", "scene_date", *PIXEL_KEY])
              .withColumn("ndvi", pixel_ndvi(F.col("b08"), F.col("b04"))))
    valid = F.when(F.col("ndvi").isNotNull(), F.col("weight"))
    means = inside.groupBy("field_id", F.col("scene_date").alias("date")).agg(
        F.coalesce(F.try_divide(F.sum(F.col("ndvi") * F.col("weight")), F.sum(valid)), F.lit(0.0)).alias("ndvi"),
        F.sum("weight").alias("covered_pixels"))
    return means.where(F.col("covered_pixels") >= MIN_COVERED).join(field_days, ["field_id", "date"], "left_semi")
