"""Growth curves: each field's observed NDVI over a season, smoothed or split.

A field's observations are gathered into one row, at most one for each date of
the range.  Many fields are then solved at once in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.operators.rollups import observed
from fieldpulse.session import ship_library

SMOOTHNESS = 1000.0
BREAK_PENALTY = 0.1
MIN_SEGMENT = 3
_CELLS = 1 << 20


def _series(product: DataFrame) -> DataFrame:
    """``field_id``, its observed ``days`` (since 1970, ascending) and their ``ndvi``."""
    ship_library(product.sparkSession)
    seen = observed(product).groupBy("field_id").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ndvi"))).alias("seen"))
    return seen.select("field_id", F.col("seen.day").alias("days"), F.col("seen.ndvi").alias("ndvi"))


def smooth(weights: np.ndarray, values: np.ndarray, smoothness: float) -> np.ndarray:
    """Rows z of the least sum of ``weights * (values - z)**2`` plus ``smoothness``
    times the squares of their second differences.

    Each row needs two days of weight above 0.  The equations have three unknowns
    each, so they are reduced day by day by orthogonal steps, for all rows at
    once, which loses less precision than solving the normal equations.
    """
    n, days = values.shape
    root, bend = np.sqrt(weights), np.sqrt(smoothness) * np.array([1.0, -2.0, 1.0, 0.0])
    solved = np.zeros((days, n, 4))
    # Rows of equations in the values of three days, and the right side.
    block = np.zeros((n, 4, 4))
    for k in range(2):
        block[:, k, k], block[:, k, 3] = root[:, k], root[:, k] * values[:, k]
    for day in range(days - 2):
        block[:, 2] = bend
        block[:, 3] = 0
        block[:, 3, 2], block[:, 3, 3] = root[:, day + 2], root[:, day + 2] * values[:, day + 2]
        reduced = np.linalg.qr(block, mode="r")
        solved[day] = reduced[:, 0]
        block[:, :2, :2], block[:, :2, 2], block[:, :2, 3] = reduced[:, 1:3, 1:3], 0, reduced[:, 1:3, 3]
    last = np.linalg.qr(block[:, :2, [0, 1, 3]], mode="r")
    solved[-2, :, :2], solved[-2, :, 3] = last[:, 0, :2], last[:, 0, 2]
    solved[-1, :, 0], solved[-1, :, 3] = last[:, 1, 1], last[:, 1, 2]
    z = np.zeros((days + 2, n))
    for day in range(days - 1, -1, -1):
        own = solved[day]
        z[day] = (own[:, 3] - own[:, 1] * z[day + 1] - own[:, 2] * z[day + 2]) / own[:, 0]
    return z[:days].T


def _smooth_series(smoothness: float):
    def curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = [np.array(d) for d in batch.column("days").to_pylist()]
            length = max((d[-1] - d[0] + 1 for d in days), default=1)
            at_once = max(1, _CELLS // length)
            for a in range(0, batch.num_rows, at_once):
                part, own = batch.slice(a, at_once), days[a:a + at_once]
                lengths = np.array([d[-1] - d[0] + 1 for d in own])
                # Days after the last observation go on in a straight line and change nothing.
                weights = np.zeros((len(own), max(3, lengths.max())))
                values = np.zeros_like(weights)
                for k, (d, ndvi) in enumerate(zip(own, part.column("ndvi").to_pylist())):
                    weights[k, d - d[0]], values[k, d - d[0]] = 1, ndvi
                single = lengths == 1
                weights[single], values[single] = 1, values[single, :1]
                z = smooth(weights, values, smoothness)
                z[single] = values[single]
                inside = np.arange(weights.shape[1]) < lengths[:, None]
                yield pa.record_batch({
                    "field_id": part.column("field_id").take(pa.array(np.repeat(np.arange(len(own)), lengths))),
                    "date": pa.array(np.concatenate([d[0] + np.arange(n) for d, n in zip(own, lengths)]).astype(np.int32)).cast(pa.date32()),
                    "ndvi": pa.array(values[inside], mask=(weights == 0)[inside]), "smoothed_ndvi": pa.array(z[inside])})
    return curves


def smoothed_ndvi(product: DataFrame, smoothness: float = SMOOTHNESS) -> DataFrame:
    """A daily NDVI curve from each field's first to its last observed day.

    ``ndvi`` is the observed value, null on other days.  ``smoothed_ndvi`` comes
    near the observations while bending little (Whittaker, 1923): the larger
    ``smoothness``, the nearer to a straight line.
    """
    return _series(product).mapInArrow(_smooth_series(smoothness), "field_id string, date date, ndvi double, smoothed_ndvi double")


def best_segments(days: np.ndarray, ndvi: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where new segments start, so that the squared residuals of a line in each,
    plus ``penalty`` for each break, add up to the least."""
    n = len(days)
    x, y = days - days.mean(), ndvi - ndvi.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        size = end - start
        sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, start]
        spread, shared = sxx - sx * sx / size, sxy - sx * sy / size
        left = syy - sy * sy / size - np.divide(shared * shared, spread, out=np.zeros_like(spread), where=spread > 0)
        total = best[start] + np.maximum(left, 0) + penalty
        before[end] = np.argmin(total)
        best[end] = total[before[end]]
    breaks, at = [], n if np.isfinite(best[n]) else 0
    while at > 0:
        at = int(before[at])
        breaks.append(at)
    return breaks[-2::-1]


def _line(days: np.ndarray, ndvi: np.ndarray) -> tuple[float, float, float]:
    """Slope, and the point through which the least-squares line runs."""
    x = days - days.mean()
    square = (x * x).sum()
    return (float((x * ndvi).sum() / square) if square else 0.0), float(days.mean()), float(ndvi.mean())


def _break_series(penalty: float, shortest: int):
    names = ("field_id", "break_date", "prev_date", "slope_before", "slope_after", "jump")
    types = pa.schema(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.float64()))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for field, days, ndvi in zip(*(batch.column(c).to_pylist() for c in ("field_id", "days", "ndvi"))):
                days, ndvi = np.array(days, float), np.array(ndvi)
                starts = [0, *best_segments(days, ndvi, penalty, shortest), len(days)]
                lines = [_line(days[a:b], ndvi[a:b]) for a, b in zip(starts, starts[1:])]
                for at, (slope, x, y), (slope_after, x_after, y_after) in zip(starts[1:], lines, lines[1:]):
                    jump = y_after + slope_after * (days[at] - x_after) - y - slope * (days[at] - x)
                    rows.append((field, int(days[at]), int(days[at - 1]), slope, slope_after, float(jump)))
            found = pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], types)
            yield pa.record_batch({n: found.column(n).cast(pa.date32()) if n.endswith("date") else found.column(n) for n in names})
    return split


def ndvi_breakpoints(product: DataFrame, penalty: float = BREAK_PENALTY, min_obs: int = MIN_SEGMENT) -> DataFrame:
    """Dates on which a field's growth changes abruptly.

    Its observations are split into segments of ``min_obs`` and more with a line
    each.  A break must lower the squared residuals by more than ``penalty``.
    ``break_date`` is the first observed date after a break, ``prev_date`` the last
    before it, ``jump`` the step between both lines on ``break_date``.
    """
    series = _series(product).where(F.size("days") >= 2 * min_obs)
    return series.mapInArrow(_break_series(penalty, min_obs), "field_id string, break_date date, prev_date date, "
                             "slope_before double, slope_after double, jump double")
