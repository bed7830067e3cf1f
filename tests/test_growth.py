"""Growth curves, weak patches and pixel weights against plain versions.

All series, fields and pixels are made up for these tests.
"""

import datetime as dt
import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import coverage, curves
from fieldpulse.operators.matching import covered_area, matching_fields
from fieldpulse.operators.patches import weak_patches
from fieldpulse.schemas import FIELD_DAYS, SCENE_PIXELS
from tests import helpers as h

D = dt.date(2024, 4, 1)


def product(spark, series):
    """``series``: observed {day: ndvi} of each field."""
    rows = [(f, D + dt.timedelta(d), "observed", float(v), "oats", D) for f, own in series.items() for d, v in own.items()]
    return spark.createDataFrame(rows + [("dark", D, "cloudy", None, "oats", D)], FIELD_DAYS)


def test_smoothed_curves(spark):
    pick = random.Random(1)
    noisy = {d: pick.random() for d in sorted(pick.sample(range(200), 40))}
    series = {"noisy": noisy, "higher": {d: v + 2 for d, v in noisy.items()}, "one": {7: 0.3}, "two": {3: 0.1, 183: 0.9}, "next": {5: 0.2, 6: 0.1},
              "line": {d: 0.1 + d / 300 for d in (0, 9, 50, 244)}}
    found = {}
    for r in curves.smoothed_ndvi(product(spark, series)).collect():
        found.setdefault(r.field_id, {})[(r.date - D).days] = (r.ndvi, r.smoothed_ndvi)
    assert found.keys() == series.keys()
    for name, own in series.items():
        assert sorted(found[name]) == list(range(min(own), max(own) + 1))
        assert {d: v for d, (v, _) in found[name].items() if v is not None} == own
    for name in ("two", "line", "next", "one"):
        (a, start), (b, end) = min(series[name].items()), max(series[name].items())
        assert all(z == pytest.approx(start + (end - start) * (d - a) / max(1, b - a), abs=1e-9) for d, (_, z) in found[name].items())
    first, last = min(noisy), max(noisy)
    bend = np.diff(np.eye(last - first + 1), 2, axis=0)
    seen = np.zeros(last - first + 1)
    values = seen.copy()
    for d, v in noisy.items():
        seen[d - first], values[d - first] = 1, v
    z = np.linalg.solve(np.diag(seen) + 1000 * bend.T @ bend, values)
    assert [v for _, (_, v) in sorted(found["noisy"].items())] == pytest.approx(list(z), abs=1e-7)
    assert all(v == pytest.approx(found["noisy"][d][1] + 2, abs=1e-9) for d, (_, v) in found["higher"].items())


def test_breakpoints_have_the_least_cost():
    rng = np.random.default_rng(2)

    def cost(days, ndvi, starts):
        total = 0.01 * (len(starts) - 2)
        for a, b in zip(starts, starts[1:]):
            x = np.stack([days[a:b], np.ones(b - a)], axis=1)
            total += ((ndvi[a:b] - x @ np.linalg.lstsq(x, ndvi[a:b])[0]) ** 2).sum()
        return total

    for n in (4, 6, 9, 12, 13):
        days, ndvi = np.sort(rng.choice(60, n, replace=False)).astype(float), rng.random(n)
        ndvi[n // 2:] += 0.5
        splits = [[0, *c, n] for k in range(n) for c in combinations(range(1, n), k) if min(np.diff([0, *c, n])) >= 3]
        found = [0, *curves.best_segments(days, ndvi, 0.01, 3), n]
        assert cost(days, ndvi, found) == pytest.approx(min(cost(days, ndvi, s) for s in splits), abs=1e-9) and found in splits


def test_a_mown_field_has_one_break(spark):
    series = {"mown": {d: 0.2 + 0.01 * d if d < 40 else 0.1 + 0.005 * (d - 40) for d in range(0, 80, 4)}, "calm": {d: d / 100 for d in range(9)}, "short": {0: 0, 1: 1, 2: 0}}
    row, = curves.ndvi_breakpoints(product(spark, series)).collect()
    assert (row.field_id, row.break_date, row.prev_date) == ("mown", D + dt.timedelta(40), D + dt.timedelta(36))
    assert (row.slope_before, row.slope_after, row.jump) == pytest.approx((0.01, 0.005, -0.5))


def test_weak_patches_equal_a_flood_fill(spark):
    pick = random.Random(4)
    gaps = {(f, r, c): pick.choice((-0.1, 0.06, 0.3)) for f in "ab" for r in range(12) for c in range(15) if pick.random() < 0.9}
    gaps |= {("snake", r, c): 0.1 for r in range(0, 20, 2) for c in range(8)} | {("snake", r, 7 * (r // 2 % 2 == 0)): 0.1 for r in range(1, 20, 2)}
    left, wanted = {k for k, g in gaps.items() if g >= 0.05}, set()
    while left:
        todo, patch = [left.pop()], []
        while todo:
            f, r, c = here = todo.pop()
            patch.append(here)
            near = {(f, r + 1, c), (f, r - 1, c), (f, r, c + 1), (f, r, c - 1)} & left
            left -= near
            todo += near
        f, r, c = min(patch)
        n = len(patch)
        wanted.add((f, r, c, n, *(round(v, 9) for v in (n / sum(k[0] == f for k in gaps), sum(gaps[k] for k in patch) / n,
                                                         10 + sum(k[2] + 0.5 for k in patch) / n, 50 - 2 * sum(k[1] + 0.5 for k in patch) / n))))
    variation = spark.createDataFrame([(*k, 0.5 - g, 0.5) for k, g in gaps.items()], "field_id string, px_row int, px_col int, pixel_mean double, field_mean double")
    grids = spark.createDataFrame([(f, 10.0, 50.0, 1.0, 2.0) for f in ("a", "b", "snake", "none")], "field_id string, west double, north double, dx double, dy double")
    assert {(*r[:4], *(round(v, 9) for v in r[4:])) for r in weak_patches(variation, grids).collect()} == wanted


SHAPES = {
    "square": [[h.square(1.25, 1.5, 3.5, 2.75)]],
    "thin": [[[(0.1, 0.2), (9.7, 4.9), (9.7, 4.95), (0.1, 0.25), (0.1, 0.2)]]],
    "holed": [[h.square(2, 1, 8, 5), [(3.3, 2), (6.1, 2.2), (5, 4.4), (3.3, 2)]]],
    "overlapping": [[h.square(0, 0, 4.5, 3.5)], [[(2, 2), (7, 1), (6, 5.5), (2, 2)]]],
    "off the grid": [[h.square(-3, -2, 1.5, 0.5)], [h.square(9.25, 5.5, 14, 8)]],
    "bow tie": [[[(1, 1), (5, 4), (5, 1), (1, 4), (1, 1)]]],
}


def _is_inside(parts, x, y):
    """Whether points are inside: an odd number of edges to the right in any part."""
    found = np.zeros(x.shape, bool)
    for part in parts:
        odd = np.zeros(x.shape, bool)
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if y1 != y2:
                    odd ^= ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
        found |= odd
    return found


@pytest.fixture(scope="module")
def weights(spark):
    """Weights on a grid of 10 by 6 pixels of size 1, row 0 at height 6."""
    rows = [(name, 1, 0.0, 6.0, 1.0, 1.0, 10, 6, [[[list(map(float, v)) for v in ring] for ring in part] for part in parts]) for name, parts in SHAPES.items()]
    fields = spark.createDataFrame(rows, "field_id string, aoi_id long, west double, north double, dx double, dy double, width int, height int, "
                                   "parts array<array<array<array<double>>>>")
    return coverage.pixel_weights(fields).cache()


@pytest.mark.parametrize("name", SHAPES)
def test_pixel_weights_equal_a_fine_grid(weights, name):
    found = np.zeros((6, 10))
    for r in weights.where(F.col("field_id") == name).collect():
        found[r.px_row, r.px_col] = r.weight
    fine = 64
    x, y = np.meshgrid((np.arange(10 * fine) + 0.5) / fine, 6 - (np.arange(6 * fine) + 0.5) / fine)
    plain = _is_inside(SHAPES[name], x, y).reshape(6, fine, 10, fine).mean(axis=(1, 3))
    assert found == pytest.approx(plain, abs=0.02)
    exact = {"square": 2.25 * 1.25, "thin": 9.6 * 0.05, "holed": 24 - abs((2.8 * 2.4 - 1.7 * 0.2) / 2)}
    if name in exact:
        assert found.sum() == pytest.approx(exact[name], abs=1e-9)


def test_ndvi_is_weighted_by_area(spark, weights):
    """The square covers columns 1 to 3 of rows 3 and 4; column 2 has no data."""
    bands = {1: (100, 300), 2: (0, 0), 3: (300, 100)}
    pixels = [(1, D, r, c, 0, 0, *bands.get(c, (1, 1))) for r in range(6) for c in range(10)]
    days = spark.createDataFrame([("square", D), ("square", D + dt.timedelta(1))], "field_id string, date date")
    row, = coverage.area_weighted_ndvi(weights, spark.createDataFrame(pixels + pixels[:30], SCENE_PIXELS), days).collect()
    assert (row.ndvi, row.covered_pixels) == pytest.approx(((0.75 * 0.5 - 0.5 * 0.5) / 1.25, 2.8125))


def test_matching_fields_equal_all_pairs(spark):
    """Rectangles, whose shared area is known, of very different sizes and places."""
    pick = random.Random(6)
    boxes = {}
    for k in range(60):
        size, x, y = 4.0 ** pick.randint(-6, 2), pick.uniform(-50, 50), pick.uniform(-50, 50)
        for copy in range(3):
            a, b = x + size * pick.uniform(0, 0.4), y + size * pick.uniform(0, 0.4)
            boxes[copy, f"f{k}"] = a, b, a + size * pick.uniform(0.7, 1.3), b + size * pick.uniform(0.7, 1.3)
    boxes[1, "long"], boxes[4, "long"] = (0, 0, 30, 0.001), (0.5, 0, 30, 0.001)

    def share(p, q):
        width, height = min(p[2], q[2]) - max(p[0], q[0]), min(p[3], q[3]) - max(p[1], q[1])
        both = max(0, width) * max(0, height)
        return both / (sum((r[2] - r[0]) * (r[3] - r[1]) for r in (p, q)) - both)

    wanted = {(*a, *b): share(boxes[a], boxes[b]) for a, b in combinations(sorted(boxes), 2)}
    rows = [(a, f, h.polygon(h.square(*box) if a else h.square(*box)[::-1])) for (a, f), box in boxes.items()]
    # A ring with a hole, once as one field and once as two parts that overlap; and one without area.
    holed = [h.square(70, 0, 74, 4), h.square(71, 1, 73, 3)]
    parts = [[h.square(70, 0, 74, 1)], [h.square(70, 0, 71, 4)], [h.square(73, 0, 74, 4)], [h.square(70, 3, 74, 4)]]
    rows += [(7, "holed", h.polygon(*holed)), (8, "parts", h.multipolygon(*parts)), (8, "line", h.polygon([(70, 0), (74, 4), (70, 0)]))]
    wanted[7, "holed", 8, "parts"] = 1.0
    fields = spark.createDataFrame(rows, "aoi_id long, field_id string, geometry string")
    for least in (0.5, 0.2):
        found = {tuple(r[:4]): r.overlap_share for r in matching_fields(fields, least).collect()}
        assert found == pytest.approx({pair: s for pair, s in wanted.items() if s >= least}, abs=1e-7) and len(found) > 30


def test_ground_of_shapes_with_many_vertices():
    """A jagged ring of 6,000 vertices holds a smaller copy of itself, and crosses a turned one."""
    pick = np.random.default_rng(3)
    angle, radius = np.linspace(0, 2 * np.pi, 6000, endpoint=False), pick.uniform(0.8, 1.2, 6000)

    def ring(scale, turned=0.0):
        x, y = scale * radius * np.cos(angle + turned), scale * radius * np.sin(angle + turned)
        return np.stack([np.zeros(6000), x, y, np.roll(x, -1), np.roll(y, -1)], axis=1)

    began = time.process_time()
    area = float((radius * np.roll(radius, -1)).sum() * np.sin(angle[1]) / 2)
    assert covered_area(ring(1)) == pytest.approx(area, abs=1e-9)
    assert covered_area(ring(1), ring(0.5)) == pytest.approx(area, abs=1e-9)
    # Turned by a quarter of a step, so each ray meets both rings on a known edge.
    turned = covered_area(ring(1), ring(1, angle[1] / 4))
    rays = np.linspace(0, angle[1], 2000, endpoint=False) + angle[1] / 4000

    def reach(at):
        k = np.floor(at / angle[1]).astype(int)
        a, b, t = radius[k % 6000], radius[(k + 1) % 6000], at - k * angle[1]
        return a * b * np.sin(angle[1]) / (a * np.sin(t) + b * np.sin(angle[1] - t))

    at = angle[:, None] + rays
    assert turned == pytest.approx(float((np.maximum(reach(at), reach(at - angle[1] / 4)) ** 2).mean() * np.pi), abs=1e-6)
    assert time.process_time() - began < 40
