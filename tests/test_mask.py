"""Polygon masks against a direct per-pixel ray-casting test."""

import datetime as dt
import math

import pytest

from fieldpulse.operators.mask import (aoi_field_coverage, fields_without_pixels,
                                       overlapping_fields, polygon_mask)
from fieldpulse.operators.zonal import zonal_ndvi
from tests import helpers as h

# A 20 x 16 grid over [0, 0, 10, 8]: dx = 0.5, dy = 0.5.
AOI = (7, "grid", [0.0, 0.0, 10.0, 8.0], 20, 16)


def inside_ring_count(x, y, ring):
    n = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            n += 1
    return n


def brute_mask(parts, west, north, dx, dy, width, height):
    out = set()
    for r in range(height):
        for c in range(width):
            x, y = west + (c + 0.5) * dx, north - (r + 0.5) * dy
            for rings in parts:
                if sum(inside_ring_count(x, y, ring) for ring in rings) % 2 == 1:
                    out.add((r, c))
                    break
    return out


TRIANGLE = [[(0.3, 0.2), (7.7, 1.1), (2.2, 7.4), (0.3, 0.2)]]
L_SHAPE = [[(1.1, 1.3), (5.2, 1.3), (5.2, 4.1), (9.3, 4.1), (9.3, 7.2), (1.1, 7.2), (1.1, 1.3)]]
WITH_HOLE = [h.square(0.6, 0.6, 9.4, 7.4), h.square(3.1, 2.2, 6.6, 5.9)]
MULTI = [[h.square(0.6, 0.6, 4.4, 4.4)], [h.square(3.1, 3.2, 12.0, 7.9)]]
CLOCKWISE = [list(reversed(TRIANGLE[0]))]
# Many vertices: a 40-gon with spikes.
STAR = [[(5 + (3.8 if k % 2 else 1.7) * math.cos(k * 3.14159265 / 20),
          4 + (3.8 if k % 2 else 1.7) * math.sin(k * 3.14159265 / 20)) for k in range(40)]]
STAR[0].append(STAR[0][0])

SHAPES = {"T": [TRIANGLE], "L": [L_SHAPE], "H": [WITH_HOLE], "M": MULTI, "C": [CLOCKWISE], "S": [STAR]}


def geometry(parts):
    return h.polygon(*parts[0]) if len(parts) == 1 else h.multipolygon(*parts)


@pytest.fixture(scope="module")
def mask_rows(spark):
    aois = h.aois_df(spark, [AOI])
    feats = h.features_df(spark, [(k, 7, "wheat", "2024-01-01", geometry(p)) for k, p in SHAPES.items()])
    return {r for r in polygon_mask(aois, feats).collect()}


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_mask_equals_per_pixel_test(mask_rows, name):
    got = {(r.px_row, r.px_col) for r in mask_rows if r.field_id == name}
    assert got == brute_mask(SHAPES[name], 0.0, 8.0, 0.5, 0.5, 20, 16)
    assert got


def test_ring_direction_does_not_matter(mask_rows):
    t = {(r.px_row, r.px_col) for r in mask_rows if r.field_id == "T"}
    c = {(r.px_row, r.px_col) for r in mask_rows if r.field_id == "C"}
    assert t == c


def test_empty_and_off_grid_fields(spark):
    aois = h.aois_df(spark, [AOI])
    feats = h.features_df(spark, [
        ("tiny", 7, "corn", "2024-01-01", h.polygon(h.square(1.05, 1.05, 1.2, 1.2))),
        ("away", 7, "corn", "2024-01-01", h.polygon(h.square(20.0, 20.0, 21.0, 21.0))),
        ("ok", 7, "corn", "2024-01-01", h.polygon(h.square(0.0, 0.0, 1.0, 1.0))),
    ])
    assert {r.field_id for r in polygon_mask(aois, feats).collect()} == {"ok"}
    reasons = {r.field_id: r.reason for r in fields_without_pixels(aois, feats).collect()}
    assert reasons == {"tiny": "no_centre", "away": "off_grid"}
    cov = aoi_field_coverage(aois, feats).first()
    assert (cov.grid_pixels, cov.covered_pixels, cov.n_fields) == (320, 4, 3)


def test_overlapping_fields_count_shared_pixels(spark):
    aois = h.aois_df(spark, [AOI])
    feats = h.features_df(spark, [
        ("A", 7, "corn", "2024-01-01", h.polygon(h.square(0.0, 0.0, 2.0, 2.0))),
        ("B", 7, "corn", "2024-01-01", h.polygon(h.square(1.0, 1.0, 3.0, 3.0))),
        ("C", 7, "corn", "2024-01-01", h.polygon(h.square(1.5, 1.5, 2.5, 2.5))),
    ])
    got = {(r.field_a, r.field_b): r.shared_pixels for r in overlapping_fields(aois, feats).collect()}
    assert got == {("A", "B"): 4, ("A", "C"): 1, ("B", "C"): 4}


def test_ndvi_is_the_mean_of_ratios(spark):
    """On a raster of 6 x 4 cells NIR grows with the column c, so that the NDVI
    of a cell is c / (c + 2)."""
    aois = h.aois_df(spark, [(9, "slope", [0.0, 0.0, 6.0, 4.0], 6, 4)])
    px = h.pixels_df(spark, [(9, dt.date(2024, 8, 9), r, c, 70, 80, 500, 500 * (c + 1)) for r in range(4) for c in range(6)])
    fields = h.features_df(spark, [("west", 9, "rye", "2024-01-01", h.polygon(h.square(0, 0, 2, 4))),
                                   ("north-east", 9, "rye", "2024-01-01", h.polygon(h.square(3, 2, 6, 4)))])
    got = {r.field_id: (r.n_pixels, r.mean_ndvi) for r in zonal_ndvi(polygon_mask(aois, fields), px).collect()}
    assert got == {"west": (8, pytest.approx(1 / 6)), "north-east": (6, pytest.approx((3 / 5 + 4 / 6 + 5 / 7) / 3))}


def test_duplicate_pixel_rows_count_once(spark):
    aois = h.aois_df(spark, [(9, "mask", [0.0, 0.0, 2.0, 2.0], 2, 2)])
    day = dt.date(2024, 5, 1)
    px = h.pixels_df(spark, [(9, day, 0, 0, 1, 1, 1000, 3000), (9, day, 0, 0, 1, 1, 1000, 3000),
                             (9, day, 1, 1, 1, 1, 1000, 1000)])
    feats = h.features_df(spark, [("f", 9, "corn", "2024-01-01", h.polygon(h.square(0, 0, 2, 2)))])
    z = zonal_ndvi(polygon_mask(aois, feats), px).first()
    assert (z.n_pixels, z.n_valid) == (2, 2)
    assert z.mean_ndvi == pytest.approx(0.25)
