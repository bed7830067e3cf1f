"""Small hand-built inputs for the tests.

AOIs, fields, catalog entries, pixels and task log lines are made up for the
tests; none describes a real place.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fieldpulse.operators.scenes import burn_scene_pixels, scene_lookup
from fieldpulse.schemas import (AOIS, FIELD_FEATURES, SCENE_CATALOG, SCENE_PIXELS,
                                TASK_RESULTS)
from fieldpulse.sources.tables import Inputs

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": [list(map(list, r)) for r in rings]})


def multipolygon(*polys):
    return json.dumps({"type": "MultiPolygon",
                       "coordinates": [[list(map(list, r)) for r in p] for p in polys]})


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def aois_df(spark, rows):
    """rows: (aoi_id, name, [w, s, e, n], width, height)"""
    return spark.createDataFrame([(a, n, list(map(float, b)), None, w, h) for a, n, b, w, h in rows], AOIS)


def features_df(spark, rows):
    """rows: (field_id, aoi_id, crop, planting text, geometry text)"""
    return spark.createDataFrame([(f, a, c, p, None, g) for f, a, c, p, g in rows], FIELD_FEATURES)


def catalog_df(spark, rows):
    """rows: (aoi_id, date_key, status, red, nir[, cloud, seq, received])"""
    out = []
    for k, r in enumerate(rows):
        aoi, key, status, red, nir = r[:5]
        cloud = r[5] if len(r) > 5 else None
        seq = r[6] if len(r) > 6 else k + 1
        received = r[7] if len(r) > 7 else T0 + dt.timedelta(hours=k)
        out.append((aoi, key, status, red, nir, cloud, seq, received))
    return spark.createDataFrame(out, SCENE_CATALOG)


def pixels_df(spark, rows):
    """rows: (aoi_id, date, row, col, b02, b03, b04, b08)"""
    return spark.createDataFrame(rows, SCENE_PIXELS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def burnt_pixels(aois, catalog, start, end):
    """Constant stand-in rasters of the catalog's present and cloudy scenes."""
    px = burn_scene_pixels(aois, scene_lookup(aois, catalog, start, end))
    return px.select("aoi_id", F.col("date").alias("scene_date"), "px_row", "px_col",
                     F.col("blue").alias("b02"), F.col("green").alias("b03"),
                     F.col("red").alias("b04"), F.col("nir").alias("b08"))


def inputs(spark, aois, features, catalog, pixels=None, tasks=None):
    return Inputs(aois, features, catalog,
                  pixels if pixels is not None else empty(spark, SCENE_PIXELS),
                  tasks if tasks is not None else empty(spark, TASK_RESULTS))


# Three plots on a grid of 20 x 10 cells of a tenth of a degree: 32, 16 and 4
# cells.  In the first six days of July two scenes are clear and two cloudy.
PLOTS_AOI = (1, "delta plots", [12.0, 44.0, 14.0, 45.0], 20, 10)
PLOTS = [
    ("rice", 1, "rice", "2024-06-20", polygon(square(12.5, 44.2, 13.3, 44.6))),
    ("vines", 1, "grape", "2023-11-05", polygon(square(13.5, 44.5, 13.9, 44.9))),
    ("hay", 1, "clover", "2024-07-03", polygon(square(12.1, 44.7, 12.3, 44.9))),
]
PLOTS_CATALOG = [
    (1, "2024-07-01", "cloudy", None, None),
    (1, "2024-07-02", "present", None, None),
    (1, "2024-07-04", "present", None, None),
    (1, "2024-07-05", "cloudy", None, None),
    (1, "2024-07-06", "missing", None, None),
]


def plots_inputs(spark, catalog_rows=PLOTS_CATALOG):
    aois = aois_df(spark, [PLOTS_AOI])
    catalog = catalog_df(spark, catalog_rows)
    pixels = burnt_pixels(aois, catalog, "2024-07-01", "2024-07-31")
    return inputs(spark, aois, features_df(spark, PLOTS), catalog, pixels)
