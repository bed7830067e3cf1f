"""Physical plans: the pixel join is an equi join, date filters reach the
scan, and no Python runs in the field-day plan."""

import os

from pyspark.sql import functions as F

from fieldpulse import jobs
from fieldpulse.session import broadcast_if_small
from fieldpulse.sources.aois import pixel_grid
from tests import helpers as h


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_zonal_plan(spark, data_dir):
    p = jobs.plan(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(p.product)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_pixel_scan_prunes_columns_and_pushes_dates(spark, data_dir):
    from fieldpulse.operators.zonal import field_pixels
    p = jobs.plan(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(field_pixels(broadcast_if_small(p.mask), p.inputs.scene_pixels, p.start, p.end))
    scan = [line for line in text.splitlines() if "scene_pixels" in line and "FileScan" in line][0]
    assert "b02" not in scan and "b03" not in scan
    assert "PushedFilters" in scan and "scene_date" in scan.split("PushedFilters")[1]
    # The mask drops pixels in the task that reads them, below the only shuffle.
    assert text.count("hashpartitioning") == 1
    assert text.index("hashpartitioning(field_id") < text.index("BroadcastHashJoin")


def test_one_tall_grid_is_generated_by_many_tasks(spark):
    aois = h.aois_df(spark, [(1, "tall", [0, 0, 1, 100], 10, 40_000)])
    cells = pixel_grid(aois)
    assert cells.count() == 400_000
    assert cells.select(F.spark_partition_id()).distinct().count() > 3
