"""Backfills, reruns and the stored product."""

import datetime as dt
import os

import pytest

from fieldpulse import jobs
from fieldpulse.plans.backfill import run_backfill, run_late_scene_rerun, run_single_date
from fieldpulse.plans.sql import query_product
from fieldpulse.sinks import writers
from fieldpulse.sources.product import ProductNotFound, product_scan
from fieldpulse.schemas import FIELD_DAYS_COLUMNS, SCENE_RECORD
from tests import helpers as h

D = dt.date


def _stored(spark, root):
    return {(r.field_id, r.date.day): r.status for r in product_scan(spark, writers.product_path(root)).collect()}


def test_backfill_writes_partitions_and_landing(spark, out_dir):
    result = run_backfill(h.plots_inputs(spark), out_dir, "2024-07-01", "2024-07-06")
    stored = product_scan(spark, result.product_path)
    assert (stored.columns, stored.count()) == (FIELD_DAYS_COLUMNS, 18)
    assert len([p for p in os.listdir(result.product_path) if p.startswith("date=")]) == 6
    assert spark.read.parquet(writers.landing_fields_path(out_dir)).count() == 3
    records = {r.date.day: (r.status, r.red, r.nir) for r in spark.read.schema(SCENE_RECORD).json(writers.scene_meta_path(out_dir)).collect()}
    assert records[5] == ("cloudy", 2000, 6000) and records[6] == ("missing", None, None) and len(records) == 6
    assert "red" not in spark.read.text(f"{writers.scene_meta_path(out_dir)}/date=2024-07-06").first().value


def test_single_date_replaces_only_its_date(spark, out_dir):
    run_backfill(h.plots_inputs(spark), out_dir, "2024-07-01", "2024-07-06")
    before = _stored(spark, out_dir)
    run_single_date(h.plots_inputs(spark, [(1, "2024-07-06", "present", None, None)]), out_dir, "2024-07-06")
    assert _stored(spark, out_dir) == before | {(f, 6): "observed" for f in ("rice", "vines", "hay")}


def test_rerun_covers_late_aois_and_dates_alone(spark, out_dir):
    """The first area gets a scene for 3 July late; the second gets an unusable
    entry for 5 July late, which leaves it without rows on that date only."""
    early, late = dt.datetime(2024, 7, 10), dt.datetime(2024, 7, 12)
    aois = h.aois_df(spark, [h.PLOTS_AOI, (2, "hill", [0.0, 0.0, 4.0, 4.0], 4, 4)])
    fields = h.features_df(spark, h.PLOTS[:1] + [("slope", 2, "oats", "2024-03-09", h.polygon(h.square(1, 1, 3, 3)))])
    catalog = h.catalog_df(spark, [(2, "2024-07-03", "present", None, None, None, 1, early), (1, "2024-07-03", "present", None, None, None, 2, late),
                                   (2, "2024-07-05", "hazy", None, None, None, 3, late)])
    pixels = h.burnt_pixels(aois, catalog, "2024-07-03", "2024-07-03")
    run_late_scene_rerun(h.inputs(spark, aois, fields, catalog, pixels), out_dir, "2024-07-03", "2024-07-05", "2024-07-11 00:00:00")
    assert _stored(spark, out_dir) == {
        ("rice", 3): "observed", ("rice", 4): "missing-scene", ("rice", 5): "missing-scene",
        ("slope", 3): "observed", ("slope", 4): "missing-scene"}


def test_missing_product_is_an_error(spark, out_dir):
    with pytest.raises(ProductNotFound):
        product_scan(spark, f"{out_dir}/nothing-here")
    os.makedirs(f"{out_dir}/empty")
    with pytest.raises(ProductNotFound):
        product_scan(spark, f"{out_dir}/empty")


def test_adhoc_sql_default_and_custom(spark, out_dir):
    result = run_backfill(h.plots_inputs(spark), out_dir, "2024-07-01", "2024-07-06")
    rollup = query_product(spark, result.product_path).collect()
    assert sum(r.field_days for r in rollup) == 18
    assert {r.mean_ndvi for r in rollup if r.status == "observed"} == {0.5}
    assert query_product(spark, result.product_path, "SELECT count(DISTINCT field_id) AS n FROM field_days").first().n == 3


def test_dates_built_without_rows_are_emptied(spark, out_dir):
    """A build whose AOIs are all rejected leaves no row, on a new root and on
    one that held rows; other dates stay."""
    bad = h.plots_inputs(spark, h.PLOTS_CATALOG + [(1, "2024-07-03", None, None, None)])
    result = run_backfill(bad, f"{out_dir}/new", "2024-07-02", "2024-07-04")
    assert [r.reason for r in result.rejections.collect()] == ["bad_scene_status"]
    assert _stored(spark, f"{out_dir}/new") == {}
    run_backfill(h.plots_inputs(spark), out_dir, "2024-07-01", "2024-07-06")
    run_backfill(bad, out_dir, "2024-07-02", "2024-07-04")
    assert {day for _, day in _stored(spark, out_dir)} == {1, 5, 6}


def test_late_scene_rerun_equals_its_definition(spark, data_dir, out_dir):
    """AOIs and dates with late entries carry a full build's rows; all others keep the first build's."""
    from pyspark.sql import functions as F

    from fieldpulse.jobs import SEASON_END, SEASON_START
    from fieldpulse.operators.scenes import dates_to_rerun
    from fieldpulse.plans.field_day_plan import FieldDayPlan
    from fieldpulse.sources.tables import load_inputs
    from tests.compare import diff_rows

    root = os.path.join(data_dir, "sf0.001")
    cutoff = "2024-07-01 00:00:00"
    inputs = load_inputs(spark, root)
    got = product_scan(spark, run_late_scene_rerun(inputs, out_dir, SEASON_START, SEASON_END,
                                                   cutoff).product_path)
    early = inputs.with_catalog(inputs.scene_catalog.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp")))
    first = FieldDayPlan(early, SEASON_START, SEASON_END).product_with_aoi
    full = FieldDayPlan(inputs, SEASON_START, SEASON_END).product_with_aoi
    pairs = dates_to_rerun(inputs.aois, inputs.scene_catalog, SEASON_START, SEASON_END, cutoff).select("aoi_id", "date")
    expected = (first.join(pairs, ["aoi_id", "date"], "left_anti")
                .unionByName(full.join(pairs, ["aoi_id", "date"], "left_semi"))
                .select(*FIELD_DAYS_COLUMNS))
    assert pairs.count() > 0
    assert diff_rows(got.collect(), expected.collect()) == []


def test_rejected_field_days_complement_the_product(spark, data_dir):
    """Every field-day of an AOI in the tables is either built or listed as
    rejected, never both."""
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "odd")
    p = jobs.plan(spark, root)
    built = p.product_with_aoi.select("aoi_id", "field_id", "date")
    rejected = p.rejected_field_days
    assert rejected.count() > 0
    assert built.join(rejected, ["aoi_id", "field_id"], "left_semi").count() == 0
    known = (p.inputs.field_features.select("aoi_id", "field_id").distinct()
             .join(p.inputs.aois.select("aoi_id"), "aoi_id", "left_semi"))
    n_days = (jobs.SEASON_END - jobs.SEASON_START).days + 1
    covered = built.unionByName(rejected.select("aoi_id", "field_id", "date"))
    no_fields = rejected.where(F.size("reasons") == 0).count()
    assert no_fields == 0
    assert covered.count() == known.count() * n_days
