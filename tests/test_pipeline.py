"""Field-day statuses, NDVI and validation on small hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldpulse.plans.field_day_plan import FieldDayPlan
from tests import helpers as h

D = dt.date


def product_rows(plan):
    return {(r.field_id, r.date): r for r in plan.product.collect()}


def test_statuses_and_ndvi(spark):
    rows = product_rows(FieldDayPlan(h.plots_inputs(spark), "2024-07-01", "2024-07-06"))
    grown = ["cloudy", "observed", "missing-scene", "observed", "cloudy", "missing-scene"]
    for field, statuses in {"rice": grown, "vines": grown, "hay": ["ineligible"] * 2 + grown[2:]}.items():
        assert [rows.pop((field, D(2024, 7, day + 1))).status for day in range(6)] == statuses
    assert not rows


def test_ndvi_only_where_observed(spark):
    for r in FieldDayPlan(h.plots_inputs(spark), "2024-07-01", "2024-07-06").product.collect():
        assert r.ndvi == (pytest.approx(0.5) if r.status == "observed" else None)


def test_planting_day_is_eligible(spark):
    plan = FieldDayPlan(h.plots_inputs(spark, [(1, "2024-07-03", "present", None, None)]), "2024-07-03", "2024-07-03")
    row = product_rows(plan)["hay", D(2024, 7, 3)]
    assert (row.status, row.planting_date) == ("observed", D(2024, 7, 3))


def test_reversed_range_fails_before_work(spark):
    with pytest.raises(ValueError):
        FieldDayPlan(h.plots_inputs(spark), "2024-07-06", "2024-07-01")


def test_unknown_status_rejects_only_when_in_range(spark):
    catalog = h.PLOTS_CATALOG + [(1, "2024-07-03", "Present", None, None), (1, "2024-10-11", "hazy", None, None)]
    inside = FieldDayPlan(h.plots_inputs(spark, catalog), "2024-07-01", "2024-07-06")
    assert [(r.reason, r.n_items) for r in inside.rejections.collect()] == [("bad_scene_status", 1)]
    assert inside.product.count() == 0
    outside = FieldDayPlan(h.plots_inputs(spark, catalog), "2024-07-04", "2024-07-06")
    assert (outside.rejections.count(), outside.product.count()) == (0, 9)


def test_latest_entry_wins_and_bands_parse(spark):
    catalog = [(1, "2024-07-08", "cloudy", None, None, None, 7), (1, "2024-07-08", "present", " 1500.7 ", None, 12.5, 9),
               (1, "2024-07-08", "missing", None, None, None, 8), (1, "2024-7-09", "present", None, None, None, 10)]
    plan = FieldDayPlan(h.plots_inputs(spark, catalog), "2024-07-08", "2024-07-09")
    found = {r.date.day: (r.scene_status, r.red, r.nir, r.cloud_cover) for r in plan.lookup.collect()}
    assert found[8] == ("present", 1500, 6000, 12.5)
    assert found[9][0] == "missing"  # the key is not canonical, so the date has no entry
    assert product_rows(plan)["vines", D(2024, 7, 8)].ndvi == pytest.approx(4500 / 7500)


def test_bad_bands_reject(spark):
    catalog = [(1, "2024-07-08", "present", None, "65536"), (1, "2024-07-09", "cloudy", "n/a", None)]
    plan = FieldDayPlan(h.plots_inputs(spark, catalog), "2024-07-08", "2024-07-09")
    assert [(r.reason, r.n_items) for r in plan.rejections.collect()] == [("bad_band", 2)]


def _one_scene(spark, pixels=None):
    aois = h.aois_df(spark, [h.PLOTS_AOI])
    catalog = h.catalog_df(spark, [(1, "2024-07-20", "present", None, None)])
    if pixels:
        pixels = pixels(h.burnt_pixels(aois, catalog, "2024-07-20", "2024-07-20"))
    return FieldDayPlan(h.inputs(spark, aois, h.features_df(spark, h.PLOTS), catalog, pixels), "2024-07-20", "2024-07-20")


def test_pixels_without_light_give_zero_not_null(spark):
    plan = _one_scene(spark, lambda px: px.withColumns({"b04": F.lit(0), "b08": F.lit(0)}))
    assert {r.ndvi for r in plan.product.collect()} == {0.0}
    assert {r.field_id: (r.n_pixels, r.n_valid) for r in plan.zonal.collect()} == {"rice": (32, 0), "vines": (16, 0), "hay": (4, 0)}


def test_observed_day_without_pixels_rejects_aoi(spark):
    plan = _one_scene(spark)
    assert [(r.reason, r.n_items) for r in plan.rejections.collect()] == [("uncovered_field", 3)]
    assert plan.product.count() == plan.daily_product_with_aoi.count() == 0


def test_field_checks(spark):
    unit = [0.0, 0.0, 1.0, 1.0]
    aois = h.aois_df(spark, [h.PLOTS_AOI, (2, None, unit, 4, 4), (3, "bare", unit, 4, 4)])
    whole = h.polygon(h.square(0.1, 0.1, 0.9, 0.9))
    fields = h.features_df(spark, h.PLOTS + [
        ("a", 2, "oats", "07/01/2024", whole), ("b", 2, None, "2024-07-01", whole),
        ("c", 2, "oats", "2024-07-01", '{"type":"Point","coordinates":[0.5,0.5]}'), ("hay", 2, "oats", "2024-07-01", whole)])
    plan = FieldDayPlan(h.inputs(spark, aois, fields, h.catalog_df(spark, h.PLOTS_CATALOG)), "2024-07-01", "2024-07-06")
    assert sorted((r.aoi_id, r.reason, r.n_items) for r in plan.field_rejections.collect()) == [
        (1, "duplicate_field", 1), (2, "bad_field", 3), (2, "duplicate_field", 1), (3, "no_fields", 0)]
    assert plan.fields.count() == 0
