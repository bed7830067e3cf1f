"""Per-field time series against plain Python over a small product."""

import datetime as dt

from pyspark.sql import functions as F

from fieldpulse.operators import field_days, rollups, timeline
from fieldpulse.operators.components import overlap_groups
from fieldpulse.schemas import FIELD_DAYS

D = dt.date(2024, 5, 1)
# Made-up statuses for one field over ten days, plus a never-observed field.
PATTERN = ["ineligible", "observed", "cloudy", "missing-scene", "observed", "cloudy",
           "cloudy", "cloudy", "observed", "missing-scene"]
NDVI = [None, 0.3, None, None, 0.5, None, None, None, 0.5, None]


def product(spark):
    rows = [("F1", D + dt.timedelta(days=k), s, v, "wheat", D) for k, (s, v) in enumerate(zip(PATTERN, NDVI))]
    rows += [("F2", D + dt.timedelta(days=k), "cloudy", None, "corn", D) for k in range(3)]
    return spark.createDataFrame(rows, FIELD_DAYS)


def test_gaps(spark):
    got = {r.field_id: r for r in timeline.observation_gaps(product(spark)).collect()}
    assert (got["F1"].eligible_days, got["F1"].observed_days, got["F1"].longest_gap) == (9, 3, 3)
    assert got["F1"].gap_start == D + dt.timedelta(days=5)
    assert (got["F2"].longest_gap, got["F2"].gap_start) == (3, D)


def test_change_peak_latest(spark):
    p = product(spark)
    change = {r.date: r for r in timeline.ndvi_change(p).collect()}
    assert abs(change[D + dt.timedelta(days=4)].delta - 0.2) < 1e-12
    assert change[D + dt.timedelta(days=4)].days_between == 3
    assert change[D + dt.timedelta(days=1)].prev_date is None
    peak = {r.field_id: r for r in timeline.peak_ndvi_date(p).collect()}
    assert peak["F1"].peak_date == D + dt.timedelta(days=4) and peak["F1"].observed_days == 3
    latest = {(r.field_id, r.date): r for r in timeline.latest_observation(p).collect()}
    assert latest[("F1", D + dt.timedelta(days=7))].last_observed_date == D + dt.timedelta(days=4)
    assert latest[("F1", D + dt.timedelta(days=7))].age_days == 3
    assert latest[("F1", D)].last_observed_date is None


def test_connected_components(spark):
    pairs = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y"), ("e", "f"), ("f", "g")],
        "field_a string, field_b string")
    got = {r.field_id: (r.group_id, r.group_size) for r in overlap_groups(pairs).collect()}
    assert got["g"] == ("a", 7) and got["a"] == ("a", 7)
    assert got["y"] == ("x", 2)


def test_field_days_over_years(spark):
    """Every date of a long range once, looked up in its own month."""
    start, days = dt.date(2019, 12, 30), 800
    dates = [start + dt.timedelta(k) for k in range(days)]
    scenes = ["present", "cloudy", "missing"]
    lookup = spark.createDataFrame([(1, d, scenes[k % 3]) for k, d in enumerate(dates)], "aoi_id long, date date, scene_status string")
    zonal = spark.createDataFrame([("F1", d, k / days, 4, 4, 0.0, 1.0) for k, d in enumerate(dates) if k % 6 == 0],
                                  "field_id string, date date, mean_ndvi double, n_pixels long, n_valid long, min_ndvi double, max_ndvi double")
    fields = spark.createDataFrame([("F1", 1, "oats", dates[10]), ("F2", 1, "oats", dates[0])], "field_id string, aoi_id long, crop_type string, planting_date date")
    names = {"present": "observed", "cloudy": "cloudy", "missing": "missing-scene"}
    wanted = {("F1", d): ("ineligible", None, k % 6 == 0) if k < 10 else (names[scenes[k % 3]], k / days if k % 6 == 0 else None, k % 6 == 0) for k, d in enumerate(dates)}
    wanted |= {("F2", d): (names[scenes[k % 3]], None, False) for k, d in enumerate(dates)}
    rows = field_days.field_day_candidates(fields, lookup, zonal).collect()
    assert {(r.field_id, r.date): (r.status, r.ndvi, r.covered) for r in rows} == wanted and len(rows) == 2 * days
    assert {tuple(r) for r in field_days.field_day_statuses(fields, lookup).collect()} == {(*key, status) for key, (status, *_) in wanted.items()}
    assert field_days.scene_months(lookup).agg({"scenes": "count"}).first()[0] == 28


def test_approximate_rollups(spark):
    """Few values, for which the sketches are exact."""
    rows = [(f"F{k}", D + dt.timedelta(days=k % 2), "observed", k / 10, "oats", D) for k in range(1, 10)] + [("F0", D, "cloudy", None, "oats", D)]
    p = spark.createDataFrame(rows, FIELD_DAYS)
    assert [tuple(r) for r in rollups.approx_ndvi_quantiles(p).collect()] == [("oats", dt.date(2024, 5, 1), 9, 0.1, 0.5, 0.9)]
    found = rollups.approx_observed_fields(p.withColumn("aoi_id", F.lit(7).cast("long"))).collect()
    assert {(r.date, r.aoi_id): r[-1] for r in found} == {(D, 7): 4, (D + dt.timedelta(days=1), 7): 5}
