"""Streams with restarts, replayed files and entries out of order."""

import datetime as dt
import pathlib

from fieldpulse.sources.product import product_scan
from fieldpulse.sinks import writers
from fieldpulse.streaming.alerts import read_stale_alerts, start_stale_alerts
from fieldpulse.streaming.arrivals import read_arrivals_hourly, start_arrivals_hourly
from fieldpulse.streaming.incremental import logged_entries, read_status_rollup, start_incremental_field_days
from fieldpulse.schemas import SCENE_PIXELS
from fieldpulse.sources.pixels import pixel_blocks, pixel_counts
from fieldpulse.streaming.rasters import pixel_log_path, read_ready_scenes, start_raster_landing
from tests import helpers as h


def test_arrivals_count_however_late(spark, out_dir):
    def land(name, *rows):
        h.catalog_df(spark, [(1, key, "present", None, None, None, seq, at) for seq, key, at in rows]).coalesce(1).write.parquet(f"{out_dir}/in/{name}")

    def run():
        start_arrivals_hourly(spark, f"{out_dir}/in/*", out_dir, f"{out_dir}/checkpoint", files_per_batch=1).awaitTermination()

    land("a", (1, "2024-07-10", dt.datetime(2024, 7, 10, 8, 5)), (2, "2024-07-01", dt.datetime(2024, 7, 10, 8, 59)))
    run()
    land("b", (3, "2024-06-05", dt.datetime(2024, 6, 5, 23, 30)))  # lands weeks after newer ones
    land("c", (1, "2024-07-10", dt.datetime(2024, 7, 10, 8, 5)), (4, "x", dt.datetime(2024, 7, 10, 8, 0)))  # a replay and a new one
    run()
    assert {(r.window_start, r.n_entries, r.n_late) for r in read_arrivals_hourly(spark, out_dir).collect()} == {
        (dt.datetime(2024, 7, 10, 8), 3, 1), (dt.datetime(2024, 6, 5, 23), 1, 0)}


def test_rejected_date_loses_its_rows(spark, out_dir):
    inputs = h.plots_inputs(spark)

    def run(name, *rows):
        h.catalog_df(spark, list(rows)).coalesce(1).write.parquet(f"{out_dir}/in/{name}")
        start_incremental_field_days(spark, inputs, f"{out_dir}/in/*", out_dir, f"{out_dir}/checkpoint", "2024-07-01", "2024-07-06").awaitTermination()
        return {r.date.day for r in product_scan(spark, writers.product_path(out_dir)).collect()}, {r.date.day for r in read_status_rollup(spark, out_dir).collect()}

    assert run("a", (1, "2024-07-02", "present", None, None, None, 1), (1, "2024-07-04", "present", None, None, None, 2)) == ({2, 4}, {2, 4})
    assert run("b", (1, "2024-07-02", "hazy", None, None, None, 3)) == ({4}, {4})


def test_batches_read_and_build_touched_dates_only(spark, out_dir):
    inputs = h.plots_inputs(spark)

    def run(name, *rows):
        h.catalog_df(spark, list(rows)).coalesce(1).write.parquet(f"{out_dir}/in/{name}")
        start_incremental_field_days(spark, inputs, f"{out_dir}/in/*", out_dir, f"{out_dir}/checkpoint", "2024-07-01", "2024-07-06").awaitTermination()
        return {r.date.day: r.status for r in product_scan(spark, writers.product_path(out_dir)).where("field_id = 'rice'").collect()}

    run("a", (1, "2024-07-02", "present", None, None, None, 1), (1, "2024-07-04", "cloudy", None, None, None, 2))
    logged = logged_entries(spark, out_dir, [dt.date(2024, 7, 4)])
    assert logged.count() == 1 and all("date=2024-07-04" in f for f in logged.inputFiles())
    broken = next(pathlib.Path(f"{out_dir}/stream/catalog_log/date=2024-07-02").rglob("*.parquet"))
    broken.write_bytes(b"not a Parquet file")  # made unreadable: a batch for other dates must not open it
    # 3 July lies between the touched dates and stays without rows.
    assert run("b", (1, "2024-07-04", "present", None, None, None, 3), (1, "2024-07-01", "missing", None, None, None, 4)) == {
        1: "missing-scene", 2: "observed", 4: "observed"}


def test_alerts_are_raised_and_cleared_once(spark, out_dir):
    fields = spark.createDataFrame([(1, "early", dt.date(2024, 5, 1)), (1, "late", dt.date(2024, 7, 8)), (2, "unseen", dt.date(2024, 7, 20))],
                                   "aoi_id long, field_id string, planting_date date")
    season = ("2024-07-01", "2024-07-31", 5)

    def run(name, *rows):
        h.catalog_df(spark, [(aoi, day, status, None, None, None, k, dt.datetime(2024, 7, *at)) for k, (aoi, day, status, at) in enumerate(rows)]
                     ).coalesce(1).write.parquet(f"{out_dir}/in/{name}")
        start_stale_alerts(spark, fields, f"{out_dir}/in/*", out_dir, f"{out_dir}/checkpoint", *season).awaitTermination()

    def alerts(end="2024-07-31"):
        return {(r.field_id, r.alert_date.day, r.cleared_date and r.cleared_date.day)
                for r in read_stale_alerts(spark, fields, out_dir, season[0], end, season[2]).collect()}

    # The scene of 3 July arrives on the 7th: it counts on the 8th only.  Cloudy scenes and bad dates never count.
    first = [(1, "2024-07-03", "present", (7, 0)), (1, "2024-07-09", "cloudy", (10, 9)), (1, "2024-7-10", "present", (10, 9))]
    run("a", *first)
    assert alerts("2024-07-10") == {("early", 6, 8), ("early", 9, None)}
    run("b", (1, "2024-07-14", "present", (14, 23)))
    run("c", *first)  # a replay
    # One that arrives in the first moment of a day does not count on that day.
    run("d", (1, "2024-07-22", "present", (23, 0)), (3, "2024-07-22", "present", (23, 0)))
    assert alerts() == {("early", 6, 8), ("early", 9, 15), ("early", 20, 24), ("early", 28, None),
                        ("late", 13, 15), ("late", 20, 24), ("late", 28, None), ("unseen", 25, None)}
    written = spark.read.parquet(f"{out_dir}/stream/stale_alerts").groupBy("field_id", "alert_day", "cleared_day").count()
    assert written.where("count > 1").count() == 0


def _pixels(spark, day, rows, cols):
    """Made-up pixel rows of one area."""
    return spark.createDataFrame([(1, dt.date(2024, 7, day), r, c, 0, 0, 1, 1) for r in rows for c in cols], SCENE_PIXELS)


def test_landed_pixels_count_once_and_are_logged_as_bits(spark, out_dir):
    def run(name, pixels):
        pixels.coalesce(1).write.parquet(f"{out_dir}/in/{name}")
        start_raster_landing(spark, f"{out_dir}/in/*", out_dir, f"{out_dir}/checkpoint").awaitTermination()
        return {r.date.day: r.n_pixels for r in read_ready_scenes(spark, out_dir).collect()}

    assert run("a", _pixels(spark, 1, range(10), range(100))) == {1: 1000}
    assert run("b", _pixels(spark, 1, range(5, 15), range(50, 150)).union(_pixels(spark, 2, [0], [0, 0, 63, 64]))) == {1: 1750, 2: 3}
    assert run("c", _pixels(spark, 1, range(10), range(100))) == {1: 1750, 2: 3}
    assert spark.read.parquet(pixel_log_path(out_dir)).count() == 20 + 30 + 2 + 20


def test_pixels_are_counted_in_blocks(spark):
    pixels = _pixels(spark, 1, range(3), range(-1, 130))
    assert pixel_blocks(pixels).count() == 3 * 4
    assert [tuple(r) for r in pixel_counts(pixels.union(pixels)).collect()] == [(1, dt.date(2024, 7, 1), 3 * 131)]
