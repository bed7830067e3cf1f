"""Reports over the task log (rows made up for the test)."""

import datetime as dt
import json
import pathlib

import pytest

from fieldpulse.operators import tasks as t
from fieldpulse.schemas import TASK_RESULTS
from fieldpulse.sinks import writers

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
TS = dt.datetime(2024, 5, 1, 3, 0)


def stats(mean):
    return {"ndvi": {"mean": mean, "min": None, "max": None, "std": None}}


ROWS = [
    (1, D1, "A", "wheat", "failed", "Timeout while reading raster", 10, None, 1, TS),
    (2, D1, "A", "wheat", "processed", None, 10, stats(0.4), 2, TS),
    (2, D1, "A", "wheat", "processed", None, 10, stats(0.4), 2, TS),
    (3, D1, "B", None, "processed", None, 5, stats(0.2), 1, TS),
    (4, D1, "C", "corn", None, None, 5, None, 1, TS),
    (5, D1, "D", "corn", "processed", None, 5, stats(None), 1, TS),
    (6, D2, "A", "wheat", "skipped", "Field not eligible", 11, None, 1, TS),
    (7, D2, "B", "Corn", "failed", None, 6, None, 1, TS),
]


@pytest.fixture(scope="module")
def latest(spark):
    return t.latest_task_results(spark.createDataFrame(ROWS, TASK_RESULTS))


def test_final_attempt(latest):
    got = {(r.run_date, r.field_id): r for r in latest.collect()}
    assert len(got) == 6
    assert got[(D1, "A")].attempt == 2 and got[(D1, "A")].ndvi_mean == 0.4


def test_daily_report(latest):
    got = {r.date: r for r in t.daily_report(latest).collect()}
    assert (got[D1].total_fields, got[D1].successful, got[D1].failed) == (4, 3, 1)
    assert got[D1].average_ndvi == pytest.approx(0.3)
    assert (got[D2].successful, got[D2].average_ndvi) == (0, None)


def test_fields_by_crop_and_failures(latest):
    crops = {(r.date, r.crop_type): r.n_fields for r in t.fields_by_crop(latest).collect()}
    assert crops == {(D1, "wheat"): 1, (D1, "unknown"): 1, (D1, "corn"): 1}
    failed = {r.date: r for r in t.failed_fields(latest).collect()}
    assert failed[D1].field_ids == ["C"] and failed[D1].errors_unknown == 1
    assert failed[D2].field_ids == ["A", "B"] and failed[D2].n_failed == 2
    errors = {r.error: r.n for r in t.task_error_summary(latest).collect()}
    assert errors == {"Unknown error": 2, "Field not eligible": 1}


def test_retried(spark):
    got = t.retried_tasks(spark.createDataFrame(ROWS, TASK_RESULTS)).collect()
    assert [(r.field_id, r.attempts, r.first_status, r.final_status) for r in got] == [
        ("A", 2, "failed", "processed")]


def test_daily_reports_are_stored_by_date(spark, latest, out_dir):
    sent = {r.date: r for r in writers.write_daily_reports(t.daily_report(latest), out_dir).collect()}
    assert {d: r.report_uri for d, r in sent.items()} == {D1: "reports/date=2024-05-01/report.json", D2: "reports/date=2024-05-02/report.json"}
    for day, wanted in ((D1, {"total_fields": 4, "successful": 3, "failed": 1, "average_ndvi": 0.3}), (D2, {"total_fields": 2, "successful": 0, "failed": 2})):
        files = pathlib.Path(out_dir, f"reports/date={day}").glob("*.json")
        stored = [json.loads(line) for f in files for line in f.read_text().splitlines()]
        assert len(stored) == 1 and {k: pytest.approx(v) for k, v in stored[0].items()} == wanted
