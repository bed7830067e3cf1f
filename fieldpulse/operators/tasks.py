"""Reports over the per-field processing task log.

The log has one line per attempt; a retried task logs attempt 1 and then
the final attempt 2, and a few lines are delivered twice.  Everything
starts from the final attempt per (run_date, field_id), found with
``max_by`` in one partial-aggregated shuffle, so a retried field never
needs a window over its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.dates import check_range

UNKNOWN_ERROR = "Unknown error"
UNKNOWN_CROP = "unknown"
PROCESSED = "processed"


def latest_task_results(tasks: DataFrame) -> DataFrame:
    """The final attempt per field and processing date (copies count once)."""
    row = F.struct("crop_type", "status", "error", "days_since_planting", "attempt",
                   F.col("statistics.ndvi.mean").alias("ndvi_mean"))
    best = tasks.groupBy("run_date", "field_id").agg(F.max_by(row, F.col("attempt")).alias("r"))
    return best.select("run_date", "field_id", "r.crop_type", "r.status", "r.error",
                       "r.days_since_planting", "r.attempt", "r.ndvi_mean")


def _ok():
    return F.col("status").eqNullSafe(PROCESSED)


def daily_report(latest: DataFrame) -> DataFrame:
    """Per date: fields, successes, failures and mean NDVI of the successes."""
    ok = _ok()
    agg = latest.groupBy(F.col("run_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_fields"),
        F.count_if(ok).alias("successful"),
        F.avg(F.when(ok, F.col("ndvi_mean"))).alias("average_ndvi"))
    return agg.select("date", "total_fields", "successful",
                      (F.col("total_fields") - F.col("successful")).alias("failed"),
                      "average_ndvi")


def fields_by_crop(latest: DataFrame) -> DataFrame:
    """Successful fields per crop and date; an absent crop counts as unknown."""
    return (latest.where(_ok())
            .groupBy(F.col("run_date").alias("date"),
                     F.coalesce("crop_type", F.lit(UNKNOWN_CROP)).alias("crop_type"))
            .agg(F.count(F.lit(1)).alias("n_fields")))


def failed_fields(latest: DataFrame) -> DataFrame:
    """Sorted ids of the fields not processed on each date."""
    failed = latest.where(~_ok())
    return failed.groupBy(F.col("run_date").alias("date")).agg(
        F.sort_array(F.collect_list("field_id")).alias("field_ids"),
        F.count(F.lit(1)).alias("n_failed"),
        F.count_if(F.col("error").isNull()).alias("errors_unknown"))


def task_error_summary(latest: DataFrame) -> DataFrame:
    """Failure counts per error text (NULL reported as ``Unknown error``)."""
    failed = latest.where(~_ok())
    return failed.groupBy(F.coalesce("error", F.lit(UNKNOWN_ERROR)).alias("error")).agg(
        F.count(F.lit(1)).alias("n"), F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"))


def retried_tasks(tasks: DataFrame) -> DataFrame:
    """Field-days processed more than once, with first and final outcome."""
    agg = tasks.groupBy("run_date", "field_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.min_by("status", "attempt").alias("first_status"),
        F.max_by("status", "attempt").alias("final_status"))
    return (agg.where(F.col("attempts") > 1)
            .select("run_date", "field_id", F.col("attempts").cast("int").alias("attempts"),
                    "first_status", "final_status"))


def task_log_reconciliation(latest: DataFrame, results: DataFrame, start, end) -> DataFrame:
    """The task log's final results against results rebuilt from the scenes, on
    every date of the range that the log covers: who processed which field, and
    how far the mean NDVI moves."""
    s, e = check_range(start, end)
    old = (latest.where(F.col("run_date").between(F.lit(s), F.lit(e)))
           .select(F.col("run_date").alias("date"), "field_id", F.col("status").alias("old_status"),
                   F.col("ndvi_mean").alias("old_ndvi"), F.lit(True).alias("in_old")))
    new = (results.join(old.select("date").distinct(), "date", "left_semi")
           .select("date", "field_id", F.col("status").alias("new_status"),
                   F.col("ndvi_mean").alias("new_ndvi"), F.lit(True).alias("in_new")))
    old_ok, new_ok = F.col("old_status").eqNullSafe(PROCESSED), F.col("new_status").eqNullSafe(PROCESSED)
    verdict = (F.when(F.col("in_new").isNull(), "old_only").when(F.col("in_old").isNull(), "new_only")
               .when(old_ok & new_ok, "both_processed").when(old_ok, "lost").when(new_ok, "gained")
               .otherwise("both_failed"))
    return old.join(new, ["date", "field_id"], "full").select(
        "date", "field_id", "old_status", "new_status", verdict.alias("verdict"),
        F.when(old_ok & new_ok, F.col("new_ndvi") - F.col("old_ndvi")).alias("ndvi_diff"))


# Reference SQL (DuckDB).  CTE: latest (final attempt per field-day).
TASK_LOG_RECONCILIATION_SQL = """
SELECT coalesce(o.run_date, n.date) AS date, coalesce(o.field_id, n.field_id) AS field_id,
       o.status AS old_status, n.status AS new_status,
       CASE WHEN n.field_id IS NULL THEN 'old_only' WHEN o.field_id IS NULL THEN 'new_only'
            WHEN coalesce(o.status = 'processed', false) THEN CASE WHEN n.status = 'processed' THEN 'both_processed' ELSE 'lost' END
            WHEN n.status = 'processed' THEN 'gained' ELSE 'both_failed' END AS verdict,
       CASE WHEN o.status = 'processed' AND n.status = 'processed' THEN n.ndvi_mean - o.ndvi_mean END AS ndvi_diff
FROM (SELECT * FROM latest WHERE run_date BETWEEN (SELECT start_d FROM params) AND (SELECT end_d FROM params)) o
FULL JOIN (SELECT * FROM results WHERE date IN (SELECT run_date FROM latest)) n
  ON n.field_id = o.field_id AND n.date = o.run_date"""
LATEST_TASKS_CTE = """
latest AS (
  SELECT run_date, field_id, crop_type, status, error, days_since_planting, attempt,
         statistics.ndvi.mean AS ndvi_mean FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, field_id ORDER BY attempt DESC) AS rn
    FROM (SELECT DISTINCT * FROM task_results)) WHERE rn = 1
)"""
LATEST_TASK_RESULTS_SQL = "SELECT * FROM latest"
DAILY_REPORT_SQL = """
SELECT run_date AS date, count(*) AS total_fields,
       count(*) FILTER (WHERE status IS NOT DISTINCT FROM 'processed') AS successful,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'processed') AS failed,
       avg(ndvi_mean) FILTER (WHERE status IS NOT DISTINCT FROM 'processed') AS average_ndvi
FROM latest GROUP BY run_date"""
FIELDS_BY_CROP_SQL = """
SELECT run_date AS date, coalesce(crop_type, 'unknown') AS crop_type, count(*) AS n_fields
FROM latest WHERE status IS NOT DISTINCT FROM 'processed' GROUP BY ALL"""
FAILED_FIELDS_SQL = """
SELECT run_date AS date, list_sort(list(field_id)) AS field_ids, count(*) AS n_failed,
       count(*) FILTER (WHERE error IS NULL) AS errors_unknown
FROM latest WHERE status IS DISTINCT FROM 'processed' GROUP BY run_date"""
TASK_ERROR_SUMMARY_SQL = """
SELECT coalesce(error, 'Unknown error') AS error, count(*) AS n, min(run_date) AS first_date,
       max(run_date) AS last_date
FROM latest WHERE status IS DISTINCT FROM 'processed' GROUP BY ALL"""
RETRIED_TASKS_SQL = """
SELECT run_date, field_id, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       arg_min(status, attempt) AS first_status, arg_max(status, attempt) AS final_status
FROM (SELECT DISTINCT * FROM task_results) GROUP BY ALL HAVING count(DISTINCT attempt) > 1"""
