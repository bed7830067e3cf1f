"""Rollups over the field-day product (``field_id, date, status, ndvi,
crop_type, planting_date``).

All are hash aggregations with partial aggregation before the shuffle, so
skewed dates, statuses or crops cost no more than even ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fieldpulse.schemas import INELIGIBLE, OBSERVED
from fieldpulse.session import checkpointed


def round_half_away(x: Column, places: int = 4) -> Column:
    """``x`` scaled by 10**places, rounded half away from zero, scaled back."""
    scale = float(10 ** places)
    return F.round(x * scale) / scale


def observed(product: DataFrame) -> DataFrame:
    return product.where(F.col("status") == OBSERVED)


def daily_status_rollup(product: DataFrame, rounded: bool = True) -> DataFrame:
    """Field-day count and mean NDVI per date and status, by date then status."""
    agg = product.groupBy("date", "status").agg(
        F.count(F.lit(1)).alias("field_days"), F.avg("ndvi").alias("mean_ndvi"))
    mean = round_half_away(F.col("mean_ndvi")) if rounded else F.col("mean_ndvi")
    return agg.select("date", "status", "field_days", mean.alias("mean_ndvi")).orderBy("date", "status")


def field_ndvi_ranking(product: DataFrame) -> DataFrame:
    """Observed days and mean NDVI per field, highest mean first."""
    agg = observed(product).groupBy("field_id", "crop_type").agg(
        F.count(F.lit(1)).alias("observed_days"), F.avg("ndvi").alias("mean_ndvi"))
    return agg.orderBy(F.desc("mean_ndvi"), "field_id")


def status_counts(product: DataFrame) -> DataFrame:
    return (product.groupBy("status").agg(F.count(F.lit(1)).alias("n")).orderBy("status"))


def crop_status_rollup(product: DataFrame) -> DataFrame:
    return product.groupBy("crop_type", "date", "status").agg(
        F.count(F.lit(1)).alias("field_days"), F.avg("ndvi").alias("mean_ndvi"))


def product_row_count(product: DataFrame) -> DataFrame:
    return product.agg(F.count(F.lit(1)).alias("n_rows"))


def crop_ndvi_curve(product: DataFrame) -> DataFrame:
    """Mean observed NDVI per crop and week of crop age."""
    obs = observed(product).withColumn(
        "age_week", F.floor(F.datediff("date", "planting_date") / 7).cast("int"))
    return obs.groupBy("crop_type", "age_week").agg(
        F.count(F.lit(1)).alias("n_field_days"),
        F.count_distinct("field_id").alias("n_fields"),
        F.avg("ndvi").alias("mean_ndvi"))


def crop_ndvi_anomalies(product: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Observed field-days whose NDVI lies more than ``deviations`` standard
    deviations below the mean of their peers: all observed field-days of the
    same crop and week of crop age.

    Peers are added up first and joined back (a row per crop and week), so a
    common crop is never gathered in one task.
    """
    obs = checkpointed(observed(product).select(
        "field_id", "date", "crop_type", "ndvi",
        F.floor(F.datediff("date", "planting_date") / 7).cast("int").alias("age_week")))
    peers = obs.groupBy("crop_type", "age_week").agg(
        F.count(F.lit(1)).alias("n_peers"), F.avg("ndvi").alias("peer_mean"),
        F.stddev_pop("ndvi").alias("peer_std"), (F.min("ndvi") < F.max("ndvi")).alias("differ"))
    z = F.try_divide(F.col("ndvi") - F.col("peer_mean"), F.col("peer_std"))
    return (obs.join(peers.where("differ"), ["crop_type", "age_week"]).withColumn("z_score", z)
            .where(F.col("z_score") < -deviations)
            .select("field_id", "date", "crop_type", "age_week", "ndvi", "n_peers", "peer_mean", "peer_std", "z_score"))


def approx_ndvi_quantiles(product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of observed NDVI per crop and
    month.  ``percentile_approx`` keeps a bounded sketch per group (rank error
    about n / accuracy), so a large group never gathers its values."""
    obs = observed(product).withColumn("month", F.trunc("date", "month"))
    q = F.percentile_approx("ndvi", [0.1, 0.5, 0.9], accuracy)
    agg = obs.groupBy("crop_type", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("crop_type", "month", "n", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_observed_fields(product_with_aoi: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct observed fields per AOI and date."""
    obs = observed(product_with_aoi)
    return obs.groupBy("aoi_id", "date").agg(
        F.approx_count_distinct("field_id", rsd).alias("n_fields"))


def weekly_field_ndvi(product: DataFrame) -> DataFrame:
    """Observed days and NDVI statistics per field and ISO week (from Monday)."""
    obs = observed(product).withColumn("week_start", F.trunc("date", "week"))
    return obs.groupBy("field_id", "week_start").agg(
        F.count(F.lit(1)).alias("observed_days"), F.avg("ndvi").alias("mean_ndvi"),
        F.min("ndvi").alias("min_ndvi"), F.max("ndvi").alias("max_ndvi"))


def field_ndvi_season_summary(product: DataFrame) -> DataFrame:
    """One row per field of the product: eligible and observed days, the
    observed share of eligible days, the first and last observed date and
    the range and mean of the observed NDVI (NULL when never observed).

    Only algebraic aggregates, so each task combines its rows before the
    shuffle and one field with many rows costs no more than others.
    """
    obs = F.col("status") == OBSERVED
    eligible = F.col("status") != INELIGIBLE
    out = product.groupBy("field_id", "crop_type").agg(
        F.count_if(eligible).alias("eligible_days"),
        F.count_if(obs).alias("observed_days"),
        F.min(F.when(obs, F.col("date"))).alias("first_observed"),
        F.max(F.when(obs, F.col("date"))).alias("last_observed"),
        F.min(F.when(obs, F.col("ndvi"))).alias("min_ndvi"),
        F.max(F.when(obs, F.col("ndvi"))).alias("max_ndvi"),
        F.avg(F.when(obs, F.col("ndvi"))).alias("mean_ndvi"))
    share = F.when(F.col("eligible_days") > 0, F.col("observed_days") / F.col("eligible_days"))
    return out.select("field_id", "crop_type", "eligible_days", "observed_days",
                      share.alias("observed_share"), "first_observed", "last_observed",
                      "min_ndvi", "max_ndvi", "mean_ndvi")


# Reference SQL (DuckDB) over the ``product`` CTE of a build.
DAILY_STATUS_ROLLUP_SQL = """
SELECT date, status, count(*) AS field_days, round(avg(ndvi) * 10000) / 10000 AS mean_ndvi
FROM product GROUP BY ALL ORDER BY date, status"""
FIELD_NDVI_RANKING_SQL = """
SELECT field_id, crop_type, count(*) AS observed_days, avg(ndvi) AS mean_ndvi
FROM product WHERE status = 'observed' GROUP BY ALL ORDER BY mean_ndvi DESC, field_id"""
STATUS_COUNTS_SQL = "SELECT status, count(*) AS n FROM product GROUP BY status ORDER BY status"
CROP_STATUS_ROLLUP_SQL = """
SELECT crop_type, date, status, count(*) AS field_days, avg(ndvi) AS mean_ndvi FROM product GROUP BY ALL"""
PRODUCT_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM product"
CROP_NDVI_CURVE_SQL = """
SELECT crop_type, CAST(floor((date - planting_date) / 7) AS INTEGER) AS age_week,
       count(*) AS n_field_days, count(DISTINCT field_id) AS n_fields, avg(ndvi) AS mean_ndvi
FROM product WHERE status = 'observed' GROUP BY ALL"""
CROP_NDVI_ANOMALIES_SQL = """
SELECT field_id, date, crop_type, age_week, ndvi, n_peers, peer_mean, peer_std,
       (ndvi - peer_mean) / peer_std AS z_score
FROM (SELECT *, count(*) OVER p AS n_peers, avg(ndvi) OVER p AS peer_mean, stddev_pop(ndvi) OVER p AS peer_std,
             min(ndvi) OVER p AS lo, max(ndvi) OVER p AS hi
      FROM (SELECT *, CAST(floor((date - planting_date) / 7) AS INTEGER) AS age_week
            FROM product WHERE status = 'observed')
      WINDOW p AS (PARTITION BY crop_type, age_week))
WHERE lo < hi AND ndvi < peer_mean - 2 * peer_std"""
GROWING_SEASON_METRICS_SQL = """
WITH o AS (
  SELECT *, lead(date) OVER w AS d2, lead(ndvi) OVER w AS n2, min(ndvi) OVER f AS lo, max(ndvi) OVER f AS hi
  FROM product WHERE status = 'observed' WINDOW w AS (PARTITION BY field_id ORDER BY date), f AS (PARTITION BY field_id)
), curve AS (
  SELECT field_id, crop_type, (lo + hi) / 2 AS half_level, k, date + CAST(k AS INTEGER) AS day,
         CASE WHEN k = 0 THEN ndvi ELSE ndvi + (n2 - ndvi) * k / (d2 - date) END AS v
  FROM o, LATERAL (SELECT unnest(range(coalesce(d2 - date, 1))) AS k)
), seasons AS (
  SELECT field_id, crop_type, half_level, count(*) FILTER (WHERE k = 0) AS observed_days,
         min(day) FILTER (WHERE v >= half_level - 1e-9) AS up, max(day) FILTER (WHERE v >= half_level - 1e-9) AS down
  FROM curve GROUP BY ALL
)
SELECT s.field_id, s.crop_type, observed_days, s.half_level, up AS greenup_date, down AS fade_date,
       CAST(down - up AS INTEGER) AS season_days,
       (SELECT sum(v) FROM curve c WHERE c.field_id = s.field_id AND c.day BETWEEN s.up AND s.down) AS ndvi_sum
FROM seasons s"""
WEEKLY_FIELD_NDVI_SQL = """
SELECT field_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS observed_days,
       avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi, max(ndvi) AS max_ndvi
FROM product WHERE status = 'observed' GROUP BY ALL"""
NDVI_CHANGE_SQL = """
SELECT field_id, date, ndvi, prev_date, prev_ndvi, ndvi - prev_ndvi AS delta,
       CAST(date - prev_date AS INTEGER) AS days_between
FROM (SELECT field_id, date, ndvi,
             lag(date) OVER (PARTITION BY field_id ORDER BY date) AS prev_date,
             lag(ndvi) OVER (PARTITION BY field_id ORDER BY date) AS prev_ndvi
      FROM product WHERE status = 'observed')"""
PEAK_NDVI_DATE_SQL = """
SELECT field_id, crop_type, min(date) FILTER (WHERE ndvi = peak) AS peak_date, max(peak) AS peak_ndvi,
       count(*) AS observed_days
FROM (SELECT *, max(ndvi) OVER (PARTITION BY field_id) AS peak FROM product WHERE status = 'observed')
GROUP BY field_id, crop_type"""
LATEST_OBSERVATION_SQL = """
SELECT p.field_id, p.date, o.date AS last_observed_date, o.ndvi AS last_ndvi,
       CAST(p.date - o.date AS INTEGER) AS age_days
FROM product p
LEFT JOIN LATERAL (SELECT q.date, q.ndvi FROM product q
                   WHERE q.field_id = p.field_id AND q.status = 'observed' AND q.date <= p.date
                   ORDER BY q.date DESC LIMIT 1) o ON true"""
OBSERVATION_GAPS_SQL = """
WITH e AS (
  SELECT field_id, date, status,
         sum(CASE WHEN status = 'observed' THEN 1 ELSE 0 END)
           OVER (PARTITION BY field_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM product WHERE status <> 'ineligible'
), g AS (
  SELECT field_id, run, count(*) AS len, min(date) AS start FROM e WHERE status <> 'observed' GROUP BY ALL
), best AS (
  SELECT field_id, len, start FROM (
    SELECT *, row_number() OVER (PARTITION BY field_id ORDER BY len DESC, start) AS rn FROM g) WHERE rn = 1
)
SELECT t.field_id, t.eligible_days, t.observed_days, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_gap,
       b.start AS gap_start
FROM (SELECT field_id, count(*) AS eligible_days, count(*) FILTER (WHERE status = 'observed') AS observed_days
      FROM e GROUP BY field_id) t
LEFT JOIN best b ON b.field_id = t.field_id"""
FIELD_NDVI_SEASON_SUMMARY_SQL = """
SELECT field_id, crop_type,
       count(*) FILTER (WHERE status <> 'ineligible') AS eligible_days,
       count(*) FILTER (WHERE status = 'observed') AS observed_days,
       CASE WHEN count(*) FILTER (WHERE status <> 'ineligible') > 0
            THEN (count(*) FILTER (WHERE status = 'observed'))::DOUBLE
                 / count(*) FILTER (WHERE status <> 'ineligible') END AS observed_share,
       min(date) FILTER (WHERE status = 'observed') AS first_observed,
       max(date) FILTER (WHERE status = 'observed') AS last_observed,
       min(ndvi) FILTER (WHERE status = 'observed') AS min_ndvi,
       max(ndvi) FILTER (WHERE status = 'observed') AS max_ndvi,
       avg(ndvi) FILTER (WHERE status = 'observed') AS mean_ndvi
FROM product GROUP BY field_id, crop_type"""
