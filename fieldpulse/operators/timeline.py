"""Per-field time-series queries over the field-day product.

Each uses a window partitioned by ``field_id`` and ordered by date; a
partition holds one field's days, bounded by the length of the range, so
the largest window group stays small however many fields there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fieldpulse.operators.rollups import observed
from fieldpulse.schemas import INELIGIBLE, OBSERVED


def _by_field():
    return Window.partitionBy("field_id").orderBy("date")


def ndvi_change(product: DataFrame) -> DataFrame:
    """Change in NDVI since the field's previous observed day."""
    obs = observed(product).select("field_id", "date", "ndvi")
    w = _by_field()
    out = (obs.withColumn("prev_date", F.lag("date").over(w))
           .withColumn("prev_ndvi", F.lag("ndvi").over(w)))
    return out.select("field_id", "date", "ndvi", "prev_date", "prev_ndvi",
                      (F.col("ndvi") - F.col("prev_ndvi")).alias("delta"),
                      F.datediff("date", "prev_date").alias("days_between"))


def growing_season_metrics(product: DataFrame) -> DataFrame:
    """When each field turned green and faded, from its daily NDVI curve.

    The curve joins the observed days by straight lines.  A field is green from
    the first to the last day that reaches ``half_level``, the middle between
    its lowest and highest observed NDVI; ``ndvi_sum`` adds the curve over
    these days.  A value less than 1e-9 below the level counts as reaching it.
    """
    w, whole = _by_field(), Window.partitionBy("field_id")
    obs = observed(product).select(
        "field_id", "crop_type", "date", "ndvi",
        F.lead("date").over(w).alias("next_date"), F.lead("ndvi").over(w).alias("next_ndvi"),
        ((F.min("ndvi").over(whole) + F.max("ndvi").over(whole)) / 2).alias("half_level"))
    gap = F.coalesce(F.datediff("next_date", "date"), F.lit(1))
    days = obs.select("*", gap.alias("gap"), F.explode(F.sequence(F.lit(0), gap - 1)).alias("k"))
    value = F.when(F.col("k") == 0, F.col("ndvi")).otherwise(
        F.col("ndvi") + (F.col("next_ndvi") - F.col("ndvi")) * F.col("k") / F.col("gap"))
    curve = days.withColumn("day", F.date_add("date", F.col("k"))).withColumn("value", value)
    green = F.when(F.col("value") >= F.col("half_level") - 1e-9, F.col("day"))
    # One field's curve has at most one entry per day of the range.
    fields = curve.groupBy("field_id", "crop_type", "half_level").agg(
        F.count_if(F.col("k") == 0).alias("observed_days"),
        F.min(green).alias("greenup_date"), F.max(green).alias("fade_date"),
        F.array_sort(F.collect_list(F.struct("day", "value"))).alias("curve"))
    season = F.filter("curve", lambda d: d["day"].between(F.col("greenup_date"), F.col("fade_date")))
    return fields.select(
        "field_id", "crop_type", "observed_days", "half_level", "greenup_date", "fade_date",
        F.datediff("fade_date", "greenup_date").alias("season_days"),
        F.aggregate(season, F.lit(0.0), lambda total, d: total + d["value"]).alias("ndvi_sum"))


def peak_ndvi_date(product: DataFrame) -> DataFrame:
    """Highest observed NDVI per field and the earliest date reaching it."""
    obs = observed(product)
    # The smallest (-ndvi, date) is the highest NDVI on its earliest date.
    key = F.struct((-F.col("ndvi")).alias("neg"), F.col("date").alias("date"))
    agg = obs.groupBy("field_id", "crop_type").agg(
        F.min(key).alias("k"), F.count(F.lit(1)).alias("observed_days"))
    return agg.select("field_id", "crop_type", F.col("k.date").alias("peak_date"),
                      (-F.col("k.neg")).alias("peak_ndvi"), "observed_days")


def observation_gaps(product: DataFrame) -> DataFrame:
    """Longest run of consecutive eligible days without an observation.

    Gaps and islands: a running count of observed days numbers the runs of
    unobserved days between them; each run is then one group.
    """
    eligible = product.where(F.col("status") != INELIGIBLE).select("field_id", "date", "status")
    is_obs = (F.col("status") == OBSERVED).cast("int")
    runs = (eligible.withColumn("is_obs", is_obs)
            .withColumn("run", F.sum("is_obs").over(
                _by_field().rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    gaps = (runs.where(F.col("is_obs") == 0).groupBy("field_id", "run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start")))
    # Longest gap first, then the earliest.
    longest = gaps.groupBy("field_id").agg(
        F.max(F.struct("length", F.datediff(F.lit("9999-12-31").cast("date"), "start").alias("rev"),
                       "start")).alias("g"))
    totals = eligible.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("eligible_days"),
        F.count_if(F.col("status") == OBSERVED).alias("observed_days"))
    out = totals.join(longest, "field_id", "left")
    return out.select("field_id", "eligible_days", "observed_days",
                      F.coalesce(F.col("g.length").cast("int"), F.lit(0)).alias("longest_gap"),
                      F.col("g.start").alias("gap_start"))


def latest_observation(product: DataFrame) -> DataFrame:
    """Each field-day with the field's latest observation on or before it."""
    w = _by_field().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    obs = F.when(F.col("status") == OBSERVED, F.struct(F.col("date").alias("d"), F.col("ndvi").alias("v")))
    out = product.select("field_id", "date", F.last(obs, ignorenulls=True).over(w).alias("last"))
    return out.select("field_id", "date", F.col("last.d").alias("last_observed_date"),
                      F.col("last.v").alias("last_ndvi"),
                      F.datediff("date", "last.d").alias("age_days"))
