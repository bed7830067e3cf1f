"""Field-day rows: the field x date grid, statuses and observed NDVI.

The grid is generated, not joined.  Scene statuses (per AOI) and zonal results
(per field) are first collapsed into one row per key and calendar month, and
joined to the fields at that grain.  The scenes of a month then explode into
field-days, which look up their zonal result among those of their month.  So no
shuffle ever moves fields x dates rows, only the final write does, and a
field-day costs the same in a range of one year and of twenty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fieldpulse.functions.dates import date_sequence
from fieldpulse.schemas import (CLOUDY, INELIGIBLE, MISSING_SCENE, OBSERVED, SCENE_CLOUDY,
                                SCENE_MISSING)

FIELD_COLUMNS = ["field_id", "aoi_id", "crop_type", "planting_date"]


def field_date_grid(fields: DataFrame, start, end) -> DataFrame:
    """Every field paired with every date of the range (fields x days rows)."""
    return fields.select(*FIELD_COLUMNS, F.explode(date_sequence(start, end)).alias("date"))


def classify(date: Column, planting_date: Column, scene_status: Column) -> Column:
    """Ordered status rule; the first match wins.

    Before planting: ineligible (the planting day itself is eligible and
    eligibility never ends).  Then a missing scene, then a cloudy one;
    otherwise the field-day is observed.
    """
    return (F.when(date < planting_date, F.lit(INELIGIBLE))
            .when(scene_status == SCENE_MISSING, F.lit(MISSING_SCENE))
            .when(scene_status == SCENE_CLOUDY, F.lit(CLOUDY))
            .otherwise(F.lit(OBSERVED)))


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def scene_months(lookup: DataFrame, *more: str) -> DataFrame:
    """One row per AOI and month: ``scenes`` lists the dates with their status
    (and the columns ``more``)."""
    return lookup.groupBy("aoi_id", _month()).agg(F.collect_list(F.struct("date", "scene_status", *more)).alias("scenes"))


def zonal_months(zonal: DataFrame) -> DataFrame:
    """One row per field and month: ``zonal`` maps each scene date to its statistics."""
    stats = F.struct("mean_ndvi", "n_pixels", "n_valid", "min_ndvi", "max_ndvi")
    return zonal.groupBy("field_id", _month()).agg(
        F.map_from_entries(F.collect_list(F.struct("date", stats))).alias("zonal"))


def field_day_candidates(fields: DataFrame, lookup: DataFrame, zonal: DataFrame) -> DataFrame:
    """Field-days of the given fields on every date of ``lookup``, with status and NDVI.

    Columns: field_id, aoi_id, crop_type, planting_date, date,
    scene_status, status, ndvi, covered (a zonal row exists), min_ndvi,
    max_ndvi.
    """
    months = (fields.select(*FIELD_COLUMNS).join(scene_months(lookup), "aoi_id")
              .join(zonal_months(zonal), ["field_id", "month"], "left"))
    days = (months.select(*FIELD_COLUMNS, "zonal", F.explode("scenes").alias("scene"))
            .select(*FIELD_COLUMNS, "scene.*", F.when(F.col("zonal").isNotNull(), F.col("zonal")[F.col("scene.date")]).alias("_z")))
    status = classify(F.col("date"), F.col("planting_date"), F.col("scene_status"))
    observed = status == OBSERVED
    return days.select(
        "field_id", "aoi_id", "crop_type", "planting_date", "date", "scene_status",
        status.alias("status"),
        F.when(observed, F.col("_z.mean_ndvi")).alias("ndvi"),
        F.col("_z").isNotNull().alias("covered"),
        F.col("_z.min_ndvi").alias("min_ndvi"),
        F.col("_z.max_ndvi").alias("max_ndvi"),
    )


def field_day_statuses(fields: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(field_id, date, status)`` of the given fields; needs no pixels."""
    days = (fields.select(*FIELD_COLUMNS).join(scene_months(lookup), "aoi_id")
            .select("field_id", "planting_date", F.explode("scenes").alias("scene")).select("field_id", "planting_date", "scene.*"))
    return days.select("field_id", "date", classify(F.col("date"), F.col("planting_date"), F.col("scene_status")).alias("status"))


def eligible_fields(fields: DataFrame, start, end) -> DataFrame:
    """Fields planted on or before each date, with the crop age in days."""
    grid = field_date_grid(fields, start, end).where(F.col("planting_date") <= F.col("date"))
    return grid.select("field_id", "date", "crop_type",
                       F.datediff("date", "planting_date").alias("days_since_planting"))


def days_since_planting(fields: DataFrame, start, end) -> DataFrame:
    """Crop age per field and date: 0 on the planting day, negative before."""
    grid = field_date_grid(fields, start, end)
    return grid.select("field_id", "date", F.datediff("date", "planting_date").alias("days"))
