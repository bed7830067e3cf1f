"""The field-day build of one date range as a set of lazy DataFrames.

``FieldDayPlan`` names every intermediate result of a build: the resolved
scenes, the fields passing the field checks, their masks, the zonal
statistics, the candidate field-days, the rejected AOIs with reasons and
the final product.  Queries read the piece they need; Spark only runs what
a query asks for.  Nothing here writes.

Validation follows the product rules: an AOI is rejected when any of its
in-range scenes has an unknown status or unusable band values, when its
field master has a bad row, a repeated id or no row at all, and - if it
passes all of that - when an observed field-day has no landed pixel inside
its polygon.  Rejected AOIs contribute no product rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.dates import check_range, date_sequence
from fieldpulse.operators.field_days import field_day_candidates
from fieldpulse.operators.mask import polygon_mask_of
from fieldpulse.operators.scenes import known_status, scene_band_defaults, scene_lookup
from fieldpulse.operators.zonal import field_pixels, zonal_ndvi_of
from fieldpulse.schemas import (BAD_BAND, BAD_SCENE_STATUS, FIELD_DAYS_COLUMNS, OBSERVED,
                                UNCOVERED_FIELD)
from fieldpulse.session import broadcast_if_small, checkpointed
from fieldpulse.sources.fields import field_check_rejections, valid_fields
from fieldpulse.sources.tables import Inputs

REJECTION_COLUMNS = ["aoi_id", "reason", "n_items"]


class FieldDayPlan:
    """Lazy DataFrames of one build over ``[start, end]``."""

    def __init__(self, inputs: Inputs, start, end, fields: DataFrame | None = None,
                 mask: DataFrame | None = None, zonal: DataFrame | None = None, dates: list | None = None):
        """``fields``, ``mask`` and ``zonal`` may be passed in when already
        built: none depends on the catalog.  ``zonal`` must cover the range.
        With ``dates``, scenes and field-days are those of these dates alone."""
        self.start, self.end = check_range(start, end)
        self.inputs, self.dates = inputs, dates
        if fields is not None:
            self.fields = fields
        if mask is not None:
            self.mask = mask
        if zonal is not None:
            self.zonal = zonal

    # --- scenes -----------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        scenes = scene_lookup(self.inputs.aois, self.inputs.scene_catalog, self.start, self.end)
        return scenes if self.dates is None else scenes.where(F.col("date").isin(self.dates))

    @cached_property
    def scene_rejections(self) -> DataFrame:
        lookup = self.lookup
        bad_status = (lookup.where(~known_status(F.col("scene_status")))
                      .groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_items"))
                      .select("aoi_id", F.lit(BAD_SCENE_STATUS).alias("reason"), "n_items"))
        bad_band = (scene_band_defaults(lookup).where(~F.col("valid"))
                    .groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_items"))
                    .select("aoi_id", F.lit(BAD_BAND).alias("reason"), "n_items"))
        return bad_status.unionByName(bad_band)

    # --- fields and masks -------------------------------------------------
    @cached_property
    def field_rejections(self) -> DataFrame:
        return field_check_rejections(self.inputs.aois, self.inputs.field_features)

    @cached_property
    def fields(self) -> DataFrame:
        """Typed fields of the AOIs passing the field checks, with their grid
        (checkpointed: every later step starts from them)."""
        return checkpointed(valid_fields(self.inputs.aois, self.inputs.field_features))

    @cached_property
    def mask(self) -> DataFrame:
        """Mask rows of the fields (checkpointed, so its exact size is known)."""
        return checkpointed(polygon_mask_of(self.fields))

    @cached_property
    def zonal(self) -> DataFrame:
        """Zonal NDVI statistics over the range (all fields passing the field
        checks).  The mask is broadcast only when its size is within the
        broadcast bound; otherwise both sides meet in a shuffle join on the
        pixel key."""
        px = field_pixels(broadcast_if_small(self.mask), self.inputs.scene_pixels,
                          self.start, self.end)
        return checkpointed(zonal_ndvi_of(px))

    # --- field-days -------------------------------------------------------
    @cached_property
    def scene_valid_fields(self) -> DataFrame:
        """Fields of AOIs passing both the field and the scene checks."""
        bad = self.scene_rejections.select("aoi_id")
        return self.fields.join(bad, "aoi_id", "left_anti")

    @cached_property
    def candidates(self) -> DataFrame:
        """Field-days of every AOI passing the field and scene checks."""
        return field_day_candidates(self.scene_valid_fields, self.lookup, self.zonal)

    @cached_property
    def uncovered(self) -> DataFrame:
        """Observed candidate field-days without a zonal row."""
        return self.candidates.where((F.col("status") == OBSERVED) & ~F.col("covered"))

    @cached_property
    def uncovered_rejections(self) -> DataFrame:
        return (self.uncovered.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_items"))
                .select("aoi_id", F.lit(UNCOVERED_FIELD).alias("reason"), "n_items"))

    @cached_property
    def rejections(self) -> DataFrame:
        """``(aoi_id, reason, n_items)`` for every rejected AOI and reason."""
        return (self.scene_rejections.unionByName(self.field_rejections)
                .unionByName(self.uncovered_rejections)
                .select(*REJECTION_COLUMNS))

    @cached_property
    def rejected_field_days(self) -> DataFrame:
        """Field-days the build leaves out because their AOI was rejected:
        ``(aoi_id, field_id, date, reasons)``, one row per distinct field id
        of a rejected AOI's master and date of the range, with the AOI's
        sorted reasons.  The rows are generated per field, after the small
        per-AOI reason lists are joined at field grain."""
        reasons = self.rejections.groupBy("aoi_id").agg(
            F.array_sort(F.collect_set("reason")).alias("reasons"))
        fields = (self.inputs.field_features.select("aoi_id", "field_id").distinct()
                  .join(self.inputs.aois.select("aoi_id"), "aoi_id", "left_semi")
                  .join(reasons, "aoi_id"))
        days = fields.select("aoi_id", "field_id", "reasons",
                             F.explode(date_sequence(self.start, self.end)).alias("date"))
        return days.select("aoi_id", "field_id", "date", "reasons")

    def product_of(self, candidates: DataFrame) -> DataFrame:
        """The product rows of candidates whose AOI has no uncovered field-day."""
        bad = (candidates.where((F.col("status") == OBSERVED) & ~F.col("covered"))
               .select("aoi_id").distinct())
        return candidates.join(bad, "aoi_id", "left_anti")

    @cached_property
    def product_with_aoi(self) -> DataFrame:
        """Product rows plus ``aoi_id`` (and the helper columns)."""
        return self.product_of(self.candidates)

    @cached_property
    def product(self) -> DataFrame:
        """The field-day product: one row per field per date of the range."""
        return self.product_with_aoi.select(*FIELD_DAYS_COLUMNS)

    def materialize(self) -> "FieldDayPlan":
        """Checkpoint the candidate field-days, so validation and every write
        read one computed copy."""
        self.candidates = checkpointed(self.candidates)
        return self

    # --- validation per date ------------------------------------------------
    @cached_property
    def daily_candidates(self) -> DataFrame:
        """Field-days of every AOI passing the field checks, scene checks not
        yet applied (they are applied per date)."""
        return field_day_candidates(self.fields, self.lookup, self.zonal)

    @cached_property
    def daily_rejections(self) -> DataFrame:
        """``(aoi_id, date)`` pairs that fail when each date is validated on
        its own, as a daily run does: an unknown status or unusable bands on
        that date, or an observed field-day of that date without pixels."""
        lookup = self.lookup
        bad_scene = lookup.where(
            ~known_status(F.col("scene_status"))
            | (F.col("scene_status").isin("present", "cloudy")
               & ~F.coalesce(F.col("red").between(0, 65535) & F.col("nir").between(0, 65535),
                             F.lit(False))))
        uncovered = self.daily_candidates.where((F.col("status") == OBSERVED) & ~F.col("covered"))
        return (bad_scene.select("aoi_id", "date")
                .unionByName(uncovered.select("aoi_id", "date")).distinct())

    @cached_property
    def daily_product_with_aoi(self) -> DataFrame:
        """Product rows with each date validated on its own."""
        return self.daily_candidates.join(self.daily_rejections, ["aoi_id", "date"], "left_anti")


# Reference SQL (DuckDB) of a build over the range in ``params``.  CTEs:
# scene_rej, cand, cand_z, unc_rej, rejections, product (needs lookup,
# vfields, field_rej and zonal).
FIELD_DAYS_CTE = """
scene_rej AS (
  SELECT aoi_id, 'bad_scene_status' AS reason, count(*) AS n_items FROM lookup
  WHERE scene_status IS NULL OR scene_status NOT IN ('present', 'cloudy', 'missing') GROUP BY aoi_id
  UNION ALL
  SELECT aoi_id, 'bad_band', count(*) FROM lookup
  WHERE scene_status IN ('present', 'cloudy')
    AND NOT coalesce(red BETWEEN 0 AND 65535 AND nir BETWEEN 0 AND 65535, false)
  GROUP BY aoi_id
),
cand AS (
  SELECT v.field_id, v.aoi_id, v.crop_type, v.planting_date, l.date, l.scene_status,
    CASE WHEN l.date < v.planting_date THEN 'ineligible'
         WHEN l.scene_status = 'missing' THEN 'missing-scene'
         WHEN l.scene_status = 'cloudy' THEN 'cloudy'
         ELSE 'observed' END AS status
  FROM vfields v JOIN lookup l ON l.aoi_id = v.aoi_id
  WHERE v.aoi_id NOT IN (SELECT aoi_id FROM scene_rej)
),
cand_z AS (
  SELECT c.*, z.mean_ndvi, z.field_id IS NOT NULL AS covered
  FROM cand c LEFT JOIN zonal z ON z.field_id = c.field_id AND z.date = c.date
),
unc_rej AS (
  SELECT aoi_id, 'uncovered_field' AS reason, count(*) AS n_items FROM cand_z
  WHERE status = 'observed' AND NOT covered GROUP BY aoi_id
),
rejections AS (
  SELECT * FROM scene_rej UNION ALL SELECT * FROM field_rej UNION ALL SELECT * FROM unc_rej
),
product AS (
  SELECT field_id, date, status, CASE WHEN status = 'observed' THEN mean_ndvi END AS ndvi,
         crop_type, planting_date, aoi_id
  FROM cand_z WHERE aoi_id NOT IN (SELECT aoi_id FROM unc_rej)
)"""

AOI_RUN_REJECTIONS_SQL = "SELECT aoi_id, reason, n_items FROM rejections"
FIELD_DAYS_BACKFILL_SQL = """
SELECT field_id, date, status, ndvi, crop_type, planting_date FROM product"""
FIELD_DAY_STATUS_SQL = "SELECT field_id, date, status FROM cand"
OBSERVED_NDVI_SQL = """
SELECT field_id, date, status, CASE WHEN status = 'observed' THEN mean_ndvi END AS ndvi FROM cand_z"""
UNCOVERED_FIELDS_SQL = """
SELECT c.aoi_id, c.field_id, c.date,
       CASE WHEN c.field_id IN (SELECT field_id FROM mask) THEN 'no_raster' ELSE 'no_pixels' END AS reason
FROM cand_z c WHERE c.status = 'observed' AND NOT c.covered"""
FIELD_DATE_GRID_SQL = "SELECT v.field_id, d.date FROM vfields v CROSS JOIN days d"
ELIGIBLE_FIELDS_SQL = """
SELECT v.field_id, d.date, v.crop_type, CAST(d.date - v.planting_date AS INTEGER) AS days_since_planting
FROM vfields v CROSS JOIN days d WHERE v.planting_date <= d.date"""
DAYS_SINCE_PLANTING_SQL = """
SELECT v.field_id, d.date, CAST(d.date - v.planting_date AS INTEGER) AS days
FROM vfields v CROSS JOIN days d"""
MULTI_AOI_BACKFILL_SUMMARY_SQL = """
SELECT a.aoi_id,
  CASE WHEN a.aoi_id IN (SELECT aoi_id FROM rejections) THEN 'rejected' ELSE 'built' END AS outcome,
  (SELECT count(*) FROM vfields v WHERE v.aoi_id = a.aoi_id) AS n_fields,
  (SELECT count(*) FROM product p WHERE p.aoi_id = a.aoi_id) AS n_rows,
  (SELECT count(*) FROM product p WHERE p.aoi_id = a.aoi_id AND p.status = 'observed') AS n_observed
FROM aois a"""
REJECTED_FIELD_DAYS_SQL = """
SELECT f.aoi_id, f.field_id, d.date, r.reasons
FROM (SELECT DISTINCT aoi_id, field_id FROM field_features
      WHERE aoi_id IN (SELECT aoi_id FROM aois)) f
JOIN (SELECT aoi_id, list_sort(list(DISTINCT reason)) AS reasons FROM rejections GROUP BY aoi_id) r
  ON r.aoi_id = f.aoi_id
CROSS JOIN days d"""
FIELD_RESULTS_SQL = """
SELECT c.field_id, c.date, c.crop_type, CAST(c.date - c.planting_date AS INTEGER) AS days_since_planting,
       CASE WHEN c.status = 'observed' AND c.covered THEN 'processed' ELSE 'failed' END AS status,
       CASE WHEN c.status = 'observed' AND c.covered THEN NULL
            WHEN c.status = 'observed' THEN 'no pixels' ELSE c.status END AS error,
       CASE WHEN c.status = 'observed' AND c.covered THEN c.mean_ndvi END AS ndvi_mean,
       CASE WHEN c.status = 'observed' AND c.covered THEN s.lo END AS ndvi_min,
       CASE WHEN c.status = 'observed' AND c.covered THEN s.hi END AS ndvi_max
FROM cand_z c LEFT JOIN (
  SELECT m.field_id, u.scene_date AS date,
         min(CASE WHEN u.b04 + u.b08 <> 0 THEN (u.b08 - u.b04)::DOUBLE / (u.b08 + u.b04) END) AS lo,
         max(CASE WHEN u.b04 + u.b08 <> 0 THEN (u.b08 - u.b04)::DOUBLE / (u.b08 + u.b04) END) AS hi
  FROM mask m JOIN upix u ON u.aoi_id = m.aoi_id AND u.px_row = m.px_row AND u.px_col = m.px_col
  GROUP BY ALL
) s ON s.field_id = c.field_id AND s.date = c.date
WHERE c.date >= c.planting_date"""
