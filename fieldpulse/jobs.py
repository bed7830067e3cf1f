"""Named queries: one function per query taking ``(spark, tables_dir)``.

Each reads the monitoring tables of ``tables_dir`` and returns a lazy
DataFrame; date-range queries default to the growing season
(``SEASON_START`` to ``SEASON_END``).  Queries that must write (sinks,
backfills, streams) put their files in ``out_root`` when given, else in a
fresh run folder below the session's shared checkpoint folder, and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldpulse.operators import mask as mask_ops
from fieldpulse.operators import coverage, curves, rollups, scenes, tasks, timeline
from fieldpulse.operators.field_days import days_since_planting as _days_since_planting
from fieldpulse.operators.field_days import eligible_fields as _eligible_fields
from fieldpulse.operators.field_days import field_date_grid as _field_date_grid
from fieldpulse.operators.field_days import field_day_statuses
from fieldpulse.operators.matching import MIN_SHARE
from fieldpulse.operators.matching import matching_fields as _matching_fields
from fieldpulse.operators.patches import MIN_GAP
from fieldpulse.operators.patches import weak_patches as _weak_patches
from fieldpulse.operators.zonal import field_pixels
from fieldpulse.operators.zonal import within_field_variation as _within_field_variation
from fieldpulse.operators.zonal import zonal_band_stats as _zonal_band_stats
from fieldpulse.operators.zonal import zonal_ndvi as _zonal_ndvi
from fieldpulse.plans.field_day_plan import FieldDayPlan
from fieldpulse.schemas import OBSERVED
from fieldpulse.sources import aois as aoi_src
from fieldpulse.sources import fields as field_src
from fieldpulse.sources import files as file_src
from fieldpulse.sources import pixels as pixel_src
from fieldpulse.sources.catalog import scene_catalog_scan as _scene_catalog_scan
from fieldpulse.plans import backfill as runs
from fieldpulse.plans.file_build import build_from_files
from fieldpulse.session import broadcast_if_small, checkpointed, scratch_folder
from fieldpulse.sinks import writers
from fieldpulse.sources.product import product_scan as _product_scan
from fieldpulse.sources.tables import load_inputs, read_files
from fieldpulse.functions.dates import range_days, strict_date

# The growing season the monitoring tables cover.
SEASON_START = dt.date(2024, 3, 1)
SEASON_END = dt.date(2024, 10, 31)
# Default build time for the late-delivery queries: mid-season, so that
# later catalog deliveries exist to act on.
DEFAULT_BUILT_AT = "2024-07-01 00:00:00"
# Default tile edge in degrees for tile listings (an exact binary fraction).
DEFAULT_TILE_SIZE = 1.0 / 2048.0
# Default date of a single-date run: mid-season.
DEFAULT_DAY = dt.date(2024, 6, 15)


def _out(spark, out_root, purpose):
    return out_root or scratch_folder(spark, purpose)


def plan(spark: SparkSession, root: str, start=SEASON_START, end=SEASON_END) -> FieldDayPlan:
    return FieldDayPlan(load_inputs(spark, root), start, end)


# --- sources ---------------------------------------------------------------

def aoi_scan(spark, root):
    return aoi_src.aoi_scan(load_inputs(spark, root).aois)


def pixel_grid(spark, root):
    return aoi_src.pixel_grid(load_inputs(spark, root).aois)


def field_master_scan(spark, root):
    i = load_inputs(spark, root)
    return field_src.field_master_scan(i.aois, i.field_features)


def field_master_validation(spark, root, out_root=None):
    """Bad field master rows, written whole to the quarantine, with their reason."""
    i = load_inputs(spark, root)
    bad = field_src.field_master_validation(i.aois, i.field_features)
    out = _out(spark, out_root, "quarantine")
    path = writers.write_quarantine(bad, out)
    return spark.read.parquet(path).select("field_id", "aoi_id", "reason", "row_count")


def scene_catalog_scan(spark, root):
    return _scene_catalog_scan(load_inputs(spark, root).scene_catalog).drop("received_at")


def raster_scan(spark, root):
    return pixel_src.raster_scan(load_inputs(spark, root).scene_pixels)


def pixel_ndvi(spark, root):
    return pixel_src.pixel_ndvi_table(load_inputs(spark, root).scene_pixels)


def iso_dates(spark, root):
    """Strict parsing of every date text the jobs read."""
    i = load_inputs(spark, root)
    texts = (i.scene_catalog.select(F.col("date_key").alias("text"))
             .unionByName(i.field_features.select(F.col("planting_date").alias("text")))
             .where(F.col("text").isNotNull()).distinct())
    parsed = strict_date(F.col("text"))
    out = texts.withColumn("parsed", parsed)
    canonical = F.date_format("parsed", "yyyy-MM-dd")
    return out.select("text", "parsed", canonical.alias("canonical"),
                      F.concat(F.lit("date="), canonical).alias("partition"))


# --- scenes ----------------------------------------------------------------

def scene_lookup(spark, root, start=SEASON_START, end=SEASON_END):
    return plan(spark, root, start, end).lookup


def invalid_scenes(spark, root, start=SEASON_START, end=SEASON_END):
    return scenes.invalid_scenes(plan(spark, root, start, end).lookup)


def scene_band_defaults(spark, root, start=SEASON_START, end=SEASON_END):
    return scenes.scene_band_defaults(plan(spark, root, start, end).lookup)


def aoi_scene_availability(spark, root, start=SEASON_START, end=SEASON_END):
    return scenes.aoi_scene_availability(plan(spark, root, start, end).lookup, start, end)


def cloud_cover_summary(spark, root, start=SEASON_START, end=SEASON_END):
    return scenes.cloud_cover_summary(plan(spark, root, start, end).lookup)


def scene_arrival_latency(spark, root):
    return scenes.scene_arrival_latency(load_inputs(spark, root).scene_catalog)


def catalog_redeliveries(spark, root):
    return scenes.catalog_redeliveries(load_inputs(spark, root).scene_catalog)


def dates_to_rerun(spark, root, start=SEASON_START, end=SEASON_END, built_at=DEFAULT_BUILT_AT):
    i = load_inputs(spark, root)
    return scenes.dates_to_rerun(i.aois, i.scene_catalog, start, end, built_at)


def aoi_scene_quality_trend(spark, root, start=SEASON_START, end=SEASON_END):
    return scenes.aoi_scene_quality_trend(plan(spark, root, start, end).lookup)


def monthly_ndvi_composite(spark, root, start=SEASON_START, end=SEASON_END):
    i = load_inputs(spark, root)
    return scenes.monthly_ndvi_composite(i.aois, i.scene_catalog, i.scene_pixels, start, end)


def ready_dates(spark, root, start=SEASON_START, end=SEASON_END):
    i = load_inputs(spark, root)
    return scenes.ready_dates(i.aois, i.scene_pixels, start, end)


def missing_rasters(spark, root, start=SEASON_START, end=SEASON_END):
    p = plan(spark, root, start, end)
    return scenes.missing_rasters(p.lookup, p.inputs.scene_pixels, start, end)


def orphan_rasters(spark, root):
    i = load_inputs(spark, root)
    return scenes.orphan_rasters(i.scene_catalog, i.scene_pixels)


def scene_ndvi_summary(spark, root):
    return scenes.scene_ndvi_summary(load_inputs(spark, root).scene_pixels)


def duplicate_pixel_rows(spark, root):
    return scenes.duplicate_pixel_rows(load_inputs(spark, root).scene_pixels)


def aoi_tiles(spark, root, start=SEASON_START, end=SEASON_END, tile_size=DEFAULT_TILE_SIZE):
    p = plan(spark, root, start, end)
    return scenes.aoi_tiles(p.inputs.aois, p.lookup, tile_size, range_days(start, end))


def ingestion_manifest(spark, root):
    i = load_inputs(spark, root)
    return scenes.ingestion_manifest(i.aois, i.scene_catalog, i.scene_pixels)


def scene_pixels(spark, root, start=SEASON_START, end=SEASON_END):
    """Constant stand-in rasters burnt from the catalog's band values."""
    p = plan(spark, root, start, end)
    return scenes.burn_scene_pixels(p.inputs.aois, p.lookup, range_days(start, end))


# --- masks and zonal statistics -------------------------------------------

def polygon_mask(spark, root):
    i = load_inputs(spark, root)
    return mask_ops.polygon_mask(i.aois, i.field_features)


def field_pixel_counts(spark, root):
    i = load_inputs(spark, root)
    return mask_ops.field_pixel_counts(i.aois, i.field_features)


def fields_without_pixels(spark, root):
    i = load_inputs(spark, root)
    return mask_ops.fields_without_pixels(i.aois, i.field_features)


def overlapping_fields(spark, root):
    i = load_inputs(spark, root)
    return mask_ops.overlapping_fields(i.aois, i.field_features)


def overlap_groups(spark, root):
    from fieldpulse.operators.components import overlap_groups as _groups
    return _groups(overlapping_fields(spark, root))


def aoi_field_coverage(spark, root):
    i = load_inputs(spark, root)
    return mask_ops.aoi_field_coverage(i.aois, i.field_features)


def _checked_mask(spark, root):
    """The mask of every field passing the field checks, checkpointed and
    wrapped for broadcast when its size is within the bound."""
    i = load_inputs(spark, root)
    fields = checkpointed(field_src.valid_fields(i.aois, i.field_features))
    return i, broadcast_if_small(checkpointed(mask_ops.polygon_mask_of(fields)))


def zonal_ndvi(spark, root):
    i, mask = _checked_mask(spark, root)
    return _zonal_ndvi(mask, i.scene_pixels)


def zonal_band_stats(spark, root):
    i, mask = _checked_mask(spark, root)
    return _zonal_band_stats(mask, i.scene_pixels)


# --- field-days ------------------------------------------------------------

def aoi_run_rejections(spark, root, start=SEASON_START, end=SEASON_END):
    return plan(spark, root, start, end).rejections


def field_date_grid(spark, root, start=SEASON_START, end=SEASON_END):
    p = plan(spark, root, start, end)
    return _field_date_grid(p.fields, start, end).select("field_id", "date")


def field_day_status(spark, root, start=SEASON_START, end=SEASON_END):
    p = plan(spark, root, start, end)
    return field_day_statuses(p.scene_valid_fields, p.lookup)


def observed_ndvi(spark, root, start=SEASON_START, end=SEASON_END):
    return plan(spark, root, start, end).candidates.select("field_id", "date", "status", "ndvi")


def uncovered_fields(spark, root, start=SEASON_START, end=SEASON_END):
    p = plan(spark, root, start, end)
    masked = p.mask.select("field_id").distinct().withColumn("has_mask", F.lit(True))
    out = p.uncovered.join(masked, "field_id", "left")
    reason = F.when(F.col("has_mask").isNull(), "no_pixels").otherwise("no_raster")
    return out.select("aoi_id", "field_id", "date", reason.alias("reason"))


def eligible_fields(spark, root, start=SEASON_START, end=SEASON_END):
    return _eligible_fields(plan(spark, root, start, end).fields, start, end)


def days_since_planting(spark, root, start=SEASON_START, end=SEASON_END):
    return _days_since_planting(plan(spark, root, start, end).fields, start, end)


def field_results(spark, root, start=SEASON_START, end=SEASON_END):
    """One processing record per eligible field-day of the AOIs passing the
    scene and field checks: processed with statistics, or failed."""
    c = plan(spark, root, start, end).candidates.where(F.col("date") >= F.col("planting_date"))
    processed = (F.col("status") == OBSERVED) & F.col("covered")
    error = (F.when(processed, F.lit(None).cast("string"))
             .when(F.col("status") == OBSERVED, F.lit("no pixels"))
             .otherwise(F.col("status")))
    return c.select(
        "field_id", "date", "crop_type",
        F.datediff("date", "planting_date").alias("days_since_planting"),
        F.when(processed, "processed").otherwise("failed").alias("status"),
        error.alias("error"),
        F.when(processed, F.col("ndvi")).alias("ndvi_mean"),
        F.when(processed, F.col("min_ndvi")).alias("ndvi_min"),
        F.when(processed, F.col("max_ndvi")).alias("ndvi_max"),
    )


def field_days_product(spark, root, start=SEASON_START, end=SEASON_END):
    """The product rows of a backfill, without writing them."""
    return plan(spark, root, start, end).product


# --- rollups over the product ---------------------------------------------

def daily_status_rollup(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.daily_status_rollup(field_days_product(spark, root, start, end))


def field_ndvi_ranking(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.field_ndvi_ranking(field_days_product(spark, root, start, end))


def status_counts(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.status_counts(field_days_product(spark, root, start, end))


def crop_status_rollup(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.crop_status_rollup(field_days_product(spark, root, start, end))


def product_row_count(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.product_row_count(field_days_product(spark, root, start, end))


def crop_ndvi_curve(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.crop_ndvi_curve(field_days_product(spark, root, start, end))


def crop_ndvi_anomalies(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.crop_ndvi_anomalies(field_days_product(spark, root, start, end))


def growing_season_metrics(spark, root, start=SEASON_START, end=SEASON_END):
    return timeline.growing_season_metrics(field_days_product(spark, root, start, end))


def within_field_variation(spark, root, start=SEASON_START, end=SEASON_END):
    """Which parts of each field stay behind or ahead of the field's own NDVI."""
    p = plan(spark, root, start, end)
    px = field_pixels(broadcast_if_small(p.mask), p.inputs.scene_pixels, start, end)
    return _within_field_variation(px, p.product)


def weak_patches(spark, root, start=SEASON_START, end=SEASON_END, min_gap=MIN_GAP):
    """Connected areas of each field that stay behind the rest of it."""
    grids = plan(spark, root, start, end).fields.select("field_id", "west", "north", "dx", "dy")
    return _weak_patches(within_field_variation(spark, root, start, end), grids, min_gap)


def area_weighted_ndvi(spark, root, start=SEASON_START, end=SEASON_END):
    """NDVI of observed field-days with every pixel weighted by its share in the field."""
    p = plan(spark, root, start, end)
    observed = field_day_statuses(p.scene_valid_fields, p.lookup).where(F.col("status") == OBSERVED)
    weights = checkpointed(coverage.pixel_weights(p.fields))
    return coverage.area_weighted_ndvi(broadcast_if_small(weights), p.inputs.scene_pixels, observed, start, end)


def smoothed_ndvi(spark, root, start=SEASON_START, end=SEASON_END, smoothness=curves.SMOOTHNESS):
    """Daily NDVI curve of each field without the noise and gaps of single scenes."""
    return curves.smoothed_ndvi(field_days_product(spark, root, start, end), smoothness)


def ndvi_breakpoints(spark, root, start=SEASON_START, end=SEASON_END, penalty=curves.BREAK_PENALTY, min_obs=curves.MIN_SEGMENT):
    """Dates on which a field's growth changes abruptly."""
    return curves.ndvi_breakpoints(field_days_product(spark, root, start, end), penalty, min_obs)


def approx_ndvi_quantiles(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.approx_ndvi_quantiles(field_days_product(spark, root, start, end))


def approx_observed_fields(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.approx_observed_fields(plan(spark, root, start, end).product_with_aoi)


def weekly_field_ndvi(spark, root, start=SEASON_START, end=SEASON_END):
    return rollups.weekly_field_ndvi(field_days_product(spark, root, start, end))


def ndvi_change(spark, root, start=SEASON_START, end=SEASON_END):
    return timeline.ndvi_change(field_days_product(spark, root, start, end))


def peak_ndvi_date(spark, root, start=SEASON_START, end=SEASON_END):
    return timeline.peak_ndvi_date(field_days_product(spark, root, start, end))


def field_ndvi_season_summary(spark, root, start=SEASON_START, end=SEASON_END):
    """Per field: observed share of eligible days, first and last observed
    date and the observed NDVI range, for season reports."""
    return rollups.field_ndvi_season_summary(field_days_product(spark, root, start, end))


def rejected_field_days(spark, root, start=SEASON_START, end=SEASON_END):
    """Field-days a backfill leaves out because their AOI was rejected, with
    the reasons, to audit what a run did not build."""
    return plan(spark, root, start, end).rejected_field_days


def observation_gaps(spark, root, start=SEASON_START, end=SEASON_END):
    return timeline.observation_gaps(field_days_product(spark, root, start, end))


def latest_observation(spark, root, start=SEASON_START, end=SEASON_END):
    return timeline.latest_observation(field_days_product(spark, root, start, end))


def multi_aoi_backfill_summary(spark, root, start=SEASON_START, end=SEASON_END):
    """Per-AOI outcome of a backfill: built or rejected, with row counts."""
    p = plan(spark, root, start, end)
    rejected = p.rejections.select("aoi_id").distinct().withColumn("rejected", F.lit(True))
    n_fields = p.fields.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_fields"))
    rows = p.product_with_aoi.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == OBSERVED).alias("n_observed"))
    out = (p.inputs.aois.select("aoi_id").join(rejected, "aoi_id", "left")
           .join(n_fields, "aoi_id", "left").join(rows, "aoi_id", "left"))
    return out.select(
        "aoi_id",
        F.when(F.col("rejected"), "rejected").otherwise("built").alias("outcome"),
        F.coalesce("n_fields", F.lit(0)).cast("bigint").alias("n_fields"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_observed", F.lit(0)).cast("bigint").alias("n_observed"))


# --- task log --------------------------------------------------------------

def _latest(spark, root):
    return tasks.latest_task_results(load_inputs(spark, root).task_results)


def latest_task_results(spark, root):
    return _latest(spark, root)


def daily_report(spark, root):
    return tasks.daily_report(_latest(spark, root))


def fields_by_crop(spark, root):
    return tasks.fields_by_crop(_latest(spark, root))


def failed_fields(spark, root):
    return tasks.failed_fields(_latest(spark, root))


def task_error_summary(spark, root):
    return tasks.task_error_summary(_latest(spark, root))


def retried_tasks(spark, root):
    return tasks.retried_tasks(load_inputs(spark, root).task_results)


def task_log_reconciliation(spark, root, start=SEASON_START, end=SEASON_END):
    """What moving from the per-field tasks to these jobs changes."""
    return tasks.task_log_reconciliation(_latest(spark, root), field_results(spark, root, start, end), start, end)


# --- runs that write -------------------------------------------------------

def field_days_backfill(spark, root, start=SEASON_START, end=SEASON_END, out_root=None):
    """Validate, then write landing records and the product for the range;
    returns the stored product."""
    out = _out(spark, out_root, "backfill")
    result = runs.run_backfill(load_inputs(spark, root), out, start, end)
    return _product_scan(spark, result.product_path).where(F.col("date").between(F.lit(start), F.lit(end)))


def field_days_single_date(spark, root, day=DEFAULT_DAY, out_root=None):
    """The daily run for one date; returns the stored rows of that date."""
    out = _out(spark, out_root, "single-date")
    result = runs.run_single_date(load_inputs(spark, root), out, day)
    return _product_scan(spark, result.product_path).where(F.col("date") == F.lit(day))


def late_scene_rerun(spark, root, start=SEASON_START, end=SEASON_END, cutoff=DEFAULT_BUILT_AT,
                     out_root=None):
    """First build from entries received by ``cutoff``, then rebuild the dates
    with later deliveries; returns the stored product."""
    out = _out(spark, out_root, "rerun")
    result = runs.run_late_scene_rerun(load_inputs(spark, root), out, start, end, cutoff)
    return _product_scan(spark, result.product_path).where(F.col("date").between(F.lit(start), F.lit(end)))


def _master_files(spark, root, out):
    """Parse field master files; store the areas and quarantine rejected files."""
    files = read_files(spark, root, "field_master_files")
    rows = checkpointed(file_src.parse_field_masters(files))
    areas = rows.where(F.col("reason").isNull() & F.col("field_id").isNull())
    writers.write_areas(areas.select("aoi_id", "aoi_name", "bbox"), out)
    writers.write_quarantine(file_src.rejected_files(rows, files), out, "field_master_files")
    return rows


def _catalog_files(spark, root, out):
    """Parse scene catalog files; quarantine rejected ones."""
    files = read_files(spark, root, "scene_catalog_files")
    rows = checkpointed(file_src.parse_scene_catalogs(files))
    writers.write_quarantine(file_src.rejected_files(rows, files), out, "scene_catalog_files")
    return rows


def field_master_file_load(spark, root, out_root=None):
    """Typed field rows of delivered GeoJSON field master files."""
    rows = _master_files(spark, root, _out(spark, out_root, "field-masters"))
    return file_src.accepted(rows, "field_id").select(
        "aoi_id", "aoi_name", "field_id", "crop_type", "planting_date", "geom_type", "n_vertices", "geometry")


def matching_fields(spark, root, min_share=MIN_SHARE):
    """Fields delivered more than once, in one area's file or in several."""
    return _matching_fields(field_master_file_load(spark, root), min_share)


def scene_catalog_file_load(spark, root, out_root=None):
    """One entry per date of delivered date-keyed JSON scene catalogs."""
    rows = _catalog_files(spark, root, _out(spark, out_root, "scene-catalogs"))
    return file_src.accepted(rows, "date").select("aoi_id", "date", "status", "red", "nir")


def field_days_from_files(spark, root, start=SEASON_START, end=SEASON_END, out_root=None):
    """The field-day product straight from delivered files, an area at a time."""
    out = _out(spark, out_root, "file-build")
    return build_from_files(_master_files(spark, root, out), _catalog_files(spark, root, out), out, start, end)


def product_sink(spark, root, start=SEASON_START, end=SEASON_END, out_root=None):
    return field_days_backfill(spark, root, start, end, out_root)


def product_scan(spark, root, start=SEASON_START, end=SEASON_END, out_root=None):
    """Write the product of a backfill and read it back as ``field_days``."""
    out = _out(spark, out_root, "product")
    runs.run_backfill(load_inputs(spark, root), out, start, end)
    return _product_scan(spark, writers.product_path(out))


def landing_fields_sink(spark, root, start=SEASON_START, end=SEASON_END, out_root=None):
    """Snapshot the field master of every AOI passing the field checks."""
    p = plan(spark, root, start, end)
    rows = runs.field_snapshot(p.inputs, p.field_rejections.select("aoi_id"))
    out = _out(spark, out_root, "landing")
    path = writers.write_landing_fields(rows, out)
    back = spark.read.parquet(path)
    return back.select("field_id", F.col("aoi_id").cast("bigint").alias("aoi_id"), "crop_type",
                       "planting_date", "field_name", "geometry")


def scene_metadata_sink(spark, root, start=SEASON_START, end=SEASON_END, out_root=None):
    """Write one scene record per AOI not rejected and date of the range."""
    p = plan(spark, root, start, end)
    rejected = p.rejections.select("aoi_id").distinct()
    records = runs.scene_records(p.lookup).join(rejected, "aoi_id", "left_anti")
    out = _out(spark, out_root, "scene-meta")
    path = writers.write_scene_records(records, out)
    from fieldpulse.schemas import SCENE_RECORD
    back = spark.read.schema(SCENE_RECORD).json(path)
    return back.select("aoi_id", "date", "status", "red", "nir")


def daily_report_sink(spark, root, out_root=None):
    """Store each date's report as JSON; rows carry their ``report_uri``."""
    out = _out(spark, out_root, "reports")
    return writers.write_daily_reports(daily_report(spark, root), out)


def adhoc_sql(spark, root, sql=None, start=SEASON_START, end=SEASON_END):
    """Run SQL over the product registered as ``field_days``; no text runs
    the daily status rollup."""
    from fieldpulse.plans.sql import run_sql
    return run_sql(spark, field_days_product(spark, root, start, end), sql)


def raster_sink(spark, root, out_root=None):
    """Write one four-band image per landed AOI scene that the catalog calls
    present or cloudy; returns the manifest."""
    from fieldpulse.sinks.rasters import write_scene_images
    i = load_inputs(spark, root)
    known = broadcast_if_small(checkpointed(scenes.raster_scenes(i.scene_catalog)))
    pixels = i.scene_pixels.join(known, ["aoi_id", "scene_date"], "left_semi")
    return write_scene_images(i.aois, pixels, _out(spark, out_root, "rasters"))
