"""Assemble the DuckDB reference SQL of each query.

The SQL pieces live beside the code they restate (``*_SQL`` and ``*_CTE``
constants).  Each complete statement runs over views named after the input
tables (``aois``, ``field_features``, ``scene_catalog``, ``scene_pixels``,
``task_results``), with the date range of the default season, and states
the same result as the query of the same name.  Tests compare the two.
"""

from __future__ import annotations

from fieldpulse.jobs import (DEFAULT_BUILT_AT, DEFAULT_DAY, DEFAULT_TILE_SIZE, SEASON_END,
                             SEASON_START)
from fieldpulse.operators import components, mask, rollups, scenes, tasks, zonal
from fieldpulse.plans import field_day_plan as fdp
from fieldpulse.functions.dates import ISO_DATES_SQL
from fieldpulse.sources import aois, catalog, fields, pixels


def _params(start, end) -> str:
    return (f"params AS (SELECT DATE '{start.isoformat()}' AS start_d, "
            f"DATE '{end.isoformat()}' AS end_d)")


def _with(ctes: list[str], query: str) -> str:
    if not ctes:
        return query.strip()
    return "WITH " + ",\n".join(c.strip() for c in ctes) + f"\nSELECT * FROM ({query.strip()})"


def all_reference_sql(start=SEASON_START, end=SEASON_END) -> dict[str, str]:
    p = _params(start, end)
    scene = [p, catalog.CATALOG_CTE, scenes.SCENE_LOOKUP_CTE]
    field = [fields.FIELD_CHECKS_CTE]
    masked = field + [mask.MASK_CTE]
    build = scene + masked + [zonal.ZONAL_CTE, fdp.FIELD_DAYS_CTE]
    out = {
        "aoi_scan": _with([], aois.AOI_SCAN_SQL),
        "pixel_grid": _with([], aois.PIXEL_GRID_SQL),
        "field_master_scan": _with(field, fields.FIELD_MASTER_SCAN_SQL),
        "field_master_validation": _with(field, fields.FIELD_MASTER_VALIDATION_SQL),
        "scene_catalog_scan": _with([catalog.CATALOG_CTE], catalog.SCENE_CATALOG_SCAN_SQL),
        "scene_lookup": _with(scene, scenes.SCENE_LOOKUP_SQL),
        "invalid_scenes": _with(scene, scenes.INVALID_SCENES_SQL),
        "scene_band_defaults": _with(scene, scenes.SCENE_BAND_DEFAULTS_SQL),
        "aoi_scene_availability": _with(scene, scenes.AOI_SCENE_AVAILABILITY_SQL),
        "cloud_cover_summary": _with(scene, scenes.CLOUD_COVER_SUMMARY_SQL),
        "missing_rasters": _with(scene, scenes.MISSING_RASTERS_SQL),
        "ready_dates": _with(scene, scenes.READY_DATES_SQL),
        "orphan_rasters": _with(scene, scenes.ORPHAN_RASTERS_SQL),
        "scene_ndvi_summary": _with([], scenes.SCENE_NDVI_SUMMARY_SQL),
        "duplicate_pixel_rows": _with([], scenes.DUPLICATE_PIXEL_ROWS_SQL),
        "scene_arrival_latency": _with([catalog.CATALOG_CTE], scenes.SCENE_ARRIVAL_LATENCY_SQL),
        "polygon_mask": _with(masked, mask.POLYGON_MASK_SQL),
        "field_pixel_counts": _with(masked, mask.FIELD_PIXEL_COUNTS_SQL),
        "aoi_field_coverage": _with(masked, mask.AOI_FIELD_COVERAGE_SQL),
        "overlapping_fields": _with(masked, mask.OVERLAPPING_FIELDS_SQL),
        "fields_without_pixels": _with(masked, mask.FIELDS_WITHOUT_PIXELS_SQL),
        "zonal_ndvi": _with(masked + [zonal.ZONAL_CTE], zonal.ZONAL_NDVI_SQL),
        "aoi_run_rejections": _with(build, fdp.AOI_RUN_REJECTIONS_SQL),
        "field_days_backfill": _with(build, fdp.FIELD_DAYS_BACKFILL_SQL),
        "field_day_status": _with(build, fdp.FIELD_DAY_STATUS_SQL),
        "observed_ndvi": _with(build, fdp.OBSERVED_NDVI_SQL),
        "uncovered_fields": _with(build, fdp.UNCOVERED_FIELDS_SQL),
        "field_date_grid": _with(scene + field, fdp.FIELD_DATE_GRID_SQL),
        "eligible_fields": _with(scene + field, fdp.ELIGIBLE_FIELDS_SQL),
        "days_since_planting": _with(scene + field, fdp.DAYS_SINCE_PLANTING_SQL),
        "multi_aoi_backfill_summary": _with(build, fdp.MULTI_AOI_BACKFILL_SUMMARY_SQL),
        "rejected_field_days": _with(build, fdp.REJECTED_FIELD_DAYS_SQL),
        "latest_task_results": _with([tasks.LATEST_TASKS_CTE], tasks.LATEST_TASK_RESULTS_SQL),
        "daily_report": _with([tasks.LATEST_TASKS_CTE], tasks.DAILY_REPORT_SQL),
        "fields_by_crop": _with([tasks.LATEST_TASKS_CTE], tasks.FIELDS_BY_CROP_SQL),
        "failed_fields": _with([tasks.LATEST_TASKS_CTE], tasks.FAILED_FIELDS_SQL),
        "task_error_summary": _with([tasks.LATEST_TASKS_CTE], tasks.TASK_ERROR_SUMMARY_SQL),
        "retried_tasks": _with([], tasks.RETRIED_TASKS_SQL),
    }
    out["aoi_scene_quality_trend"] = _with(scene, scenes.AOI_SCENE_QUALITY_TREND_SQL)
    out["monthly_ndvi_composite"] = _with(scene, scenes.MONTHLY_NDVI_COMPOSITE_SQL)
    out["within_field_variation"] = _with(build, zonal.WITHIN_FIELD_VARIATION_SQL)
    results = f"results AS ({fdp.FIELD_RESULTS_SQL.strip()})"
    out["task_log_reconciliation"] = _with(build + [tasks.LATEST_TASKS_CTE, results], tasks.TASK_LOG_RECONCILIATION_SQL)
    out["pixel_ndvi"] = _with([], pixels.PIXEL_NDVI_SQL)
    out["iso_dates"] = _with([], ISO_DATES_SQL)
    out["scene_pixels"] = _with(scene, scenes.SCENE_PIXELS_SQL)
    out["ingestion_manifest"] = _with(scene, scenes.INGESTION_MANIFEST_SQL)
    tiling = f"tiling AS (SELECT CAST({DEFAULT_TILE_SIZE!r} AS DOUBLE) AS size)"
    out["aoi_tiles"] = _with(scene + [tiling], scenes.AOI_TILES_SQL)
    out["catalog_redeliveries"] = _with([catalog.CATALOG_CTE], scenes.CATALOG_REDELIVERIES_SQL)
    built = f"built AS (SELECT TIMESTAMP '{DEFAULT_BUILT_AT}' AS built_at)"
    out["dates_to_rerun"] = _with([p, catalog.CATALOG_CTE, built], scenes.DATES_TO_RERUN_SQL)
    out["field_results"] = _with(build, fdp.FIELD_RESULTS_SQL)
    out["raster_scan"] = _with([], pixels.RASTER_SCAN_SQL)
    out["zonal_band_stats"] = _with(masked + [zonal.ZONAL_CTE], zonal.ZONAL_BAND_STATS_SQL)
    pairs = "pairs AS (SELECT field_a, field_b FROM (" + mask.OVERLAPPING_FIELDS_SQL.strip() + "))"
    out["overlap_groups"] = _with(masked + [pairs], components.OVERLAP_GROUPS_SQL)
    # The stored product read back equals the product of the build.
    out["product_scan"] = out["field_days_backfill"]
    out["product_sink"] = out["field_days_backfill"]
    # A daily run is a build of its one date, validated on that date alone.
    day = [_params(DEFAULT_DAY, DEFAULT_DAY)] + build[1:]
    out["field_days_single_date"] = _with(day, fdp.FIELD_DAYS_BACKFILL_SQL)
    for name, sql in {
        "daily_status_rollup": rollups.DAILY_STATUS_ROLLUP_SQL,
        "adhoc_sql": rollups.DAILY_STATUS_ROLLUP_SQL,
        "field_ndvi_ranking": rollups.FIELD_NDVI_RANKING_SQL,
        "status_counts": rollups.STATUS_COUNTS_SQL,
        "crop_status_rollup": rollups.CROP_STATUS_ROLLUP_SQL,
        "product_row_count": rollups.PRODUCT_ROW_COUNT_SQL,
        "crop_ndvi_curve": rollups.CROP_NDVI_CURVE_SQL,
        "crop_ndvi_anomalies": rollups.CROP_NDVI_ANOMALIES_SQL,
        "growing_season_metrics": rollups.GROWING_SEASON_METRICS_SQL,
        "weekly_field_ndvi": rollups.WEEKLY_FIELD_NDVI_SQL,
        "ndvi_change": rollups.NDVI_CHANGE_SQL,
        "peak_ndvi_date": rollups.PEAK_NDVI_DATE_SQL,
        "latest_observation": rollups.LATEST_OBSERVATION_SQL,
        "observation_gaps": rollups.OBSERVATION_GAPS_SQL,
        "field_ndvi_season_summary": rollups.FIELD_NDVI_SEASON_SUMMARY_SQL,
    }.items():
        out[name] = _with(build, sql)
    return out


__all__ = ["all_reference_sql", "DEFAULT_BUILT_AT"]
