"""Backfill, single-date and late-scene jobs that validate, then write.

A run validates the date range, the catalog, the field masters and pixel
coverage before anything is written.  AOIs that fail are reported with
every reason and contribute nothing; the others get their field master
snapshot, one scene record per date and the product rows, each written
with per-partition overwrite so only the dates built are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.dates import check_range
from fieldpulse.operators.scenes import scene_lookup
from fieldpulse.operators.scenes import dates_to_rerun
from fieldpulse.plans.field_day_plan import FieldDayPlan
from fieldpulse.session import checkpointed
from fieldpulse.sinks import writers
from fieldpulse.sources.tables import Inputs


@dataclass(frozen=True)
class RunResult:
    data_root: str
    product_path: str
    rejections: DataFrame


def scene_records(lookup: DataFrame) -> DataFrame:
    """Scene records: status per AOI and date; bands only where a raster exists."""
    return lookup.select("aoi_id", "date", F.col("scene_status").alias("status"), "red", "nir")


def field_snapshot(inputs: Inputs, rejected: DataFrame) -> DataFrame:
    """Field master rows of the AOIs not rejected, all columns unchanged."""
    return (inputs.field_features.join(rejected, "aoi_id", "left_anti")
            .join(inputs.aois.select("aoi_id"), "aoi_id", "left_semi"))


def _write(inputs: Inputs, data_root: str, rejections: DataFrame, records: DataFrame, product: DataFrame,
           dates: list[date]) -> RunResult:
    rejections = checkpointed(rejections)
    writers.write_rejections(rejections, data_root)
    writers.write_landing_fields(field_snapshot(inputs, rejections.select("aoi_id").distinct()), data_root)
    writers.write_scene_records(records, data_root)
    path = writers.write_product(product, data_root, dates)
    return RunResult(data_root, path, rejections)


def _records(plan: FieldDayPlan) -> DataFrame:
    return scene_records(plan.lookup).join(plan.rejections.select("aoi_id").distinct(), "aoi_id", "left_anti")


def _write_plan(plan: FieldDayPlan, data_root: str) -> RunResult:
    days = [plan.start + timedelta(k) for k in range((plan.end - plan.start).days + 1)]
    return _write(plan.inputs, data_root, plan.rejections, _records(plan), plan.product_with_aoi, days)


def run_backfill(inputs: Inputs, data_root: str, start, end) -> RunResult:
    """Build and write the product for ``[start, end]`` (both included).

    A reversed range raises ``ValueError`` before any work.  The candidate
    field-days are checkpointed once; validation and all writes read them.
    """
    check_range(start, end)
    return _write_plan(FieldDayPlan(inputs, start, end).materialize(), data_root)


def run_single_date(inputs: Inputs, data_root: str, day) -> RunResult:
    """The daily scheduled run: a backfill of one date, validated on that
    date's catalog entries only."""
    return run_backfill(inputs, data_root, day, day)


def run_late_scene_rerun(inputs: Inputs, data_root: str, start, end, cutoff) -> RunResult:
    """A first build from the entries received by ``cutoff``, then a rebuild
    of exactly the AOIs and dates that received entries after it.

    A date's partition holds all AOIs, so the first build's rows of its other
    AOIs are written again with the rebuilt ones; the partitions of all other
    dates keep the first build's files.  Fields, masks and zonal NDVI do not
    depend on the catalog and are built once.
    """
    s, e = check_range(start, end)
    cutoff_ts = F.lit(cutoff).cast("timestamp")
    early = inputs.with_catalog(inputs.scene_catalog.where(F.col("received_at") <= cutoff_ts))
    first = FieldDayPlan(early, s, e).materialize()
    _write_plan(first, data_root)
    full = FieldDayPlan(inputs, s, e, fields=first.fields, mask=first.mask, zonal=first.zonal).materialize()
    pairs = checkpointed(dates_to_rerun(inputs.aois, inputs.scene_catalog, s, e, cutoff).select("aoi_id", "date"))
    dates = pairs.select("date").distinct()

    def rerun(old: DataFrame, new: DataFrame) -> DataFrame:
        kept = old.join(dates, "date", "left_semi").join(pairs, ["aoi_id", "date"], "left_anti")
        return kept.unionByName(new.join(pairs, ["aoi_id", "date"], "left_semi"))

    return _write(inputs, data_root, full.rejections, rerun(_records(first), _records(full)),
                  checkpointed(rerun(first.product_with_aoi, full.product_with_aoi)), [r.date for r in dates.collect()])


__all__ = ["run_backfill", "run_single_date", "run_late_scene_rerun", "scene_records",
           "field_snapshot", "scene_lookup", "RunResult"]
