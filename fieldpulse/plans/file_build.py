"""The field-day product straight from delivered files.

Each area is a run of its own: its field master file gives the fields and the
bounding box, its scene catalog file the scenes.  A scene's raster is constant,
so a field's mean NDVI is that of the scene's bands wherever the field holds a
pixel centre, and no pixels are generated beyond the field masks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.bands import pixel_ndvi
from fieldpulse.functions.dates import check_range, date_sequence
from fieldpulse.functions.geometry import parse_geometry
from fieldpulse.operators.field_days import classify, scene_months
from fieldpulse.operators.mask import polygon_mask_of
from fieldpulse.operators.scenes import HAS_RASTER, known_status
from fieldpulse.schemas import BAD_BAND, BAD_SCENE_STATUS, FIELD_DAYS_COLUMNS, OBSERVED, SCENE_MISSING, UNCOVERED_FIELD
from fieldpulse.session import checkpointed
from fieldpulse.sinks import writers
from fieldpulse.sources.aois import aoi_grids
from fieldpulse.sources.files import accepted

GRID_SIZE = 32


def file_rejections(masters: DataFrame, catalogs: DataFrame) -> DataFrame:
    """``(aoi_id, reason)`` of areas that lack a usable file."""
    def state(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("aoi_id").agg(F.coalesce(F.max("reason"), F.lit("")).alias(name))

    both = state(masters, "master").join(state(catalogs, "catalog"), "aoi_id", "full")
    reasons = [F.when(F.col(name).isNull(), f"{name}_file_absent").when(F.col(name) != "", f"{name}_file_rejected")
               for name in ("master", "catalog")]
    return both.select("aoi_id", F.explode(F.array_compact(F.array(*reasons))).alias("reason"))


def field_masks(masters: DataFrame, size: int = GRID_SIZE) -> DataFrame:
    """``(aoi_id, field_id)`` of the fields that hold a pixel centre of a grid
    of ``size`` by ``size`` pixels over their area."""
    areas = accepted(masters, "aoi_name").where(F.col("field_id").isNull()).select(
        "aoi_id", "aoi_name", "bbox", F.lit(size).alias("width"), F.lit(size).alias("height"))
    grids = aoi_grids(areas).where((F.col("dx") > 0) & (F.col("dy") > 0))
    fields = accepted(masters, "field_id").select(
        "aoi_id", "field_id", parse_geometry(F.col("geometry"))["parts"].alias("parts"))
    return polygon_mask_of(fields.join(grids, "aoi_id")).select("aoi_id", "field_id").distinct()


def build_from_files(masters: DataFrame, catalogs: DataFrame, root: str, start, end) -> DataFrame:
    """Validate every area, then write the product of the good ones.

    ``masters`` and ``catalogs`` are parsed files.  Rejected areas are reported
    with each reason below ``root`` and have no rows.  Returns the stored rows,
    ``aoi_id`` before the product's own columns.
    """
    start, end = check_range(start, end)
    scenes = accepted(catalogs, "date").where(F.col("date").between(F.lit(start), F.lit(end)))
    bad_scenes = scenes.select("aoi_id", F.when(~known_status(F.col("status")), BAD_SCENE_STATUS).when(
        F.col("status").isin(*HAS_RASTER) & (F.col("red").isNull() | F.col("nir").isNull()), BAD_BAND).alias("reason"))
    rejected = checkpointed(file_rejections(masters, catalogs).unionByName(bad_scenes.where("reason IS NOT NULL")).distinct())

    fields = (accepted(masters, "field_id").select("aoi_id", "field_id", "crop_type", "planting_date")
              .join(rejected, "aoi_id", "left_anti")
              .join(field_masks(masters).withColumn("covered", F.lit(True)), ["aoi_id", "field_id"], "left"))
    every = fields.select("aoi_id").distinct().select("aoi_id", F.explode(date_sequence(start, end)).alias("date"))
    lookup = every.join(scenes, ["aoi_id", "date"], "left").withColumn("scene_status", F.coalesce("status", F.lit(SCENE_MISSING)))
    days = (fields.join(scene_months(lookup, "red", "nir"), "aoi_id").withColumn("scene", F.explode("scenes"))
            .withColumn("date", F.col("scene.date")))
    status = classify(F.col("date"), F.col("planting_date"), F.col("scene.scene_status"))
    ndvi = F.when(F.col("status") == OBSERVED, F.coalesce(pixel_ndvi(F.col("scene.nir"), F.col("scene.red")), F.lit(0.0)))
    days = checkpointed(days.withColumn("status", status).withColumn("ndvi", ndvi).select("aoi_id", *FIELD_DAYS_COLUMNS, "covered"))

    uncovered = (days.where((F.col("status") == OBSERVED) & F.col("covered").isNull())
                 .select("aoi_id", F.lit(UNCOVERED_FIELD).alias("reason")).distinct())
    writers.write_rejections(rejected.unionByName(uncovered), root)
    product = days.join(uncovered, "aoi_id", "left_anti")
    path = writers.write_product(product, root, [start + timedelta(k) for k in range((end - start).days + 1)], keys=("aoi_id",))
    stored = days.select("aoi_id", *FIELD_DAYS_COLUMNS)
    return days.sparkSession.read.schema(stored.schema).parquet(path).select(*stored.columns)
