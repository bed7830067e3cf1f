"""Read the monitoring input tables with declared schemas.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Declaring the
schema avoids footer inference on every file and fixes the column types the
operators rely on; Catalyst still prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name, read with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of delivered files: ``aoi_id`` and the file's ``content``."""
    return spark.read.schema("aoi_id long, content string").parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The five monitoring tables of one data folder (lazily read)."""

    aois: DataFrame
    field_features: DataFrame
    scene_catalog: DataFrame
    scene_pixels: DataFrame
    task_results: DataFrame

    def with_catalog(self, scene_catalog: DataFrame) -> "Inputs":
        return Inputs(self.aois, self.field_features, scene_catalog,
                      self.scene_pixels, self.task_results)


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(**{name: read_table(spark, root, name) for name in INPUT_SCHEMAS})
