"""Scene images: one four-band 16-bit GeoTIFF per AOI and scene date.

An image is written in two Spark stages so that no task holds a whole
image, however large an AOI grid grows:

1. Pixel rows are grouped by (AOI, scene date, strip), a strip being a
   band of whole image rows of at most ``STRIP_MAX_PIXELS`` pixels.  Copies
   of a row fall on the same place of the strip.  An image of one strip is
   written at once; other strips are stored in the run's scratch folder
   below the shared checkpoint folder.
2. The list of the stored strips (one small row each) is grouped by image; the
   task holding an image writes the header and then copies the strips in
   order, one at a time, writing no-data (0) samples for strips without
   any pixel row.

Files go through Arrow's file-system layer (local paths, HDFS or object
storage).  Both stages rewrite the same paths when a task is retried, and
the strip list is written once, so a lost executor costs only its tasks.
The job returns a manifest row per image.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.geotiff import STRIP_MAX_PIXELS
from fieldpulse.schemas import BAND_NAMES
from fieldpulse.session import broadcast_if_small, checkpointed, scratch_folder, ship_library
from fieldpulse.sources.aois import aoi_grids
from fieldpulse.sources.pixels import pixel_rows

MANIFEST_SCHEMA = ("aoi_id long, date date, path string, n_bytes long, width int, height int, "
                   "n_pixels long")
STRIP_SCHEMA = "aoi_id long, date date, strip int, path string, n_bytes long, n_pixels long"
BANDS = ("b02", "b03", "b04", "b08")
_COPY_CHUNK = 1 << 22


def scenes_path(root: str) -> str:
    return f"{root.rstrip('/')}/landing/scenes"


def _open_output(path: str):
    import pyarrow.fs as pafs

    fs, rel = pafs.FileSystem.from_uri(path)
    fs.create_dir(rel.rsplit("/", 1)[0], recursive=True)
    return fs.open_output_stream(rel)


def _image_path(base: str, day: str, aoi_id: int) -> str:
    return f"{base}/date={day}/aoi_id={aoi_id}/scene.tif"


def _strip_writer(parts: str, base: str):
    """Encode one strip group and store its bytes, with the header if it is a whole image."""
    def write_strip(rows: pa.Table) -> pa.Table:
        import numpy as np

        from fieldpulse.functions.geotiff import header, strip_bytes

        first = rows.slice(0, 1).to_pylist()[0]
        width, height, strip_rows, strip = (first[c] for c in ("width", "height", "strip_rows", "strip"))
        top = strip * strip_rows
        rows_here = min(strip_rows, height - top)
        block = np.zeros((len(BANDS), rows_here, width), dtype=np.uint16)
        landed = np.zeros((rows_here, width), dtype=bool)
        at = rows.column("px_row").to_numpy() - top, rows.column("px_col").to_numpy()
        landed[at] = True
        for k, name in enumerate(BANDS):
            block[k][at] = rows.column(name).to_numpy()
        day = first["scene_date"].isoformat()
        whole = strip_rows >= height
        path = _image_path(base, day, first["aoi_id"]) if whole else f"{parts}/aoi_id={first['aoi_id']}/date={day}/strip={strip}.bin"
        head = header(width, height, len(BANDS), strip_rows, *(first[c] for c in ("west", "north", "dx", "dy")), BAND_NAMES) if whole else b""
        data = strip_bytes(block)
        with _open_output(path) as out:
            out.write(head + data)
        return pa.table({"aoi_id": pa.array([first["aoi_id"]], pa.int64()), "date": pa.array([first["scene_date"]], pa.date32()),
                         "strip": pa.array([strip], pa.int32()), "path": [path], "n_bytes": pa.array([len(head) + len(data)], pa.int64()),
                         "n_pixels": pa.array([int(landed.sum())], pa.int64())})
    return write_strip


def _image_writer(base: str):
    """Write the header of one image, then its strips in order."""
    def write_image(pdf: pd.DataFrame) -> pd.DataFrame:
        import pyarrow.fs as pafs

        from fieldpulse.functions.geotiff import header, strip_byte_counts

        first = pdf.iloc[0]
        width, height = int(first["width"]), int(first["height"])
        strip_rows = int(first["strip_rows"])
        head = header(width, height, len(BANDS), strip_rows, float(first["west"]),
                      float(first["north"]), float(first["dx"]), float(first["dy"]), BAND_NAMES)
        counts = strip_byte_counts(width, height, len(BANDS), strip_rows)
        stored = dict(zip(pdf["strip"].astype(int), pdf["strip_path"]))
        day = pd.Timestamp(first["date"]).date().isoformat()
        path = _image_path(base, day, int(first["aoi_id"]))
        with _open_output(path) as out:
            out.write(head)
            for strip, size in enumerate(counts):
                part = stored.get(strip)
                if part is None:
                    out.write(bytes(size))
                    continue
                fs, rel = pafs.FileSystem.from_uri(part)
                with fs.open_input_stream(rel) as src:
                    while chunk := src.read(_COPY_CHUNK):
                        out.write(chunk)
        return pd.DataFrame([{"aoi_id": int(first["aoi_id"]), "date": first["date"],
                              "path": path, "n_bytes": len(head) + sum(counts), "width": width,
                              "height": height, "n_pixels": int(pdf["n_pixels"].sum())}])
    return write_image


def write_scene_images(aois: DataFrame, pixels: DataFrame, root: str,
                       max_strip_pixels: int = STRIP_MAX_PIXELS) -> DataFrame:
    """Write every landed scene as an image; returns the manifest (computed
    once and checkpointed, so the files are written exactly once).

    Pixel rows outside their AOI grid are not part of any image.
    """
    spark = pixels.sparkSession
    ship_library(spark)
    base = scenes_path(root)
    parts = scratch_folder(spark, "image-strips")
    strip_rows = F.greatest(F.lit(1), F.least(
        F.greatest(F.col("height"), F.lit(1)),
        F.floor(F.lit(max_strip_pixels) / F.greatest(F.col("width"), F.lit(1))).cast("int")))
    grids = broadcast_if_small(checkpointed(aoi_grids(aois).select(
        "aoi_id", "west", "north", "dx", "dy", "width", "height",
        strip_rows.alias("strip_rows"))))
    px = (pixel_rows(pixels, bands=BANDS).join(grids, "aoi_id")
          .where(F.col("px_row").between(0, F.col("height") - 1)
                 & F.col("px_col").between(0, F.col("width") - 1))
          .withColumn("strip", F.floor(F.col("px_row") / F.col("strip_rows")).cast("int")))
    strips = checkpointed(px.groupBy("aoi_id", "scene_date", "strip")
                          .applyInArrow(_strip_writer(parts, base), STRIP_SCHEMA)).join(grids, "aoi_id")
    whole = F.col("strip_rows") >= F.col("height")
    images = (strips.where(~whole).drop("n_bytes").withColumnRenamed("path", "strip_path")
              .groupBy("aoi_id", "date").applyInPandas(_image_writer(base), MANIFEST_SCHEMA))
    return checkpointed(strips.where(whole).select(*images.columns).unionByName(images))
