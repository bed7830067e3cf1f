"""Read scene images back as pixel rows.

Image files are listed by Spark's ``binaryFile`` source without loading
their content (only ``path`` is selected).  A first task pass reads each
file's header with small range reads and lists its strips; the strip list
is spread over the tasks, and each strip is fetched by a range read and
decoded on its own, so a large image is read by many tasks and no task
holds more than a strip.  The AOI and date come from the folder names
``date=D/aoi_id=A``.
"""

from __future__ import annotations

import re
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fieldpulse.session import ship_library

PIXEL_ROW_SCHEMA = ("aoi_id long, date date, px_row int, px_col int, "
                    "blue int, green int, red int, nir int")
STRIP_LIST_SCHEMA = ("path string, aoi_id long, date date, first_row int, width int, "
                     "n_bands int, offset long, n_bytes long")
_KEYS = re.compile(r"date=(\d{4}-\d{2}-\d{2})/aoi_id=(-?\d+)/")


def _open_input(path: str):
    import pyarrow.fs as pafs

    fs, rel = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(rel)


def _list_strips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from fieldpulse.functions.geotiff import read_layout

    for pdf in batches:
        for path in pdf["path"]:
            m = _KEYS.search(path)
            if not m:
                raise ValueError(f"scene image outside a date=/aoi_id= folder: {path}")
            with _open_input(path) as f:
                layout = read_layout(lambda offset, size: f.read_at(size, offset))
            offsets = layout["strip_offsets"]
            yield pd.DataFrame({
                "path": path, "aoi_id": int(m.group(2)), "date": pd.Timestamp(m.group(1)).date(),
                "first_row": [k * layout["strip_rows"] for k in range(len(offsets))],
                "width": layout["width"], "n_bands": layout["n_bands"],
                "offset": offsets, "n_bytes": layout["strip_byte_counts"]})


def _decode_strips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import numpy as np

    from fieldpulse.functions.geotiff import decode_strip

    for pdf in batches:
        for s in pdf.itertuples(index=False):
            with _open_input(s.path) as f:
                raw = f.read_at(int(s.n_bytes), int(s.offset))
            bands = decode_strip(raw, int(s.width), int(s.n_bands))
            n, h, w = bands.shape
            rows, cols = np.divmod(np.arange(h * w), w)
            flat = bands.reshape(n, h * w).astype(np.int32)
            yield pd.DataFrame({
                "aoi_id": np.int64(s.aoi_id), "date": s.date,
                "px_row": (rows + int(s.first_row)).astype(np.int32), "px_col": cols.astype(np.int32),
                "blue": flat[0], "green": flat[1], "red": flat[2], "nir": flat[3]})


def read_scene_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every pixel of every image below ``folder`` (no-data pixels included)."""
    ship_library(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tif")
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    strips = files.mapInPandas(_list_strips, STRIP_LIST_SCHEMA)
    return strips.repartition("path", "first_row").mapInPandas(_decode_strips, PIXEL_ROW_SCHEMA)
