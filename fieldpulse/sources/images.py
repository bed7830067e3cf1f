"""Load delivered GeoTIFF images into georeferenced pixel rows.

Only headers are read first; they give a table of blocks, which are spread over
the tasks and fetched by range reads.  So an image of any size is read by many
tasks, and none holds more than some rows of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldpulse.functions.image_blocks import block_samples, read_blocks, within
from fieldpulse.session import checkpointed, ship_library, spread

_FOLDERS = re.compile(r"date=(\d{4}-\d{2}-\d{2})/aoi_id=(-?\d+)/[^/]*$")
BLOCKS = pa.schema([
    ("path", pa.string()), ("reason", pa.string()), ("aoi_id", pa.int64()), ("date", pa.date32()),
    ("big_endian", pa.bool_()), ("deflated", pa.bool_()), ("differences", pa.bool_()),
    ("offsets", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    *((name, pa.int64()) for name in ("first_row", "first_col", "n_rows", "n_cols", "width", "height")),
    *((name, pa.float64()) for name in ("x0", "y0", "dx", "dy"))])
BLOCK_COLUMNS = ("path string, reason string, aoi_id long, date date, big_endian boolean, deflated boolean, differences boolean, "
                 "offsets array<long>, sizes array<long>, first_row long, first_col long, n_rows long, n_cols long, "
                 "width long, height long, x0 double, y0 double, dx double, dy double")
PIXEL_COLUMNS = "aoi_id long, date date, px_row int, px_col int, x double, y double, blue int, green int, red int, nir int"


def _open(path: str):
    import pyarrow.fs as pafs

    files, name = pafs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def _reader(file):
    return within(lambda offset, n: file.read_at(n, offset), file.size())


def _blocks_of(path: str) -> Iterator[dict]:
    """The blocks of a file, or one row with the reason why it is rejected."""
    try:
        if not (keys := _FOLDERS.search(path)):
            raise ValueError("not in a folder date=/aoi_id=")
        own = {"path": path, "date": date.fromisoformat(keys[1]), "aoi_id": int(keys[2])}
        with _open(path) as file:
            for block in read_blocks(_reader(file), file.size()):
                yield own | block
    except ValueError as error:
        yield {"path": path, "reason": str(error)}
    except (LookupError, TypeError):  # tags of the wrong type or length
        yield {"path": path, "reason": "unreadable tags"}


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            blocks = _blocks_of(path)
            while part := list(islice(blocks, 5000)):
                yield pa.RecordBatch.from_pylist(part, BLOCKS)


def _find_damage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            with _open(block["path"]) as file:
                try:
                    for _ in block_samples(_reader(file), block):
                        pass
                except ValueError as error:
                    yield pa.RecordBatch.from_pylist([{"path": block["path"], "reason": str(error)}])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            with _open(block["path"]) as file:
                for first, samples in block_samples(_reader(file), block):
                    yield _pixel_rows(block, first, samples)


def _pixel_rows(block: dict, first: int, samples: np.ndarray) -> pa.RecordBatch:
    n, wide, _ = samples.shape
    rows = np.repeat(np.arange(first, first + n), wide)
    cols = np.tile(np.arange(block["first_col"], block["first_col"] + wide), n)
    bands = samples.reshape(-1, samples.shape[2]).astype(np.int32)
    # Images may also be stored from south to north or from east to west.
    px_row = rows if block["dy"] < 0 else block["height"] - 1 - rows
    px_col = cols if block["dx"] > 0 else block["width"] - 1 - cols
    return pa.record_batch({
        "aoi_id": pa.array(np.full(len(rows), block["aoi_id"])), "date": pa.array([block["date"]] * len(rows), pa.date32()),
        "px_row": px_row.astype(np.int32), "px_col": px_col.astype(np.int32),
        "x": block["x0"] + (cols + 0.5) * block["dx"], "y": block["y0"] + (rows + 0.5) * block["dy"],
        **{name: np.ascontiguousarray(bands[:, k]) for k, name in enumerate(("blue", "green", "red", "nir"))}})


def load_images(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Pixels of all images below ``folder``, and the files that were rejected.

    Files lie in folders ``date=D/aoi_id=A``.  Pixels have ``x`` and ``y``, their
    centre by the file's own georeference, and the samples of the four bands;
    row 0 is the north edge and column 0 the west edge.  Rejected files have
    ``path`` and ``reason``, and none of their pixels is loaded: those that are cut
    off or damaged, that have no georeference or a rotated one, or that do not
    hold four unsigned 16-bit bands, uncompressed or deflated.  Spark's file
    sources pass over files of no bytes, so these are in neither table.
    """
    ship_library(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{tif,tiff,TIF,TIFF}")
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    listed = checkpointed(files.mapInArrow(_list_blocks, BLOCK_COLUMNS))
    blocks = listed.where("reason IS NULL")
    # Whether deflated samples are whole shows only when they are read.
    deflated = blocks.where("deflated")
    damaged = checkpointed(_spread(deflated).mapInArrow(_find_damage, "path string, reason string")
                           .groupBy("path").agg(F.min("reason").alias("reason")))
    whole = blocks.join(damaged, "path", "left_anti").select(blocks.columns)
    pixels = _spread(whole).mapInArrow(_decode, PIXEL_COLUMNS)
    return pixels, listed.where("reason IS NOT NULL").select("path", "reason").unionByName(damaged)


def _spread(blocks: DataFrame) -> DataFrame:
    n_pixels = blocks.agg(F.sum(F.col("n_rows") * F.col("n_cols"))).first()[0] or 0
    return spread(blocks, n_pixels, "path", "first_row", "first_col")
