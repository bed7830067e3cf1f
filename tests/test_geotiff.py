"""Scene images: codec round trip and the Spark write / read round trip."""

import datetime as dt
import pathlib

import numpy as np
import pytest

from fieldpulse.functions.geotiff import decode, encode
from fieldpulse.schemas import AOIS, SCENE_PIXELS
from fieldpulse.session import checkpoint_dir
from fieldpulse.sinks.rasters import scenes_path, write_scene_images
from fieldpulse.sources.rasters import read_scene_images
from tests import helpers as h


def test_codec_round_trip():
    bands = np.random.default_rng(7).integers(0, 65536, size=(4, 70, 9)).astype(np.uint16)
    img = decode(encode(bands, 2.0, 49.0, 0.25, 0.125, ["B02", "B03", "B04", "B08"]))
    assert np.array_equal(img["bands"], bands)
    assert (img["west"], img["north"], img["dx"], img["dy"]) == (2.0, 49.0, 0.25, 0.125)
    assert img["band_names"] == ["B02", "B03", "B04", "B08"]


def test_codec_rejects_other_layouts():
    with pytest.raises(ValueError):
        decode(b"MM\x00*" + b"\x00" * 16)


def test_spark_round_trip(spark, out_dir):
    aois = h.aois_df(spark, [(3, "img", [0.0, 0.0, 3.0, 2.0], 3, 2)])
    day = dt.date(2024, 6, 1)
    px = h.pixels_df(spark, [(3, day, r, c, 10 + r, 20 + c, 300 + r, 4000 + c) for r in range(2) for c in range(3)]
                     + [(3, day, 0, 0, 10, 20, 300, 4000)])
    manifest = write_scene_images(aois, px, out_dir).collect()
    assert [(m.width, m.height, m.n_pixels) for m in manifest] == [(3, 2, 6)]
    back = read_scene_images(spark, scenes_path(out_dir)).orderBy("px_row", "px_col").collect()
    assert [(r.px_row, r.px_col, r.blue, r.green, r.red, r.nir) for r in back] == [
        (r, c, 10 + r, 20 + c, 300 + r, 4000 + c) for r in range(2) for c in range(3)]
    assert back[0].date == day and back[0].aoi_id == 3


def test_codec_strips_and_bigtiff_layout():
    from fieldpulse.functions import geotiff as g

    bands = np.random.default_rng(3).integers(0, 65536, size=(4, 23, 5)).astype(np.uint16)
    names = ["B02", "B03", "B04", "B08"]
    for rows in (1, 4, 23, 50):
        img = decode(encode(bands, 1.0, 2.0, 0.5, 0.5, names, strip_rows=rows))
        assert np.array_equal(img["bands"], bands)
        assert img["strip_rows"] == min(rows, 23) or rows == 50
    counts = g.strip_byte_counts(5, 23, 4, 4)
    assert counts == [160] * 5 + [120]
    big = g._header(5, 23, 4, 4, counts, 1.0, 2.0, 0.5, 0.5, names, big=True)
    data = big + b"".join(g.strip_bytes(bands[:, r:r + 4]) for r in range(0, 23, 4))
    assert data[:4] == b"II+\x00"
    img = decode(data)
    assert np.array_equal(img["bands"], bands) and img["band_names"] == names
    assert g.rows_per_strip(1000, 5000, 4096) == 4
    assert g.rows_per_strip(10_000, 3, 4096) == 1


def test_spark_images_split_into_strips(spark, out_dir):
    aois = h.aois_df(spark, [(5, "tall", [0.0, 0.0, 4.0, 9.0], 4, 9)])
    day = dt.date(2024, 7, 2)
    # Rows 3 to 5 carry no pixel at all: their strip is written as no-data.
    cells = [(r, c) for r in range(9) for c in range(4) if not 3 <= r <= 5 and (r, c) != (8, 3)]
    px = h.pixels_df(spark, [(5, day, r, c, r, c, 100 + r, 200 + c) for r, c in cells]
                     + [(5, day, 40, 0, 1, 1, 1, 1)])
    manifest = write_scene_images(aois, px, out_dir, max_strip_pixels=8).collect()
    assert [(m.width, m.height, m.n_pixels) for m in manifest] == [(4, 9, len(cells))]
    back = {(r.px_row, r.px_col): (r.blue, r.green, r.red, r.nir)
            for r in read_scene_images(spark, scenes_path(out_dir)).collect()}
    assert len(back) == 36
    for r in range(9):
        for c in range(4):
            want = (r, c, 100 + r, 200 + c) if (r, c) in cells else (0, 0, 0, 0)
            assert back[(r, c)] == want


def test_image_of_one_strip_is_written_at_once(spark, out_dir):
    """Made-up pixels, delivered twice; no strip is stored apart from its image."""
    def stored():
        return set(pathlib.Path(checkpoint_dir(spark).removeprefix("file:")).glob("fieldpulse-image-strips-*"))

    aois = spark.createDataFrame([(1, "a", [0.0, 0.0, 3.0, 2.0], None, 3, 2)], AOIS)
    pixels = spark.createDataFrame([(1, dt.date(2024, 7, 1), 1, c, 1, 2, 3, 4) for c in (0, 2)] * 2, SCENE_PIXELS)
    before = stored()
    row, = write_scene_images(aois, pixels, out_dir).collect()
    assert (row.width, row.height, row.n_pixels) == (3, 2, 2) and stored() == before
    assert pathlib.Path(row.path.removeprefix("file:")).stat().st_size == row.n_bytes
