"""Delivered files: parsing, rejection and the product built from them.

All file contents are made up for these tests, broken ones included.
"""

import datetime as dt
import json

import pytest

from fieldpulse import jobs
from fieldpulse.sinks import writers
from tests import helpers as h


def field(field_id="f1", crop="oats", planted="2024-05-02", geometry=None):
    shape = geometry or json.loads(h.polygon(h.square(1, 1, 3, 3)))
    return {"properties": {"planting_date": planted, "crop_type": crop, "field_id": field_id}, "geometry": shape}


def master(*features, **more):
    return json.dumps({"bbox": [0, 0, 8, 8], "features": list(features)} | more)


@pytest.fixture()
def tables(spark, out_dir):
    def write(masters, catalogs=()):
        for name, files in (("field_master_files", masters), ("scene_catalog_files", catalogs)):
            rows = [(k, text) for k, text in enumerate(files) if text is not None]
            spark.createDataFrame(rows, "aoi_id long, content string").write.parquet(f"{out_dir}/{name}.parquet")
        return out_dir
    return write


def test_field_masters(spark, tables, out_dir):
    point = {"type": "Point", "coordinates": [1, 1]}
    two = json.loads(h.multipolygon([h.square(0, 0, 1, 1)], [h.square(2, 2, 3, 3), h.square(2.2, 2.2, 2.4, 2.4)]))
    root = tables([
        master(field(" Aé "), field("f2", geometry=two), name=None), master(name="empty"), master(field())[:-4],
        master(field(), bbox=[0, 0, 8]), master(features={}), master(field(crop=None)), master(field(planted="2024-02-30")),
        master(field(planted="20240502")), master(field(geometry=point)), master(field(), field()), "[]", master(field(), bbox=[0, 0, 8, True]),
        master(field(), bbox=[0, 0, 8, 10**400]), master(field(geometry={"type": "Polygon", "coordinates": [[[0, 0], [1, 10**400], [1, 0]]]}))])
    rows = {r.field_id: r for r in jobs.field_master_file_load(spark, root, f"{out_dir}/out").collect()}
    assert set(rows) == {" Aé ", "f2"}
    assert (rows["f2"].aoi_name, rows["f2"].geom_type, rows["f2"].n_vertices) == ("aoi", "MultiPolygon", 15)
    assert rows["f2"].planting_date == dt.date(2024, 5, 2) and json.loads(rows["f2"].geometry) == two
    bad = spark.read.parquet(writers.quarantine_path(f"{out_dir}/out", "field_master_files"))
    assert {r.aoi_id: r.reason for r in bad.collect()} == {
        2: "invalid_json", 3: "bad_bbox", 4: "bad_features", 5: "bad_field", 6: "bad_planting_date", 7: "bad_planting_date",
        8: "bad_geometry", 9: "duplicate_field_id", 10: "not_an_object", 11: "bad_bbox",
        12: "bad_bbox", 13: "bad_geometry"}
    assert {r.aoi_id: r.aoi_name for r in spark.read.parquet(writers.areas_path(f"{out_dir}/out")).collect()} == {0: "aoi", 1: "empty"}


def test_scene_catalogs(spark, tables):
    root = tables([], [
        '{"2024-05-01": {"status": "cloudy"}, "2024-05-01": {"status": "present", "red": " 12.9 ", "nir": 65536},'
        ' "2024-5-2": 1.5e0, "x": null}', '{"2024-05-02": null, "2024-05-03": {"red": 5}, "2024-05-04": {"status": "hazy", "nir": 7},'
        ' "2024-05-05": {"status": "cloudy", "red": -0.5, "nir": null}, "2024-05-06": {"status": "present", "red": "n/a"}, "2024-5-7": {}}',
        '{"2024-05-01": {"status": NaN}}'])
    got = {(r.aoi_id, r.date.day): (r.status, r.red, r.nir) for r in jobs.scene_catalog_file_load(spark, root).collect()}
    assert got == {(1, 2): ("missing", None, None), (1, 3): (None, None, None), (1, 4): ("hazy", None, None),
                   (1, 5): ("cloudy", 0, 6000), (1, 6): ("present", None, 6000)}


def test_repeated_keys_count_once(spark, tables):
    root = tables([], ['{"2024-05-01": {"status": "cloudy"}, "2024-05-01": {"status": "present", "red": " 12.9 ", "nir": 65536}}'])
    assert [tuple(r) for r in jobs.scene_catalog_file_load(spark, root).collect()] == [(0, dt.date(2024, 5, 1), "present", 12, None)]


def test_product_from_files(spark, tables, out_dir):
    """Areas share field ids; only the first is free of faults."""
    scenes = '{"2024-05-01": {"status": "present"}, "2024-05-02": {"status": "present", "red": 100, "nir": 300}, "2024-05-03": {"status": "cloudy"}}'
    tiny = json.loads(h.polygon(h.square(1.01, 1.01, 1.02, 1.02)))
    root = tables([master(field()), master(field(geometry=tiny)), master(field()), master(field()), None, "?", master(field())],
                  [scenes, scenes, '{"2024-05-03": {"status": "hazy"}}', None, scenes, scenes, '{"2024-05-03": {"status": "cloudy", "red": 70000}}'])
    rows = jobs.field_days_from_files(spark, root, "2024-05-01", "2024-05-04", f"{out_dir}/out").collect()
    assert {(r.aoi_id, r.date.day): (r.status, r.ndvi) for r in rows} == {
        (0, 1): ("ineligible", None), (0, 2): ("observed", 0.5), (0, 3): ("cloudy", None), (0, 4): ("missing-scene", None)}
    assert {tuple(r) for r in spark.read.parquet(writers.rejections_path(f"{out_dir}/out")).collect()} == {
        (1, "uncovered_field"), (2, "bad_scene_status"), (3, "catalog_file_absent"), (4, "master_file_absent"),
        (5, "master_file_rejected"), (6, "bad_band")}
