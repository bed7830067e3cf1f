"""Delivered files: GeoJSON field masters and date-keyed JSON scene catalogs.

A table of files has a row per file, ``aoi_id`` and ``content``.  Each file is
parsed on its own by the task that reads it and becomes typed rows, or one row
with the reason why it is rejected as a whole.  Of a repeated key in a JSON
object the last one counts.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.bands import band_in_range, parse_band
from fieldpulse.functions.dates import ISO_DATE_PATTERN
from fieldpulse.functions.geometry import MULTI_POLYGON, POLYGON
from fieldpulse.schemas import DEFAULT_AOI_NAME, DEFAULT_NIR, DEFAULT_RED, SCENE_CLOUDY, SCENE_MISSING, SCENE_PRESENT
from fieldpulse.session import ship_library

FIELD_ROWS = ("aoi_id long, reason string, aoi_name string, bbox array<double>, field_id string, crop_type string, "
              "planting_date string, geom_type string, n_vertices long, geometry string")
SCENE_ROWS = "aoi_id long, reason string, date string, status string, red string, nir string"
_ROWS_PER_BATCH = 1000


class Rejected(ValueError):
    """A file that breaks a rule; the text is the reason."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse(content: str, parse_float: Callable = float) -> dict:
    try:
        found = json.loads(content or "", parse_float=parse_float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        raise Rejected("invalid_json") from None
    if not isinstance(found, dict):
        raise Rejected("not_an_object")
    return found


def _is_date(text: object) -> bool:
    """Whether this is a real date written yyyy-MM-dd."""
    if not isinstance(text, str) or not re.fullmatch(ISO_DATE_PATTERN.strip("^$"), text):
        return False
    try:
        return bool(date.fromisoformat(text))
    except ValueError:
        return False


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool) and abs(value) <= sys.float_info.max


def _text(value: object) -> str:
    """A value as text that can be stored: halves of surrogate pairs are replaced."""
    text = value if isinstance(value, str) else json.dumps(value, default=str)
    return text.encode("utf-8", "replace").decode()


def _n_vertices(geometry: object) -> int:
    """Number of coordinate pairs of a Polygon or MultiPolygon."""
    kind = geometry.get("type") if isinstance(geometry, dict) else None
    parts = {POLYGON: lambda c: [c], MULTI_POLYGON: lambda c: c}.get(kind if isinstance(kind, str) else None)
    try:
        rings = [ring for part in parts(geometry["coordinates"]) for ring in part]
        if rings and all(ring and all(_is_number(p[0]) and _is_number(p[1]) for p in ring) for ring in rings):
            return sum(map(len, rings))
    except (TypeError, KeyError, IndexError):
        pass
    raise Rejected("bad_geometry")


def _fields(content: str) -> Iterator[dict]:
    """A row for the area of a field master, then a row for each field."""
    master = _parse(content)
    bbox, features = master.get("bbox"), master.get("features")
    if not isinstance(bbox, list) or len(bbox) != 4 or not all(map(_is_number, bbox)):
        raise Rejected("bad_bbox")
    if not isinstance(features, list):
        raise Rejected("bad_features")
    name = master.get("name")
    area = {"aoi_name": DEFAULT_AOI_NAME if name is None else _text(name), "bbox": [float(x) for x in bbox]}
    yield area
    seen = set()
    for feature in features:
        about = feature.get("properties") if isinstance(feature, dict) else None
        known = [about.get(k) if isinstance(about, dict) else None for k in ("field_id", "crop_type", "planting_date")]
        if not all(isinstance(v, str) for v in known):
            raise Rejected("bad_field")
        if not _is_date(known[2]):
            raise Rejected("bad_planting_date")
        geometry = feature.get("geometry")
        n_vertices = _n_vertices(geometry)
        if known[0] in seen:
            raise Rejected("duplicate_field_id")
        seen.add(known[0])
        yield area | {"field_id": _text(known[0]), "crop_type": _text(known[1]), "planting_date": known[2],
                      "geom_type": geometry["type"], "n_vertices": n_vertices, "geometry": _text(geometry)}


def _scenes(content: str) -> Iterator[dict]:
    """An empty row for the catalog, then a row for each date."""
    catalog = _parse(content, Decimal)
    if not all(scene is None or isinstance(scene, dict) for scene in catalog.values()):
        raise Rejected("bad_entry")

    def band(value: object) -> str | None:
        if isinstance(value, bool) or not isinstance(value, (int, Decimal, str, type(None))):
            return ""  # no number
        return None if value is None else _text(str(value))

    yield {}
    for day, scene in catalog.items():
        if _is_date(day):
            scene = {"status": SCENE_MISSING} if scene is None else scene
            status = scene.get("status")
            yield {"date": day, "status": None if status is None else _text(status),
                   "red": band(scene.get("red")), "nir": band(scene.get("nir"))}


def _parsed(files: DataFrame, parse: Callable[[str], Iterator[dict]], schema: str) -> DataFrame:
    ship_library(files.sparkSession)
    names = [column.split()[0] for column in schema.split(", ")]
    types = {"bbox": pa.list_(pa.float64()), "aoi_id": pa.int64(), "n_vertices": pa.int64()}
    arrow = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def rows(batches):
        for batch in batches:
            for aoi_id, content in zip(batch.column("aoi_id").to_pylist(), batch.column("content")):
                try:
                    found = list(parse(content.as_py()))
                except Rejected as why:
                    found = [{"reason": str(why)}]
                for at in range(0, len(found), _ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist([{"aoi_id": aoi_id} | r for r in found[at:at + _ROWS_PER_BATCH]], arrow)

    # Many large files fit into one compressed part; they are parsed by several tasks.
    return files.select("aoi_id", "content").repartition("aoi_id").mapInArrow(rows, schema)


def parse_field_masters(files: DataFrame) -> DataFrame:
    """Rows of field master files: for an accepted file one with its area
    (``aoi_name``, ``bbox``; no ``field_id``) and one for each field; for a
    rejected one a row with the ``reason``."""
    rows = _parsed(files, _fields, FIELD_ROWS)
    return rows.withColumn("planting_date", F.col("planting_date").cast("date"))


def parse_scene_catalogs(files: DataFrame) -> DataFrame:
    """Rows of scene catalog files: for an accepted file one without a ``date``
    and one for each date; for a rejected one a row with the ``reason``.

    Only present and cloudy scenes have bands: the defaults where absent, NULL
    where they are no number from 0 to 65535.
    """
    rows = _parsed(files, _scenes, SCENE_ROWS)

    def band(name: str, default: int):
        value = parse_band(F.col(name), default)
        return F.when(F.col("status").isin(SCENE_PRESENT, SCENE_CLOUDY) & band_in_range(value), value).alias(name)

    return rows.select("aoi_id", "reason", F.col("date").cast("date").alias("date"), "status",
                       band("red", DEFAULT_RED), band("nir", DEFAULT_NIR))


def accepted(rows: DataFrame, key: str) -> DataFrame:
    """The fields (``key`` field_id) or scenes (``key`` date) of parsed files."""
    return rows.where(F.col("reason").isNull() & F.col(key).isNotNull())


def rejected_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected files, whole, with the reason."""
    return files.join(rows.where(F.col("reason").isNotNull()).select("aoi_id", "reason"), "aoi_id")
