"""Input schemas, status names, defaults and output column orders."""

from __future__ import annotations

from pyspark.sql import types as T

# Scene statuses a catalog entry may carry (matched case-sensitively).
SCENE_PRESENT = "present"
SCENE_CLOUDY = "cloudy"
SCENE_MISSING = "missing"
SCENE_STATUSES = (SCENE_PRESENT, SCENE_CLOUDY, SCENE_MISSING)

# Field-day statuses, in the order the classification rule tests them.
INELIGIBLE = "ineligible"
MISSING_SCENE = "missing-scene"
CLOUDY = "cloudy"
OBSERVED = "observed"

# Band values a present or cloudy scene carries when the catalog omits them.
DEFAULT_RED = 2000
DEFAULT_NIR = 6000
# Stand-in rasters burn these constant blue and green samples.
STANDIN_BLUE = 1200
STANDIN_GREEN = 1400
# Samples are 16-bit unsigned integers.
BAND_MIN = 0
BAND_MAX = 65535
# Band names of the four-band scene images, in file order.
BAND_NAMES = ("B02", "B03", "B04", "B08")

# Every grid is longitude/latitude on WGS 84, whatever an input declares.
GRID_CRS = "EPSG:4326"
DEFAULT_AOI_NAME = "aoi"

# Reasons an AOI's run is rejected.
BAD_SCENE_STATUS = "bad_scene_status"
BAD_BAND = "bad_band"
BAD_FIELD = "bad_field"
DUPLICATE_FIELD = "duplicate_field"
NO_FIELDS = "no_fields"
UNCOVERED_FIELD = "uncovered_field"
FIELD_CHECK_REASONS = (BAD_FIELD, DUPLICATE_FIELD, NO_FIELDS)

AOIS = T.StructType([
    T.StructField("aoi_id", T.LongType()),
    T.StructField("aoi_name", T.StringType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("crs", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])

FIELD_FEATURES = T.StructType([
    T.StructField("field_id", T.StringType()),
    T.StructField("aoi_id", T.LongType()),
    T.StructField("crop_type", T.StringType()),
    T.StructField("planting_date", T.StringType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

SCENE_CATALOG = T.StructType([
    T.StructField("aoi_id", T.LongType()),
    T.StructField("date_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("red", T.StringType()),
    T.StructField("nir", T.StringType()),
    T.StructField("cloud_cover", T.DoubleType()),
    T.StructField("entry_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SCENE_PIXELS = T.StructType([
    T.StructField("aoi_id", T.LongType()),
    T.StructField("scene_date", T.DateType()),
    T.StructField("px_row", T.IntegerType()),
    T.StructField("px_col", T.IntegerType()),
    T.StructField("b02", T.IntegerType()),
    T.StructField("b03", T.IntegerType()),
    T.StructField("b04", T.IntegerType()),
    T.StructField("b08", T.IntegerType()),
])

_NDVI_STATS = T.StructType([
    T.StructField("mean", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])

TASK_RESULTS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("crop_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("days_since_planting", T.IntegerType()),
    T.StructField("statistics", T.StructType([T.StructField("ndvi", _NDVI_STATS)])),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

INPUT_SCHEMAS = {
    "aois": AOIS,
    "field_features": FIELD_FEATURES,
    "scene_catalog": SCENE_CATALOG,
    "scene_pixels": SCENE_PIXELS,
    "task_results": TASK_RESULTS,
}

# The stored field-day product.
FIELD_DAYS = T.StructType([
    T.StructField("field_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("ndvi", T.DoubleType()),
    T.StructField("crop_type", T.StringType()),
    T.StructField("planting_date", T.DateType()),
])
FIELD_DAYS_COLUMNS = [f.name for f in FIELD_DAYS.fields]

# Scene records of the landing area (the date comes from the folder name).
SCENE_RECORD = T.StructType([
    T.StructField("aoi_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("red", T.IntegerType()),
    T.StructField("nir", T.IntegerType()),
    T.StructField("date", T.DateType()),
])
