"""Field master rows: typed fields, parsed geometry and field checks.

A field master row is valid when it has an id, a crop, a strict ISO
planting date and a parseable Polygon or MultiPolygon.  An AOI whose master
holds any invalid row, an id listed more than once (here or in another
AOI), or no row at all is rejected as a whole, because merging or dropping
some of its fields would silently change its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.dates import strict_date
from fieldpulse.functions.geometry import (n_rings, n_vertices, parse_geometry,
                                           parts_are_valid)
from fieldpulse.schemas import BAD_FIELD, DUPLICATE_FIELD, NO_FIELDS
from fieldpulse.sources.aois import aoi_grids


def parse_features(features: DataFrame) -> DataFrame:
    """Every feature row with ``planting`` (DATE), ``geom_type``, ``parts``
    and ``geometry_ok``."""
    geo = parse_geometry(F.col("geometry"))
    return (features
            .withColumn("planting", strict_date(F.col("planting_date")))
            .withColumn("_geo", geo)
            .withColumn("geom_type", F.col("_geo.geom_type"))
            .withColumn("parts", F.col("_geo.parts"))
            .withColumn("geometry_ok", F.col("geometry").isNotNull() & parts_are_valid(F.col("parts")))
            .drop("_geo"))


def _id_counts(features: DataFrame) -> DataFrame:
    """Rows per field id over the whole master (every AOI)."""
    return (features.where(F.col("field_id").isNotNull())
            .groupBy("field_id").agg(F.count(F.lit(1)).alias("id_rows")))


def with_checks(rows: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Parsed rows plus ``bad_row`` and ``duplicated`` flags.

    Ids are counted over ``features`` (default: ``rows`` themselves).
    """
    parsed = parse_features(rows)
    bad = (F.col("field_id").isNull() | F.col("crop_type").isNull()
           | F.col("planting").isNull() | ~F.col("geometry_ok"))
    counts = _id_counts(rows if features is None else features)
    return (parsed.join(counts, "field_id", "left")
            .withColumn("bad_row", bad)
            .withColumn("duplicated", F.coalesce(F.col("id_rows") > 1, F.lit(False))))


def field_check_rejections(aois: DataFrame, features: DataFrame) -> DataFrame:
    """``(aoi_id, reason, n_items)`` for the field checks of an AOI.

    ``bad_field`` and ``duplicate_field`` count offending rows;
    ``no_fields`` marks an AOI without any row (``n_items`` 0).
    """
    checked = with_checks(features)
    per_aoi = checked.groupBy("aoi_id").agg(
        F.count_if(F.col("bad_row")).alias(BAD_FIELD),
        F.count_if(F.col("duplicated")).alias(DUPLICATE_FIELD),
    )
    known = aois.select("aoi_id")
    flagged = per_aoi.join(known, "aoi_id", "left_semi").select(
        "aoi_id",
        F.explode(F.array(
            F.struct(F.lit(BAD_FIELD).alias("reason"), F.col(BAD_FIELD).alias("n_items")),
            F.struct(F.lit(DUPLICATE_FIELD).alias("reason"), F.col(DUPLICATE_FIELD).alias("n_items")),
        )).alias("r"),
    ).select("aoi_id", "r.reason", "r.n_items").where(F.col("n_items") > 0)
    empty = (known.join(features.select("aoi_id"), "aoi_id", "left_anti")
             .select("aoi_id", F.lit(NO_FIELDS).alias("reason"), F.lit(0).cast("bigint").alias("n_items")))
    return flagged.unionByName(empty)


def valid_fields(aois: DataFrame, features: DataFrame) -> DataFrame:
    """Typed fields of the AOIs that pass the field checks, with their grid.

    Columns: field_id, aoi_id, crop_type, planting_date (DATE), geom_type,
    parts, plus the grid's west, south, east, north, dx, dy, width, height.
    """
    rejected = field_check_rejections(aois, features).select("aoi_id")
    parsed = parse_features(features).join(rejected, "aoi_id", "left_anti")
    return (parsed.join(aoi_grids(aois), "aoi_id")
            .select("field_id", "aoi_id", "crop_type",
                    F.col("planting").alias("planting_date"), "geom_type", "parts",
                    "west", "south", "east", "north", "dx", "dy", "width", "height"))


def field_master_scan(aois: DataFrame, features: DataFrame) -> DataFrame:
    """Typed field rows with geometry summaries; other properties dropped."""
    fields = valid_fields(aois, features)
    parts = F.col("parts")
    return fields.select(
        "field_id", "aoi_id", "crop_type", "planting_date", "geom_type",
        F.size(parts).alias("n_parts"),
        n_rings(parts).alias("n_rings"),
        n_vertices(parts).alias("n_vertices"),
    )


def field_master_validation(aois: DataFrame, features: DataFrame) -> DataFrame:
    """Every bad field master row with the first failing check.

    Checks in order: missing_aoi, null_field_id, null_crop_type,
    bad_planting_date, bad_geometry, duplicate_field_id.  Identical copies
    of a row are listed once per copy, with ``row_count`` copies.  All columns
    of the row are kept beside ``reason`` and ``row_count``.
    """
    copies = features.groupBy(*features.columns).agg(F.count(F.lit(1)).alias("row_count"))
    checked = (with_checks(copies, features)
               .join(aois.select("aoi_id", F.lit(True).alias("aoi_known")), "aoi_id", "left"))
    reason = (F.when(F.col("aoi_known").isNull(), "missing_aoi")
              .when(F.col("field_id").isNull(), "null_field_id")
              .when(F.col("crop_type").isNull(), "null_crop_type")
              .when(F.col("planting").isNull(), "bad_planting_date")
              .when(~F.col("geometry_ok"), "bad_geometry")
              .when(F.col("duplicated"), "duplicate_field_id"))
    bad = checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return bad.select(*features.columns, "reason", "row_count",
                      F.explode(F.sequence(F.lit(1), F.col("row_count"))).alias("_copy")
                      ).drop("_copy")


# Reference SQL (DuckDB) of the field checks, written from the rules above
# with DuckDB's own JSON functions.  CTEs: feat, fchk, field_rej, grid, vfields.
FIELD_CHECKS_CTE = """
feat AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(planting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(planting_date, '%Y-%m-%d') AS DATE) END AS planting,
    CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype
  FROM field_features f
),
feat_parts AS (
  SELECT *,
    CASE WHEN gtype = 'Polygon'
              AND try(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])) IS NOT NULL
         THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
         WHEN gtype = 'MultiPolygon'
         THEN try(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])) END AS parts
  FROM feat
),
feat_ok AS (
  SELECT *,
    coalesce(geometry IS NOT NULL AND len(parts) > 0 AND list_bool_and(list_transform(parts, lambda p:
        len(p) > 0 AND list_bool_and(list_transform(p, lambda r:
            len(r) > 0 AND list_bool_and(list_transform(r, lambda v:
                len(v) >= 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL)))))), false) AS geom_ok
  FROM feat_parts
),
id_counts AS (
  SELECT field_id, count(*) AS n FROM field_features WHERE field_id IS NOT NULL GROUP BY field_id
),
fchk AS (
  SELECT f.*,
    (f.field_id IS NULL OR f.crop_type IS NULL OR f.planting IS NULL OR NOT f.geom_ok) AS bad_row,
    coalesce(ic.n, 0) > 1 AS dup
  FROM feat_ok f LEFT JOIN id_counts ic ON ic.field_id = f.field_id
),
field_rej AS (
  SELECT aoi_id, 'bad_field' AS reason, count(*) AS n_items FROM fchk
  WHERE bad_row AND aoi_id IN (SELECT aoi_id FROM aois) GROUP BY aoi_id
  UNION ALL
  SELECT aoi_id, 'duplicate_field', count(*) FROM fchk
  WHERE dup AND aoi_id IN (SELECT aoi_id FROM aois) GROUP BY aoi_id
  UNION ALL
  SELECT aoi_id, 'no_fields', 0 FROM aois
  WHERE aoi_id NOT IN (SELECT aoi_id FROM field_features WHERE aoi_id IS NOT NULL)
),
grid AS (
  SELECT aoi_id, bbox[1] AS west, bbox[2] AS south, bbox[3] AS east, bbox[4] AS north,
         width, height, (bbox[3] - bbox[1]) / width AS dx, (bbox[4] - bbox[2]) / height AS dy
  FROM aois
),
vfields AS (
  SELECT f.field_id, f.aoi_id, f.crop_type, f.planting AS planting_date, f.gtype, f.parts,
         g.west, g.south, g.east, g.north, g.width, g.height, g.dx, g.dy
  FROM fchk f JOIN grid g ON g.aoi_id = f.aoi_id
  WHERE f.aoi_id NOT IN (SELECT aoi_id FROM field_rej)
)"""

FIELD_MASTER_SCAN_SQL = """
SELECT field_id, aoi_id, crop_type, planting_date, gtype AS geom_type,
       CAST(len(parts) AS INTEGER) AS n_parts,
       CAST(list_sum(list_transform(parts, lambda p: len(p))) AS INTEGER) AS n_rings,
       CAST(list_sum(list_transform(parts, lambda p: list_sum(list_transform(p, lambda r: len(r))))) AS INTEGER) AS n_vertices
FROM vfields"""
FIELD_MASTER_VALIDATION_SQL = """
SELECT field_id, aoi_id, reason,
       count(*) OVER (PARTITION BY field_id, aoi_id, crop_type, planting_date, field_name, geometry) AS row_count
FROM (
  SELECT *,
    CASE WHEN aoi_id NOT IN (SELECT aoi_id FROM aois) THEN 'missing_aoi'
         WHEN field_id IS NULL THEN 'null_field_id'
         WHEN crop_type IS NULL THEN 'null_crop_type'
         WHEN planting IS NULL THEN 'bad_planting_date'
         WHEN NOT geom_ok THEN 'bad_geometry'
         WHEN dup THEN 'duplicate_field_id' END AS reason
  FROM fchk
) WHERE reason IS NOT NULL"""
