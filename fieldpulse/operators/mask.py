"""Polygon masks: which grid pixels have their centre inside each field.

A pixel centre is inside a polygon when a ray from it crosses the polygon's
rings (outer and holes together) an odd number of times; a MultiPolygon is
the union of its parts.  Rather than testing every pixel of a bounding box
against every edge, the mask is built by scanlines:

1. each edge is exploded to the pixel rows whose centre latitude it
   straddles (most edges span one or two rows), giving one crossing
   longitude per (edge, row);
2. crossings are grouped per (field, row) and sorted by (part, longitude);
   within a part consecutive pairs bound the inside stretches, so a centre
   with ``x`` in ``[x0, x1)``, ``[x2, x3)``... of its part is inside;
3. each stretch becomes a column range, exploded to pixels, and pixels
   covered by two parts of a MultiPolygon are kept once.

Work is proportional to edges x rows spanned plus pixels inside, never
pixels x vertices, and the largest group is one row of one field, so a huge
polygon is spread over many tasks.  Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.geometry import bounds, edges
from fieldpulse.sources.aois import aoi_grids
from fieldpulse.sources.fields import field_check_rejections, valid_fields

MASK_COLUMNS = ["field_id", "aoi_id", "px_row", "px_col"]


def _clip(value, low, high):
    return F.least(F.greatest(value, F.lit(low)), high)


def polygon_mask_of(fields: DataFrame) -> DataFrame:
    """Mask rows ``(field_id, aoi_id, px_row, px_col)`` for typed fields
    carrying ``parts`` and their grid (``west, north, dx, dy, width, height``)."""
    e = (fields.select("field_id", "aoi_id", "west", "north", "dx", "dy", "width", "height",
                       F.explode(edges("parts")).alias("e"))
         .select("field_id", "aoi_id", "west", "north", "dx", "dy", "width", "height",
                 F.col("e.part").alias("part"), F.col("e.x1").alias("x1"), F.col("e.y1").alias("y1"),
                 F.col("e.x2").alias("x2"), F.col("e.y2").alias("y2")))

    # Candidate rows of an edge, one row wider on each side than its
    # latitude span; clipped to the grid in floating point before casting.
    top = (F.col("north") - F.greatest("y1", "y2")) / F.col("dy") - 0.5
    bottom = (F.col("north") - F.least("y1", "y2")) / F.col("dy") - 0.5
    height = F.col("height").cast("double")
    row_lo = F.floor(_clip(top, -2.0, height + 1.0)).cast("int") - 1
    row_hi = F.ceil(_clip(bottom, -2.0, height + 1.0)).cast("int") + 1
    e = (e.withColumn("row_lo", F.greatest(row_lo, F.lit(0)))
         .withColumn("row_hi", F.least(row_hi, F.col("height") - 1))
         .where(F.col("row_lo") <= F.col("row_hi")))

    rows = e.select("field_id", "aoi_id", "west", "north", "dx", "dy", "width",
                    "part", "x1", "y1", "x2", "y2",
                    F.explode(F.sequence("row_lo", "row_hi")).alias("px_row"))
    y = F.col("north") - (F.col("px_row").cast("double") + 0.5) * F.col("dy")
    rows = rows.withColumn("y", y).where((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y")))
    crossing = F.col("x1") + (F.col("y") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = rows.select("field_id", "aoi_id", "px_row", "west", "dx", "width", "part",
                            crossing.alias("xi"))

    per_row = crossings.groupBy("field_id", "aoi_id", "px_row").agg(
        F.array_sort(F.collect_list(F.struct("part", "xi"))).alias("xs"),
        F.first("west").alias("west"), F.first("dx").alias("dx"), F.first("width").alias("width"),
    )
    stretches = per_row.select(
        "field_id", "aoi_id", "px_row", "west", "dx", "width",
        F.explode(F.expr(
            "transform(sequence(0, CAST(size(xs) / 2 AS INT) - 1),"
            " k -> named_struct('a', xs[2 * k].xi, 'b', xs[2 * k + 1].xi))")).alias("s"))

    # First column whose centre is >= a, last column whose centre is < b.
    # The estimate from division can be one off; the centre formula itself
    # settles it, so the result equals a direct per-pixel test.
    def centre(c):
        return F.col("west") + (c.cast("double") + 0.5) * F.col("dx")

    width = F.col("width").cast("double")
    lo0 = F.ceil(_clip((F.col("s.a") - F.col("west")) / F.col("dx") - 0.5, -2.0, width + 1.0)).cast("int")
    hi0 = F.ceil(_clip((F.col("s.b") - F.col("west")) / F.col("dx") - 0.5, -2.0, width + 1.0)).cast("int") - 1
    cols = stretches.withColumn("lo0", lo0).withColumn("hi0", hi0)
    lo = (F.when(centre(F.col("lo0") - 1) >= F.col("s.a"), F.col("lo0") - 1)
          .when(centre(F.col("lo0")) < F.col("s.a"), F.col("lo0") + 1)
          .otherwise(F.col("lo0")))
    hi = (F.when(centre(F.col("hi0") + 1) < F.col("s.b"), F.col("hi0") + 1)
          .when(centre(F.col("hi0")) >= F.col("s.b"), F.col("hi0") - 1)
          .otherwise(F.col("hi0")))
    cols = (cols.withColumn("lo", F.greatest(lo, F.lit(0)))
            .withColumn("hi", F.least(hi, F.col("width") - 1))
            .where(F.col("lo") <= F.col("hi")))
    pixels = cols.select("field_id", "aoi_id", "px_row",
                         F.explode(F.sequence("lo", "hi")).alias("px_col"))
    # Parts of a MultiPolygon may overlap; the shuffle above is keyed by
    # (field, AOI, row), which already clusters this key, so no new exchange.
    return pixels.dropDuplicates(MASK_COLUMNS).select(*MASK_COLUMNS)


def polygon_mask(aois: DataFrame, features: DataFrame) -> DataFrame:
    """Mask rows of every field of the AOIs passing the field checks."""
    return polygon_mask_of(valid_fields(aois, features))


def field_pixel_counts(aois: DataFrame, features: DataFrame, mask: DataFrame | None = None) -> DataFrame:
    """Pixels covered per field, 0 for a field covering no centre."""
    fields = valid_fields(aois, features).select("field_id", "aoi_id")
    mask = polygon_mask(aois, features) if mask is None else mask
    counts = mask.groupBy("field_id").agg(F.count(F.lit(1)).alias("n_pixels"))
    return (fields.join(counts, "field_id", "left")
            .select("field_id", "aoi_id", F.coalesce("n_pixels", F.lit(0)).cast("bigint").alias("n_pixels")))


def fields_without_pixels(aois: DataFrame, features: DataFrame) -> DataFrame:
    """Fields whose polygon holds no pixel centre, with the cause.

    ``off_grid`` when the polygon's coordinate bounding box misses the AOI
    bounding box, otherwise ``no_centre`` (too small or between centres).
    """
    fields = valid_fields(aois, features)
    mask = polygon_mask_of(fields)
    empty = fields.join(mask.select("field_id").distinct(), "field_id", "left_anti")
    b = bounds(F.col("parts"))
    misses = ((b["max_x"] < F.col("west")) | (b["min_x"] > F.col("east"))
              | (b["max_y"] < F.col("south")) | (b["min_y"] > F.col("north")))
    return empty.select("field_id", "aoi_id",
                        F.when(misses, "off_grid").otherwise("no_centre").alias("reason"))


def pixel_field_sets(mask: DataFrame) -> DataFrame:
    """Distinct sets of fields sharing pixels, with how many pixels each set covers.

    Pixels are grouped by their position (spread over the whole grid), and
    the sorted list of fields covering each shared pixel is then counted per
    distinct list, so the many pixels of one overlap collapse into one row
    before any pair is formed.
    """
    per_pixel = (mask.groupBy("aoi_id", "px_row", "px_col")
                 .agg(F.array_sort(F.collect_set("field_id")).alias("fields"))
                 .where(F.size("fields") > 1))
    return per_pixel.groupBy("aoi_id", "fields").agg(F.count(F.lit(1)).alias("n_pixels"))


_PAIRS_SQL = """
flatten(transform(sequence(0, size(fields) - 2),
  i -> transform(slice(fields, i + 2, size(fields) - i - 1),
                 b -> named_struct('field_a', fields[i], 'field_b', b))))
"""


def overlapping_fields(aois: DataFrame, features: DataFrame, mask: DataFrame | None = None) -> DataFrame:
    """Unordered pairs of fields of one AOI sharing pixels, ``field_a < field_b``.

    Pairs are formed once per distinct set of co-covering fields (see
    ``pixel_field_sets``), and every pair formed is a pair of the result.
    """
    mask = polygon_mask(aois, features) if mask is None else mask
    sets = pixel_field_sets(mask)
    pairs = sets.select("aoi_id", "n_pixels", F.explode(F.expr(_PAIRS_SQL)).alias("p"))
    return (pairs.groupBy("aoi_id", F.col("p.field_a").alias("field_a"), F.col("p.field_b").alias("field_b"))
            .agg(F.sum("n_pixels").cast("bigint").alias("shared_pixels")))


def aoi_field_coverage(aois: DataFrame, features: DataFrame) -> DataFrame:
    """Share of each AOI grid covered by at least one field."""
    fields = valid_fields(aois, features)
    mask = polygon_mask_of(fields)
    covered = (mask.select("aoi_id", "px_row", "px_col").distinct()
               .groupBy("aoi_id").agg(F.count(F.lit(1)).alias("covered_pixels")))
    n_fields = fields.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_fields"))
    grid = aois.select("aoi_id", (F.col("width").cast("bigint") * F.col("height")).alias("grid_pixels"))
    out = grid.join(covered, "aoi_id", "left").join(n_fields, "aoi_id", "left")
    covered_px = F.coalesce("covered_pixels", F.lit(0)).cast("bigint")
    return out.select(
        "aoi_id", "grid_pixels", covered_px.alias("covered_pixels"),
        F.try_divide(covered_px.cast("double"), F.col("grid_pixels").cast("double")).alias("share"),
        F.coalesce("n_fields", F.lit(0)).cast("bigint").alias("n_fields"))


__all__ = ["polygon_mask", "polygon_mask_of", "field_pixel_counts", "fields_without_pixels",
           "overlapping_fields", "aoi_field_coverage", "aoi_grids", "field_check_rejections"]


# Reference SQL (DuckDB): a direct per-pixel ray-casting test of every grid
# centre against every edge, an independent algorithm from the scanlines
# above.  CTEs: fpix, fedges, mask (needs vfields).
MASK_CTE = """
fpix AS (
  SELECT v.field_id, v.aoi_id, r.px_row, c.px_col,
         v.west + (c.px_col + 0.5) * v.dx AS x, v.north - (r.px_row + 0.5) * v.dy AS y
  FROM vfields v, LATERAL (SELECT unnest(range(v.height)) AS px_row) r,
       LATERAL (SELECT unnest(range(v.width)) AS px_col) c
),
fparts AS (
  SELECT field_id, unnest(parts) AS part, unnest(range(len(parts))) AS pi FROM vfields
),
frings AS (SELECT field_id, pi, unnest(part) AS ring FROM fparts),
fedges AS (
  SELECT field_id, pi, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM (SELECT field_id, pi, ring, unnest(range(1, len(ring) + 1)) AS i FROM frings)
),
fcross AS (
  SELECT p.field_id, p.aoi_id, p.px_row, p.px_col, e.pi,
         count(*) FILTER (WHERE (e.y1 > p.y) != (e.y2 > p.y)
                            AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) AS n
  FROM fpix p JOIN fedges e ON e.field_id = p.field_id
  GROUP BY ALL
),
mask AS (
  SELECT DISTINCT field_id, aoi_id, CAST(px_row AS INTEGER) AS px_row, CAST(px_col AS INTEGER) AS px_col
  FROM fcross WHERE n % 2 = 1
)"""

POLYGON_MASK_SQL = "SELECT field_id, aoi_id, px_row, px_col FROM mask"

FIELD_PIXEL_COUNTS_SQL = """
SELECT v.field_id, v.aoi_id, count(m.px_row) AS n_pixels
FROM vfields v LEFT JOIN mask m ON m.field_id = v.field_id GROUP BY ALL"""

AOI_FIELD_COVERAGE_SQL = """
SELECT a.aoi_id, CAST(a.width AS BIGINT) * a.height AS grid_pixels,
       coalesce(c.covered, 0) AS covered_pixels,
       coalesce(c.covered, 0)::DOUBLE / (CAST(a.width AS BIGINT) * a.height) AS share,
       coalesce(n.n_fields, 0) AS n_fields
FROM aois a
LEFT JOIN (SELECT aoi_id, count(*) AS covered FROM (SELECT DISTINCT aoi_id, px_row, px_col FROM mask) GROUP BY aoi_id) c
  ON c.aoi_id = a.aoi_id
LEFT JOIN (SELECT aoi_id, count(*) AS n_fields FROM vfields GROUP BY aoi_id) n ON n.aoi_id = a.aoi_id"""

OVERLAPPING_FIELDS_SQL = """
SELECT a.aoi_id, a.field_id AS field_a, b.field_id AS field_b, count(*) AS shared_pixels
FROM mask a JOIN mask b ON a.aoi_id = b.aoi_id AND a.px_row = b.px_row AND a.px_col = b.px_col
WHERE a.field_id < b.field_id GROUP BY ALL"""

FIELDS_WITHOUT_PIXELS_SQL = """
SELECT v.field_id, v.aoi_id,
  CASE WHEN list_max(list_transform(flatten(flatten(v.parts)), lambda p: p[1])) < v.west
         OR list_min(list_transform(flatten(flatten(v.parts)), lambda p: p[1])) > v.east
         OR list_max(list_transform(flatten(flatten(v.parts)), lambda p: p[2])) < v.south
         OR list_min(list_transform(flatten(flatten(v.parts)), lambda p: p[2])) > v.north
       THEN 'off_grid' ELSE 'no_centre' END AS reason
FROM vfields v WHERE v.field_id NOT IN (SELECT field_id FROM mask)"""
