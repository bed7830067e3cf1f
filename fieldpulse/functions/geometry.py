"""GeoJSON polygon parsing and edge extraction as built-in expressions.

Polygons and MultiPolygons are normalised to one type,
``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>`` (part, ring, vertex, x/y), so both
share every later step.  Parsing uses ``from_json`` on the coordinate text,
which Spark keeps raw when the schema declares it a string.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

POLYGON = "Polygon"
MULTI_POLYGON = "MultiPolygon"
PARTS_TYPE = "array<array<array<array<double>>>>"


def parse_geometry(text: Column) -> Column:
    """Struct ``(geom_type, parts)``; ``parts`` is NULL unless the text is a
    parseable Polygon or MultiPolygon."""
    head = F.from_json(text, "type string, coordinates string")
    gtype = head["type"]
    coords = head["coordinates"]
    parts = (F.when(gtype == POLYGON,
                    F.from_json(F.concat(F.lit("["), coords, F.lit("]")), PARTS_TYPE))
             .when(gtype == MULTI_POLYGON, F.from_json(coords, PARTS_TYPE)))
    return F.struct(gtype.alias("geom_type"), parts.alias("parts"))


def parts_are_valid(parts: Column) -> Column:
    """At least one part, each with at least one ring of vertices holding a
    non-null longitude and latitude."""
    def vertex_ok(v):
        return (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull()

    def ring_ok(r):
        return (F.size(r) > 0) & F.forall(r, vertex_ok)

    def part_ok(p):
        return (F.size(p) > 0) & F.forall(p, ring_ok)

    return F.coalesce((F.size(parts) > 0) & F.forall(parts, part_ok), F.lit(False))


def n_rings(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.size(p))


def n_vertices(parts: Column) -> Column:
    return F.aggregate(F.flatten(parts), F.lit(0), lambda acc, r: acc + F.size(r))


def _all_vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def bounds(parts: Column) -> Column:
    """Struct ``(min_x, min_y, max_x, max_y)`` over every vertex."""
    verts = _all_vertices(parts)
    xs = F.transform(verts, lambda v: v[0])
    ys = F.transform(verts, lambda v: v[1])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


# Each ring yields one edge per vertex, from vertex i to vertex i + 1, the
# last one closing back to the first (zero length when the ring is already
# closed, which never straddles a scanline).
_EDGES_SQL = """
flatten(transform({parts}, (p, pi) -> flatten(transform(
  filter(p, r -> size(r) >= 2),
  r -> transform(sequence(0, size(r) - 1), i -> named_struct(
      'part', pi,
      'x1', r[i][0], 'y1', r[i][1],
      'x2', r[(i + 1) % size(r)][0], 'y2', r[(i + 1) % size(r)][1]))))))
"""


def edges(parts_column_name: str) -> Column:
    """Array of ``(part, x1, y1, x2, y2)`` edges over all parts and rings."""
    return F.expr(_EDGES_SQL.format(parts=parts_column_name))
