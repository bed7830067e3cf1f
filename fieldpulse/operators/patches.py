"""Connected weak areas inside fields.

Weak pixels side by side in one image row make a run.  Runs of neighbouring rows
that share a column are linked, and linked runs are a patch.  So a large patch
is a graph of a few runs a row, not of all its pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fieldpulse.operators.components import connected_components
from fieldpulse.session import checkpointed

MIN_GAP = 0.05


def weak_patches(variation: DataFrame, grids: DataFrame, min_gap: float = MIN_GAP) -> DataFrame:
    """Patches of pixels whose mean NDVI lies ``min_gap`` or more below their field's.

    ``variation`` has a row per field and pixel with ``pixel_mean`` and ``field_mean``,
    ``grids`` each field's grid (``field_id``, ``west``, ``north``, ``dx``, ``dy``).  Pixels
    belong together if they share an edge, directly or through others.  Returns a row per
    patch: its first pixel, ``n_pixels``, their share of the field, ``mean_gap`` and the
    mean of their centres.
    """
    gap = F.col("field_mean") - F.col("pixel_mean")
    pixels = checkpointed(variation.select("field_id", "px_row", "px_col", gap.alias("gap")))
    sizes = pixels.groupBy("field_id").agg(F.count(F.lit(1)).alias("n_field"))
    in_row = Window.partitionBy("field_id", "px_row").orderBy("px_col")
    runs = checkpointed(
        pixels.where(F.col("gap") >= min_gap).withColumn("run", F.col("px_col") - F.row_number().over(in_row))
        .groupBy("field_id", "px_row", "run").agg(F.min("px_col").alias("first_col"), F.max("px_col").alias("last_col"), F.sum("gap").alias("gap"))
        .select(F.struct("field_id", "px_row", "first_col").alias("node"), "field_id", "px_row", "first_col", "last_col", "gap"))
    a, b = runs.alias("a"), runs.alias("b")
    touch = F.expr("a.field_id = b.field_id AND a.px_row + 1 = b.px_row AND a.first_col <= b.last_col AND b.first_col <= a.last_col")
    labels = connected_components(a.join(b, touch).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))

    n = F.col("last_col") - F.col("first_col") + 1
    # The smallest run of a patch holds its first pixel.
    patches = (runs.join(labels, "node", "left").withColumn("patch", F.coalesce("label", "node"))
               .groupBy("patch").agg(F.sum(n).alias("n_pixels"), F.sum("gap").alias("gap"), F.sum(F.col("px_row") * n).alias("rows"),
                                     F.sum((F.col("first_col") + F.col("last_col")) / 2 * n).alias("cols"))
               .select("patch.*", "n_pixels", "gap", "rows", "cols"))
    return patches.join(sizes, "field_id").join(grids, "field_id").select(
        "field_id", F.col("px_row").alias("first_row"), "first_col", "n_pixels", (F.col("n_pixels") / F.col("n_field")).alias("field_share"),
        (F.col("gap") / F.col("n_pixels")).alias("mean_gap"),
        (F.col("west") + (F.col("cols") / F.col("n_pixels") + 0.5) * F.col("dx")).alias("x"),
        (F.col("north") - (F.col("rows") / F.col("n_pixels") + 0.5) * F.col("dy")).alias("y"))
