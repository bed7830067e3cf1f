"""Connected components of a graph given as a table of links.

Labels start as the node's own id; each round every node takes the smallest
label among itself and its neighbours, then jumps to the label of its label
(pointer jumping), which halves long chains every round.  Rounds repeat until
no label changes, however long the chains are.  Each round's labels are
written as a table in the shared checkpoint folder and read back, so every
round is computed once, lineage stays short and a lost executor only
recomputes one round; the table of the round before is then deleted.  Joins
on a hot label are split by adaptive execution: the other side has one row
per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.session import checkpointed, drop_scratch, scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; the label is the
    smallest node id of its component (binary order for strings)."""
    spark = links.sparkSession
    edges = checkpointed(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
             .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
             .distinct())
    path = scratch_folder(spark, "labels")
    labels = checkpointed(edges.groupBy("src").agg(F.min("dst").alias("m"))
                          .select(F.col("src").alias("node"), F.least("src", "m").alias("label")), path)
    while True:
        # Smallest label among the node and its neighbours.
        neighbour = (edges.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "l"), "dst")
                     .groupBy("src").agg(F.min("l").alias("nl")))
        hooked = (labels.join(neighbour.withColumnRenamed("src", "node"), "node", "left")
                  .select("node", F.col("label").alias("old"),
                          F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Pointer jumping: take the label of the current label.
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        previous, path = path, scratch_folder(spark, "labels")
        labels = checkpointed(hooked.join(parent, "label", "left")
                              .select("node", "old", F.least("label", F.coalesce("pl", "label")).alias("label")), path)
        drop_scratch(spark, previous)
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", "label")


def overlap_groups(pairs: DataFrame) -> DataFrame:
    """Groups of fields connected through shared pixels.

    ``pairs`` is the overlapping-fields result (``field_a, field_b``).
    """
    links = pairs.select(F.col("field_a").alias("a"), F.col("field_b").alias("b"))
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("field_id"), F.col("label").alias("group_id"), "group_size"))


# Reference SQL (DuckDB): components as the transitive closure of the links
# (needs the overlap pairs as ``pairs(field_a, field_b)``).
OVERLAP_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT field_a AS a, field_b AS b FROM pairs UNION SELECT field_b, field_a FROM pairs
), reach(a, b) AS (
  SELECT a, a FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), groups AS (SELECT a AS field_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT field_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
