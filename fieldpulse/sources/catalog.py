"""The scene catalog feed resolved to one current entry per AOI and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.dates import check_range, strict_date


def canonical_entries(catalog: DataFrame) -> DataFrame:
    """Feed rows whose key is a canonical ``yyyy-MM-dd`` date, with ``date``."""
    return (catalog.withColumn("date", strict_date(F.col("date_key")))
            .where(F.col("date").isNotNull()))


def scene_catalog_scan(catalog: DataFrame, start=None, end=None) -> DataFrame:
    """One row per AOI and canonical date: the entry with the highest
    ``entry_seq`` wins (a replayed identical row counts once).

    ``n_entries`` counts distinct ``entry_seq`` values for the key.  With a
    range, only its dates are resolved.  A hash aggregate with partial
    aggregation before the shuffle; keys spread over AOIs and dates, so a
    large AOI does not land in one task.
    """
    entries = canonical_entries(catalog)
    if start is not None or end is not None:
        s, e = check_range(start, end)
        entries = entries.where(F.col("date").between(F.lit(s), F.lit(e)))
    winner = F.max_by(F.struct("status", "red", "nir", "cloud_cover", "received_at"),
                      F.col("entry_seq"))
    resolved = entries.groupBy("aoi_id", "date").agg(
        winner.alias("w"),
        F.count_distinct("entry_seq").alias("n_entries"),
    )
    return resolved.select(
        "aoi_id", "date",
        F.col("w.status").alias("status"), F.col("w.red").alias("red"),
        F.col("w.nir").alias("nir"), F.col("w.cloud_cover").alias("cloud_cover"),
        "n_entries", F.col("w.received_at").alias("received_at"),
    )


# Reference SQL (DuckDB).  CTEs: entries (canonical, copies removed), winners.
CATALOG_CTE = """
entries AS (
  SELECT DISTINCT aoi_id, date_key, status, red, nir, cloud_cover, entry_seq, received_at,
         CAST(try_strptime(date_key, '%Y-%m-%d') AS DATE) AS date
  FROM scene_catalog
  WHERE regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date_key, '%Y-%m-%d') IS NOT NULL
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY aoi_id, date ORDER BY entry_seq DESC) AS rn,
           count(*) OVER (PARTITION BY aoi_id, date) AS n_entries
    FROM entries e) WHERE rn = 1
)"""

SCENE_CATALOG_SCAN_SQL = """
SELECT aoi_id, date, status, red, nir, cloud_cover, n_entries FROM winners"""
