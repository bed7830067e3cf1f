"""Scene resolution and catalog / raster bookkeeping.

``scene_lookup`` is the heart: for every AOI and date of a range it gives
the resolved scene status and band values.  The date axis is generated with
``explode(sequence(...))`` per AOI (no join to a date table), and the
catalog side is aggregated per (AOI, date) with partial aggregation before
its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldpulse.functions.bands import band_in_range, parse_band, pixel_ndvi
from fieldpulse.functions.dates import check_range, date_sequence, range_days
from fieldpulse.schemas import (BAND_NAMES, DEFAULT_AOI_NAME, DEFAULT_NIR, DEFAULT_RED,
                                GRID_CRS, SCENE_CLOUDY, SCENE_MISSING, SCENE_PRESENT,
                                SCENE_STATUSES, STANDIN_BLUE, STANDIN_GREEN)
from fieldpulse.session import broadcast_if_small, checkpointed, spread
from fieldpulse.sources.aois import grid_cells
from fieldpulse.sources.catalog import canonical_entries, scene_catalog_scan
from fieldpulse.sources.pixels import distinct_pixels, pixel_counts, pixel_rows

HAS_RASTER = (SCENE_PRESENT, SCENE_CLOUDY)


def aoi_dates(aois: DataFrame, start, end) -> DataFrame:
    """Every (aoi_id, date) of the range."""
    return aois.select("aoi_id", F.explode(date_sequence(start, end)).alias("date"))


def scene_lookup(aois: DataFrame, catalog: DataFrame, start, end) -> DataFrame:
    """Resolved scene per AOI and date of the range.

    No entry gives ``missing``; otherwise the winning entry's status as
    given (case-sensitive, possibly NULL or unknown).  ``red``/``nir`` are
    parsed only for present or cloudy scenes (2000 / 6000 when absent,
    NULL when not a number).
    """
    resolved = (scene_catalog_scan(catalog, start, end)
                .select("aoi_id", "date", "status", "red", "nir", "cloud_cover",
                        F.lit(True).alias("has_entry")))
    grid = aoi_dates(aois, start, end).join(resolved, ["aoi_id", "date"], "left")
    status = F.when(F.col("has_entry").isNull(), F.lit(SCENE_MISSING)).otherwise(F.col("status"))
    raster = status.isin(*HAS_RASTER)
    return grid.select(
        "aoi_id", "date", status.alias("scene_status"),
        F.when(raster, parse_band(F.col("red"), DEFAULT_RED)).alias("red"),
        F.when(raster, parse_band(F.col("nir"), DEFAULT_NIR)).alias("nir"),
        "cloud_cover",
    )


def known_status(status) -> F.Column:
    """True only for an exact present / cloudy / missing status."""
    return F.coalesce(status.isin(*SCENE_STATUSES), F.lit(False))


def scene_band_defaults(lookup: DataFrame) -> DataFrame:
    """Resolved present / cloudy scenes with their bands and a validity flag."""
    return (lookup.where(F.col("scene_status").isin(*HAS_RASTER))
            .select("aoi_id", "date", "scene_status", "red", "nir",
                    (band_in_range(F.col("red")) & band_in_range(F.col("nir"))).alias("valid")))


def invalid_scenes(lookup: DataFrame) -> DataFrame:
    """In-range dates whose winning status is NULL or unknown."""
    return (lookup.where(~known_status(F.col("scene_status")))
            .select("aoi_id", "date", F.col("scene_status").alias("status")))


def aoi_scene_availability(lookup: DataFrame, start, end) -> DataFrame:
    days = range_days(start, end)
    s = F.col("scene_status")
    return lookup.groupBy("aoi_id").agg(
        F.count_if(s == SCENE_PRESENT).alias("n_present"),
        F.count_if(s == SCENE_CLOUDY).alias("n_cloudy"),
        F.count_if(s == SCENE_MISSING).alias("n_missing"),
        F.count_if(~known_status(s)).alias("n_invalid"),
    ).withColumn("usable_share", F.col("n_present") / F.lit(float(days)))


def cloud_cover_summary(lookup: DataFrame) -> DataFrame:
    with_cover = lookup.where(F.col("cloud_cover").isNotNull())
    return with_cover.groupBy("aoi_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scenes"),
        F.avg("cloud_cover").alias("mean_cover"),
        F.max("cloud_cover").alias("max_cover"),
        F.count_if(F.col("scene_status") == SCENE_CLOUDY).alias("n_cloudy"),
    )


def aoi_scene_quality_trend(lookup: DataFrame) -> DataFrame:
    """Weekly share of cloudy or missing scenes and mean cloud cover per AOI;
    weeks start on Monday."""
    weeks = lookup.groupBy("aoi_id", F.trunc("date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("scene_status") == SCENE_CLOUDY).alias("n_cloudy"),
        F.count_if(F.col("scene_status") == SCENE_MISSING).alias("n_missing"),
        F.avg("cloud_cover").alias("mean_cloud_cover"))
    unusable = (F.col("n_cloudy") + F.col("n_missing")) / F.col("n_dates")
    return weeks.select("aoi_id", "week_start", "n_dates", "n_cloudy", "n_missing",
                        unusable.alias("unusable_share"), "mean_cloud_cover")


def distinct_entries(catalog: DataFrame) -> DataFrame:
    """Canonical feed entries with replayed copies removed."""
    return canonical_entries(catalog).dropDuplicates(["aoi_id", "entry_seq"])


def scene_arrival_latency(catalog: DataFrame) -> DataFrame:
    """Hours from midnight UTC of the scene date to arrival, per AOI."""
    e = distinct_entries(catalog)
    hours = (F.unix_micros("received_at") - F.unix_date("date") * F.lit(86_400_000_000)) / 3.6e9
    e = e.withColumn("latency_hours", hours)
    return e.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.avg("latency_hours").alias("mean_latency_hours"),
        F.max("latency_hours").alias("max_latency_hours"),
        F.count_if(F.col("latency_hours") > 48).alias("n_late"),
    )


def catalog_redeliveries(catalog: DataFrame) -> DataFrame:
    """Dates delivered again with different content."""
    e = distinct_entries(catalog)
    content = F.struct("status", "red", "nir", "cloud_cover")
    per_key = e.groupBy("aoi_id", "date").agg(
        F.count_distinct(content).alias("n_contents"),
        F.min_by("status", "entry_seq").alias("first_status"),
        F.max_by("status", "entry_seq").alias("final_status"),
        F.count(F.lit(1)).alias("n_entries"),
        F.max_by("received_at", "entry_seq").alias("last_received"),
    )
    return (per_key.where(F.col("n_contents") > 1)
            .select("aoi_id", "date", "first_status", "final_status", "n_entries", "last_received"))


def dates_to_rerun(aois: DataFrame, catalog: DataFrame, start, end, built_at) -> DataFrame:
    """(AOI, date) pairs of the range with an entry received after ``built_at``."""
    s, e_ = check_range(start, end)
    e = (distinct_entries(catalog)
         .where(F.col("date").between(F.lit(s), F.lit(e_)))
         .join(aois.select("aoi_id"), "aoi_id", "left_semi"))
    late = (e.where(F.col("received_at") > F.lit(built_at).cast("timestamp"))
            .groupBy("aoi_id", "date").agg(F.count(F.lit(1)).alias("n_new")))
    final = scene_catalog_scan(catalog, s, e_).select("aoi_id", "date", F.col("status").alias("new_status"))
    return late.join(final, ["aoi_id", "date"], "left").select("aoi_id", "date", "n_new", "new_status")


def raster_dates(pixels: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (aoi_id, date) with landed pixel rows (partial-aggregated)."""
    p = pixels
    if start is not None or end is not None:
        s, e = check_range(start, end)
        p = p.where(F.col("scene_date").between(F.lit(s), F.lit(e)))
    return p.groupBy("aoi_id", F.col("scene_date").alias("date")).agg(F.count(F.lit(1)).alias("n_rows"))


def ready_dates(aois: DataFrame, pixels: DataFrame, start, end) -> DataFrame:
    """Dates of the range whose imagery has landed, per AOI."""
    return (raster_dates(pixels, start, end).join(aois.select("aoi_id"), "aoi_id", "left_semi")
            .select("aoi_id", "date"))


def missing_rasters(lookup: DataFrame, pixels: DataFrame, start, end) -> DataFrame:
    """Present or cloudy scenes of the range whose raster never landed."""
    landed = raster_dates(pixels, start, end).select("aoi_id", "date")
    return (lookup.where(F.col("scene_status").isin(*HAS_RASTER))
            .join(landed, ["aoi_id", "date"], "left_anti")
            .select("aoi_id", "date", "scene_status"))


def raster_scenes(catalog: DataFrame, statuses: tuple[str, ...] = HAS_RASTER) -> DataFrame:
    """``(aoi_id, scene_date)`` of the scenes resolved to one of ``statuses``."""
    return (scene_catalog_scan(catalog).where(F.col("status").isin(*statuses))
            .select("aoi_id", F.col("date").alias("scene_date")))


def orphan_rasters(catalog: DataFrame, pixels: DataFrame) -> DataFrame:
    """Landed rasters whose resolved catalog status is not present or cloudy."""
    landed = raster_dates(pixels).select("aoi_id", "date")
    resolved = scene_catalog_scan(catalog).select("aoi_id", "date", "status", F.lit(True).alias("has_entry"))
    joined = landed.join(resolved, ["aoi_id", "date"], "left")
    status = F.when(F.col("has_entry").isNull(), F.lit(SCENE_MISSING)).otherwise(F.col("status"))
    return (joined.select("aoi_id", "date", status.alias("catalog_status"))
            .where(~F.coalesce(F.col("catalog_status").isin(*HAS_RASTER), F.lit(False))))


def scene_ndvi_summary(pixels: DataFrame) -> DataFrame:
    """Whole-raster mean NDVI and valid pixel count of every landed scene."""
    uniq = distinct_pixels(pixels)
    valid = (F.col("b04") + F.col("b08")) > 0
    return uniq.groupBy("aoi_id", F.col("scene_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.count_if(valid).alias("n_valid"),
        F.avg(pixel_ndvi(F.col("b08"), F.col("b04"))).alias("mean_ndvi"),
    )


def monthly_ndvi_composite(aois: DataFrame, catalog: DataFrame, pixels: DataFrame, start, end) -> DataFrame:
    """The greenest sample of every pixel and month from clear scenes.

    Samples are compared by NDVI, then by the earlier date.  The days of a
    month are gathered as bits of one number, so copies of a row count once and
    partial aggregates stay a few bytes, whatever the number of scenes.
    """
    clear = (raster_scenes(catalog, (SCENE_PRESENT,)).where(F.col("scene_date").between(*map(F.lit, check_range(start, end))))
             .join(aois.select("aoi_id"), "aoi_id", "left_semi"))
    rows = (pixel_rows(pixels, start, end, ("b02", "b03", "b04", "b08")).where(F.col("b04") + F.col("b08") > 0)
            .join(broadcast_if_small(checkpointed(clear)), ["aoi_id", "scene_date"], "left_semi"))
    sample = F.struct(pixel_ndvi(F.col("b08"), F.col("b04")).alias("ndvi"), (-F.unix_date("scene_date")).alias("before"),
                      "scene_date", "b02", "b03", "b04", "b08")
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("scene_date") - 1)
    best = rows.groupBy("aoi_id", F.trunc("scene_date", "month").alias("month"), "px_row", "px_col").agg(
        F.max(sample).alias("s"), F.bit_count(F.bit_or(day)).cast("long").alias("n_samples"))
    return best.select("aoi_id", "month", "px_row", "px_col", F.col("s.ndvi").alias("max_ndvi"), F.col("s.scene_date").alias("best_date"),
                       F.col("s.b02").alias("blue"), F.col("s.b03").alias("green"), F.col("s.b04").alias("red"),
                       F.col("s.b08").alias("nir"), "n_samples")


def duplicate_pixel_rows(pixels: DataFrame) -> DataFrame:
    """Pixels delivered more than once, per AOI and scene date."""
    per_pixel = (pixels.groupBy("aoi_id", "scene_date", "px_row", "px_col")
                 .agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1))
    return per_pixel.groupBy("aoi_id", F.col("scene_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_extra_rows"),
    )


def aoi_tiles(aois: DataFrame, lookup: DataFrame, tile_size: float, n_dates: int = 1) -> DataFrame:
    """Tiles of ``tile_size`` degrees per AOI and date with a scene.

    Tile ``(i, j)`` counts columns from the west edge and rows from the
    north edge; the last tile of each axis is clipped to the AOI.  Tile columns
    are spread over tasks before their tiles are generated.
    """
    if not tile_size > 0:
        raise ValueError("tile_size must be positive")
    size = F.lit(float(tile_size))
    b = F.col("bbox")
    boxes = aois.select("aoi_id", b[0].alias("w"), b[1].alias("s"), b[2].alias("e"), b[3].alias("n"))
    scenes = lookup.where(~F.col("scene_status").eqNullSafe(SCENE_MISSING)).select("aoi_id", "date", "cloud_cover")
    t = scenes.join(boxes, "aoi_id")
    n_cols = F.ceil((F.col("e") - F.col("w")) / size).cast("int")
    n_rows = F.ceil((F.col("n") - F.col("s")) / size).cast("int")
    t = (t.withColumn("n_cols", n_cols).withColumn("n_rows", n_rows)
         .where((F.col("n_cols") > 0) & (F.col("n_rows") > 0)))
    n_tiles = boxes.agg(F.sum(n_cols.cast("long") * n_rows)).first()[0] or 0
    t = t.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)))
    t = spread(t, n_tiles * n_dates, "aoi_id", "date", "i")
    t = t.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)))
    return t.select(
        "aoi_id", "date",
        F.concat_ws("_", F.col("aoi_id").cast("string"), F.col("i").cast("string"),
                    F.col("j").cast("string")).alias("tile_id"),
        (F.col("w") + F.col("i") * size).alias("west"),
        (F.col("n") - F.least(F.col("n") - F.col("s"), (F.col("j") + 1) * size)).alias("south"),
        F.least(F.col("e"), F.col("w") + (F.col("i") + 1) * size).alias("east"),
        (F.col("n") - F.col("j") * size).alias("north"),
        F.coalesce("cloud_cover", F.lit(0.0)).alias("cloud_cover"),
    )


def ingestion_manifest(aois: DataFrame, catalog: DataFrame, pixels: DataFrame) -> DataFrame:
    """One manifest record per landed raster (AOI and scene date)."""
    landed = pixel_counts(pixels)
    resolved = scene_catalog_scan(catalog).select("aoi_id", "date", "cloud_cover")
    out = (landed.join(aois.select("aoi_id", "aoi_name", "bbox"), "aoi_id")
           .join(resolved, ["aoi_id", "date"], "left"))
    return out.select(
        "aoi_id", "date",
        F.concat(F.lit("AOI_"), F.coalesce("aoi_name", F.lit(DEFAULT_AOI_NAME))).alias("tile_id"),
        "bbox",
        F.array(*[F.lit(b) for b in BAND_NAMES]).alias("bands"),
        F.lit(GRID_CRS).alias("crs"),
        F.coalesce("cloud_cover", F.lit(0.0)).alias("cloud_cover"),
        "n_pixels",
        F.lit("ingested").alias("status"),
    )


def burn_scene_pixels(aois: DataFrame, lookup: DataFrame, n_dates: int = 1) -> DataFrame:
    """Constant stand-in rasters: each valid present / cloudy scene's bands
    burnt onto every pixel of its AOI grid.

    The scene rows meet the grid size by a join on ``aoi_id`` against one row
    per AOI.  Image rows are generated first and spread over tasks, which
    then generate their pixels.  ``n_dates`` is the number of dates in
    ``lookup``, from which the number of tasks follows.
    """
    scenes = scene_band_defaults(lookup).where(F.col("valid")).select("aoi_id", "date", "red", "nir")
    sized = scenes.join(aois.select("aoi_id", "width", "height"), "aoi_id")
    sized = sized.where((F.col("width") > 0) & (F.col("height") > 0))
    rows = sized.withColumn("px_row", F.explode(F.sequence(F.lit(0), F.col("height") - 1)))
    rows = spread(rows, grid_cells(aois) * n_dates, "aoi_id", "date", "px_row")
    cells = rows.withColumn("px_col", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    return cells.select("aoi_id", "date", "px_row", "px_col",
                        F.lit(STANDIN_BLUE).alias("blue"), F.lit(STANDIN_GREEN).alias("green"),
                        "red", "nir")


# Reference SQL (DuckDB).  CTEs: days, lookup (needs params and winners).
SCENE_LOOKUP_CTE = """
days AS (
  SELECT CAST(unnest(generate_series(start_d, end_d, INTERVAL 1 DAY)) AS DATE) AS date FROM params
),
lookup AS (
  SELECT a.aoi_id, d.date,
    CASE WHEN w.aoi_id IS NULL THEN 'missing' ELSE w.status END AS scene_status,
    CASE WHEN w.status IN ('present', 'cloudy') THEN
      CASE WHEN w.red IS NULL THEN 2000
           ELSE TRY_CAST(trunc(TRY_CAST(trim(w.red) AS DECIMAL(38, 18))) AS INTEGER) END END AS red,
    CASE WHEN w.status IN ('present', 'cloudy') THEN
      CASE WHEN w.nir IS NULL THEN 6000
           ELSE TRY_CAST(trunc(TRY_CAST(trim(w.nir) AS DECIMAL(38, 18))) AS INTEGER) END END AS nir,
    w.cloud_cover
  FROM aois a CROSS JOIN days d
  LEFT JOIN winners w ON w.aoi_id = a.aoi_id AND w.date = d.date
),
landed AS (
  SELECT DISTINCT aoi_id, scene_date AS date FROM scene_pixels
)"""

SCENE_LOOKUP_SQL = "SELECT * FROM lookup"

INVALID_SCENES_SQL = """
SELECT aoi_id, date, scene_status AS status FROM lookup
WHERE scene_status IS NULL OR scene_status NOT IN ('present', 'cloudy', 'missing')"""

SCENE_BAND_DEFAULTS_SQL = """
SELECT aoi_id, date, scene_status, red, nir,
       coalesce(red BETWEEN 0 AND 65535 AND nir BETWEEN 0 AND 65535, false) AS valid
FROM lookup WHERE scene_status IN ('present', 'cloudy')"""

AOI_SCENE_AVAILABILITY_SQL = """
SELECT aoi_id,
  count(*) FILTER (WHERE scene_status = 'present') AS n_present,
  count(*) FILTER (WHERE scene_status = 'cloudy') AS n_cloudy,
  count(*) FILTER (WHERE scene_status = 'missing') AS n_missing,
  count(*) FILTER (WHERE scene_status IS NULL OR scene_status NOT IN ('present', 'cloudy', 'missing')) AS n_invalid,
  (count(*) FILTER (WHERE scene_status = 'present'))::DOUBLE / count(*) AS usable_share
FROM lookup GROUP BY aoi_id"""

CLOUD_COVER_SUMMARY_SQL = """
SELECT aoi_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_scenes,
       avg(cloud_cover) AS mean_cover, max(cloud_cover) AS max_cover,
       count(*) FILTER (WHERE scene_status = 'cloudy') AS n_cloudy
FROM lookup WHERE cloud_cover IS NOT NULL GROUP BY ALL"""

AOI_SCENE_QUALITY_TREND_SQL = """
SELECT aoi_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_dates,
       count(*) FILTER (WHERE scene_status = 'cloudy') AS n_cloudy,
       count(*) FILTER (WHERE scene_status = 'missing') AS n_missing,
       (count(*) FILTER (WHERE scene_status IN ('cloudy', 'missing')))::DOUBLE / count(*) AS unusable_share,
       avg(cloud_cover) AS mean_cloud_cover
FROM lookup GROUP BY ALL"""

MONTHLY_NDVI_COMPOSITE_SQL = """
SELECT aoi_id, month, px_row, px_col, ndvi AS max_ndvi, scene_date AS best_date, b02 AS blue, b03 AS green,
       b04 AS red, b08 AS nir, n_samples
FROM (SELECT *, count(*) OVER (PARTITION BY aoi_id, month, px_row, px_col) AS n_samples,
             row_number() OVER (PARTITION BY aoi_id, month, px_row, px_col ORDER BY ndvi DESC, scene_date) AS rn
      FROM (SELECT DISTINCT p.*, CAST(date_trunc('month', scene_date) AS DATE) AS month,
                   (b08 - b04)::DOUBLE / (b08 + b04) AS ndvi
            FROM scene_pixels p JOIN lookup l ON l.aoi_id = p.aoi_id AND l.date = p.scene_date
            WHERE l.scene_status = 'present' AND b04 + b08 > 0))
WHERE rn = 1"""

MISSING_RASTERS_SQL = """
SELECT l.aoi_id, l.date, l.scene_status FROM lookup l
WHERE l.scene_status IN ('present', 'cloudy')
  AND NOT EXISTS (SELECT 1 FROM landed p WHERE p.aoi_id = l.aoi_id AND p.date = l.date)"""

READY_DATES_SQL = """
SELECT p.aoi_id, p.date FROM landed p, params
WHERE p.date BETWEEN start_d AND end_d AND p.aoi_id IN (SELECT aoi_id FROM aois)"""

ORPHAN_RASTERS_SQL = """
SELECT p.aoi_id, p.date, CASE WHEN w.aoi_id IS NULL THEN 'missing' ELSE w.status END AS catalog_status
FROM landed p LEFT JOIN winners w ON w.aoi_id = p.aoi_id AND w.date = p.date
WHERE w.aoi_id IS NULL OR w.status IS NULL OR w.status NOT IN ('present', 'cloudy')"""

SCENE_NDVI_SUMMARY_SQL = """
SELECT aoi_id, scene_date AS date, count(*) AS n_pixels,
       count(*) FILTER (WHERE b04 + b08 > 0) AS n_valid,
       avg(CASE WHEN b04 + b08 > 0 THEN (b08 - b04)::DOUBLE / (b08 + b04) END) AS mean_ndvi
FROM (SELECT DISTINCT aoi_id, scene_date, px_row, px_col, b04, b08 FROM scene_pixels)
GROUP BY ALL"""

DUPLICATE_PIXEL_ROWS_SQL = """
SELECT aoi_id, scene_date AS date, count(*) AS n_pixels, CAST(sum(c - 1) AS BIGINT) AS n_extra_rows
FROM (SELECT aoi_id, scene_date, px_row, px_col, count(*) AS c FROM scene_pixels GROUP BY ALL HAVING count(*) > 1)
GROUP BY ALL"""

SCENE_ARRIVAL_LATENCY_SQL = """
SELECT aoi_id, count(*) AS n_entries, avg(h) AS mean_latency_hours, max(h) AS max_latency_hours,
       count(*) FILTER (WHERE h > 48) AS n_late
FROM (SELECT aoi_id, (epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9 AS h
      FROM (SELECT DISTINCT aoi_id, entry_seq, received_at, date FROM entries))
GROUP BY aoi_id"""

# Reference SQL (DuckDB) of the late-delivery queries (needs entries,
# winners, params and ``built(built_at)``).
CATALOG_REDELIVERIES_SQL = """
SELECT aoi_id, date, first(status ORDER BY entry_seq) AS first_status,
       last(status ORDER BY entry_seq) AS final_status, count(*) AS n_entries,
       last(received_at ORDER BY entry_seq) AS last_received
FROM entries GROUP BY aoi_id, date
HAVING count(DISTINCT row(status, red, nir, cloud_cover)) > 1"""
DATES_TO_RERUN_SQL = """
SELECT e.aoi_id, e.date, count(*) AS n_new, any_value(w.status) AS new_status
FROM entries e JOIN winners w ON w.aoi_id = e.aoi_id AND w.date = e.date
WHERE e.received_at > (SELECT built_at FROM built)
  AND e.date BETWEEN (SELECT start_d FROM params) AND (SELECT end_d FROM params)
  AND e.aoi_id IN (SELECT aoi_id FROM aois)
GROUP BY e.aoi_id, e.date"""

# Reference SQL (DuckDB) of the scene listings (needs lookup and winners;
# aoi_tiles also ``tiling(size)``).
SCENE_PIXELS_SQL = """
SELECT l.aoi_id, l.date, CAST(r.px_row AS INTEGER) AS px_row, CAST(c.px_col AS INTEGER) AS px_col,
       1200 AS blue, 1400 AS green, l.red, l.nir
FROM lookup l JOIN aois a ON a.aoi_id = l.aoi_id,
     LATERAL (SELECT unnest(range(a.height)) AS px_row) r,
     LATERAL (SELECT unnest(range(a.width)) AS px_col) c
WHERE l.scene_status IN ('present', 'cloudy')
  AND l.red BETWEEN 0 AND 65535 AND l.nir BETWEEN 0 AND 65535"""
INGESTION_MANIFEST_SQL = """
SELECT p.aoi_id, p.date, 'AOI_' || coalesce(a.aoi_name, 'aoi') AS tile_id, a.bbox,
       ['B02', 'B03', 'B04', 'B08'] AS bands, 'EPSG:4326' AS crs,
       coalesce(w.cloud_cover, 0.0) AS cloud_cover, p.n_pixels, 'ingested' AS status
FROM (SELECT aoi_id, scene_date AS date, count(*) AS n_pixels
      FROM (SELECT DISTINCT aoi_id, scene_date, px_row, px_col FROM scene_pixels) GROUP BY ALL) p
JOIN aois a ON a.aoi_id = p.aoi_id
LEFT JOIN winners w ON w.aoi_id = p.aoi_id AND w.date = p.date"""
AOI_TILES_SQL = """
SELECT l.aoi_id, l.date, l.aoi_id || '_' || i.i || '_' || j.j AS tile_id,
       b.w + i.i * t.size AS west, b.n - least(b.n - b.s, (j.j + 1) * t.size) AS south,
       least(b.e, b.w + (i.i + 1) * t.size) AS east, b.n - j.j * t.size AS north,
       coalesce(l.cloud_cover, 0.0) AS cloud_cover
FROM lookup l
JOIN (SELECT aoi_id, bbox[1] AS w, bbox[2] AS s, bbox[3] AS e, bbox[4] AS n FROM aois) b
  ON b.aoi_id = l.aoi_id
CROSS JOIN tiling t,
LATERAL (SELECT unnest(range(CAST(ceil((b.e - b.w) / t.size) AS BIGINT))) AS i) i,
LATERAL (SELECT unnest(range(CAST(ceil((b.n - b.s) / t.size) AS BIGINT))) AS j) j
WHERE l.scene_status IS DISTINCT FROM 'missing'"""
