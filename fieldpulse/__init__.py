"""fieldpulse: crop-field monitoring from satellite scenes on Apache Spark.

From areas of interest (AOIs) with a pixel grid, field polygons, a scene
catalog feed and raster pixel rows, the library builds the field-day
product: one row per field per date with an observation status and, for
observed days, the mean NDVI of the pixels whose centres lie inside the
field.  Every step is a DataFrame transformation, so Catalyst plans the
joins, shuffles and aggregations and the same code runs on a laptop or a
large cluster.

Layout:

* ``sources``   - typed reads of the input tables and the stored product
* ``functions`` - column expressions (strict dates, band parsing, NDVI,
  polygon edges)
* ``operators`` - DataFrame -> DataFrame building blocks (scene lookup,
  polygon mask, zonal statistics, statuses, rollups, task-log reports)
* ``sinks``     - Parquet / JSON / image writers with per-partition
  overwrite
* ``plans``     - end-to-end jobs (backfill, single date, late-scene rerun,
  ad hoc SQL)
* ``streaming`` - Structured Streaming jobs over the catalog and pixel feeds
* ``jobs``      - one function per named query taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
