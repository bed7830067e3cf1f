"""Ad hoc SQL over the field-day product.

The product is registered as the temporary view ``field_days`` and the
text goes to Spark SQL, so Catalyst plans it like any other query (filters
on ``date`` prune the product's date partitions when it is read from
storage).  No text, or only white space, runs the daily status rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.sources.product import register_product

# The default query: field-days and rounded mean NDVI per date and status.
DAILY_STATUS_ROLLUP_TEXT = """
SELECT date, status, COUNT(*) AS field_days,
       ROUND(AVG(ndvi) * 10000) / 10000 AS mean_ndvi
FROM field_days
GROUP BY date, status
ORDER BY date, status
"""


def run_sql(spark: SparkSession, product: DataFrame, sql: str | None = None,
            view: str = "field_days") -> DataFrame:
    product.createOrReplaceTempView(view)
    text = sql if sql and sql.strip() else DAILY_STATUS_ROLLUP_TEXT
    return spark.sql(text)


def query_product(spark: SparkSession, product_path: str, sql: str | None = None) -> DataFrame:
    """Run SQL over a stored product; fails clearly when there is none."""
    register_product(spark, product_path)
    text = sql if sql and sql.strip() else DAILY_STATUS_ROLLUP_TEXT
    return spark.sql(text)
