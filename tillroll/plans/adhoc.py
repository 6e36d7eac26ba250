"""Ad-hoc Spark SQL over the loaded tables, registered by name.

``register_loaded_tables`` exposes ``customers``, ``products``,
``transactions`` (valid sales lines), ``customer_revenue`` and
``customer_profile`` as temporary views, and defines ``strftime(fmt, d)``
for the '%Y', '%m', '%d', '%H', '%M', '%S' directives so statements written
for SQLite's date formatting run unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.star import Star, star_from

STRFTIME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION strftime(fmt STRING, d TIMESTAMP) RETURNS STRING
RETURN date_format(d, replace(replace(replace(replace(replace(replace(
  fmt, '%Y', 'yyyy'), '%m', 'MM'), '%d', 'dd'), '%H', 'HH'), '%M', 'mm'), '%S', 'ss'))
"""

# A sample statement: how many buyers come back soon, by the month of their first purchase.
EXAMPLE_STATEMENT = """
WITH starts AS (SELECT customer_id, MIN(transaction_date) AS start FROM transactions GROUP BY customer_id)
SELECT strftime('%Y-%m', start) AS first_month,
       COUNT(DISTINCT customer_id) AS buyers,
       COUNT(DISTINCT CASE WHEN datediff(transaction_date, start) BETWEEN 1 AND 30 THEN customer_id END) AS back_within_30_days
FROM starts JOIN transactions USING (customer_id)
GROUP BY first_month
ORDER BY first_month
"""


def register_loaded_tables(spark: SparkSession, star: Star) -> None:
    star.customers.createOrReplaceTempView("customers")
    star.products.createOrReplaceTempView("products")
    star.valid.createOrReplaceTempView("transactions")
    star.revenue.createOrReplaceTempView("customer_revenue")
    star.profile.createOrReplaceTempView("customer_profile")
    spark.sql(STRFTIME_FUNCTION)


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """The lazy result of one SQL statement over the registered tables."""
    return spark.sql(statement)


def adhoc_sql(spark: SparkSession, data_dir: str, statement: str = EXAMPLE_STATEMENT) -> DataFrame:
    register_loaded_tables(spark, star_from(spark, data_dir))
    return run_sql(spark, statement)
