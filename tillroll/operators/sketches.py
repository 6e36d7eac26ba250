"""Approximate aggregates with stated error bounds.

All are mergeable sketches computed with partial aggregation, so their cost
per task is bounded by the sketch size, not by the number of rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_label

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Heavy-hitter sketch size; count error is at most 3.5/size of the row count.
TOP_K_TRACKED = 10_000


def approx_unique_customers(df: DataFrame, group_col) -> DataFrame:
    return df.groupBy(group_col).agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("approx_unique_customers")
    )


def approx_category_unique_customers(valid: DataFrame, products: DataFrame) -> DataFrame:
    lines = valid.select("product_id", "customer_id").join(products.select("product_id", "category"), "product_id")
    return approx_unique_customers(lines, "category")


def approx_monthly_unique_customers(valid: DataFrame) -> DataFrame:
    return approx_unique_customers(valid.select(month_label("transaction_date").alias("month"), "customer_id"), "month")


def approx_revenue_quantiles(revenue: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of per-customer revenue; each value is one of the totals."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    row = revenue.agg(F.percentile_approx("total_amount", qs, QUANTILE_ACCURACY).alias("v"))
    return row.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.value").cast("decimal(20,2)").alias("value")
    )


def approx_top_customers(valid: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Up to ``k`` heaviest buyers by line count from a frequent-items sketch.

    The sketch's count error is below 0.001 of all lines, so listing only
    customers whose estimate is at least ``min_share`` plus that error keeps
    every listed customer above ``min_share`` of the lines in truth.
    """
    bound = 3.5 / TOP_K_TRACKED
    agg = valid.agg(
        F.expr(f"approx_top_k(customer_id, {k}, {TOP_K_TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = agg.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").cast("bigint").alias("customer_id"), F.col("t.count").cast("bigint").alias("approx_lines"), "n"
    )
    return items.filter(F.col("approx_lines") >= (min_share + bound) * F.col("n")).drop("n")
