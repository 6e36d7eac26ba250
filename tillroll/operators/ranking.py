"""Ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY
from tillroll.session import staged


def with_running_total(df: DataFrame, value: str, order: list[Column]) -> DataFrame:
    """``df`` with ``rank`` from 1, ``running`` (the total of ``value`` so far) and ``total`` (of all rows).

    Rows are dealt into ranges of ``order``, which must tell all rows apart.
    Each range is ranked by itself, and starts from the counts and totals of
    the ranges before it, one row per range.
    """
    ranges = staged(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_sum"),
        F.sum("sum").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("_range").orderBy(*order)
    ranked = ranges.join(F.broadcast(starts), "_range")
    return ranked.withColumns({"rank": F.row_number().over(own) + F.col("_rows"), "running": F.sum(value).over(own) + F.col("_sum")}).drop("_range", "_rows", "_sum")


def product_revenue_classes(valid: DataFrame) -> DataFrame:
    """Products by revenue: class A brings the first 80 % of the total, B the next 15 %, C the rest."""
    revenue = valid.groupBy("product_id").agg(F.sum("amount").cast(MONEY).alias("revenue"))
    ranked = with_running_total(revenue, "revenue", [F.desc("revenue"), F.asc("product_id")])
    # A product belongs to the class that the total of those before it has reached.
    reached = (F.col("running") - F.col("revenue")) * 100
    return ranked.select(
        "product_id",
        "revenue",
        F.col("rank").cast("bigint").alias("revenue_rank"),
        F.col("running").cast(MONEY).alias("running_revenue"),
        F.when(reached < F.col("total") * 80, "A").when(reached < F.col("total") * 95, "B").otherwise("C").alias("revenue_class"),
    )
