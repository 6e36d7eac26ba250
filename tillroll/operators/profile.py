"""What the landed extracts hold: a profile of every column and an audit of every file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import null_if_token


def column_profile(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Missing values, different values, the longest and the most frequent value of each column.

    Every cell becomes a row of its column, and equal cells are counted first.
    So a column is summed up from one row per different value, and a value that
    fills most of a column costs one row per task. Cells are compared as exact
    text. Of equally frequent values the first in code point order is on top.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    per_value = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = null_if_token("value")
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(present.isNull(), F.col("n"))), F.lit(0)).alias("missing_rows"),
        F.count(present).alias("distinct_values"),
        F.coalesce(F.max(F.length(present)), F.lit(0)).cast("bigint").alias("max_length"),
        F.min(F.when(present.isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    # A column of an empty table has no cells, but a row in the profile.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    return names.join(counted, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *(count(F.col(c)).alias(c) for c in ("row_count", "missing_rows", "distinct_values", "max_length")),
        F.col("top.value").alias("top_value"),
        count(-F.col("top.n")).alias("top_rows"),
    )


def landing_file_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Rows delivered twice and lines lost in between, per landed file. Data starts at line 2."""
    data_lines = F.count_distinct(F.when(F.col("line_no") >= 2, F.col("line_no")))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("redelivered_rows"),
        F.max("line_no").alias("last_line"),
        F.greatest(F.max("line_no") - 1 - data_lines, F.lit(0)).cast("bigint").alias("missing_lines"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
