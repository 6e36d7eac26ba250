"""Writers for stored tables.

Rules every writer follows:

* A location being read is never overwritten in the same job: Spark would
  delete the input before reading it. Stateful tables are therefore
  versioned (each run writes a new location) and readers pick the current one.
* Writes are whole Spark jobs, so a table is either committed (``_SUCCESS``
  present) or ignored by readers.
* Nothing is funnelled through one task except the tiny text and JSON reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import COMPRESSION
from tillroll.sinks.files import is_committed_table


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole content of the table at ``path``."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def replace_rows(df: DataFrame, path: str) -> None:
    """Replace the rows of the table at ``path``, but keep its columns.

    Columns that ``df`` brings for the first time are added, and those it lacks
    stay, with NULL for all rows.
    """
    spark = df.sparkSession
    known = spark.read.parquet(path).schema if is_committed_table(spark, path) else []
    replace_table(df.select("*", *(F.lit(None).cast(c.dataType).alias(c.name) for c in known if c.name not in df.columns)), path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` only if no committed table is there; True if written.

    A half-written earlier attempt (no commit marker) is replaced.
    """
    if is_committed_table(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def upsert_by_key(old: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; other old rows stay."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = old.join(new.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, doubled-quote escaping, values written exactly (no trimming)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV written by ``export_csv`` back, every field as text."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def write_text_lines(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "text") -> None:
    """A small ordered text report as one file (reports hold a handful of lines)."""
    lines.orderBy(order_col).select(text_col).coalesce(1).write.mode("overwrite").text(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """A one-row report as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_cols: list[str], partitions: int | None = None) -> None:
    """Partition by ``partition_col`` and order rows within files by ``sort_cols``.

    Range partitioning on all these columns spreads a large partition value,
    and a heavily used first sort key, over many tasks, and each task writes
    sorted files for only a few partition values.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, partition_col, *sort_cols)
        .sortWithinPartitions(partition_col, *sort_cols)
        .write.mode("overwrite")
        .partitionBy(partition_col)
        .parquet(path)
    )
