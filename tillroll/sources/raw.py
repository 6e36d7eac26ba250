"""Landing tables of the three extracts.

Each landing table keeps the text of every CSV cell plus its landing metadata:
``batch_date`` (day the file landed), ``source_file``, ``line_no`` and
``ingested_at``. "File order" is (source_file, line_no); it decides which of
several equal rows comes first. Batch-date bounds are plain filters, so Spark
pushes them into the Parquet scan (and prunes partitions of a table
partitioned by landing day).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing table name of each extract.
RAW_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "transactions": "raw_transactions",
}

# The extracts' own columns.
BUSINESS_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "registration_date"],
    "products": ["product_id", "product_name", "category", "price"],
    "transactions": ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "amount"],
}

# Goods that came back. They are netted against sales, and no part of the star.
RETURNS_TABLE = "raw_returns"
RETURNS_COLUMNS = ["return_id", "transaction_id", "return_date", "quantity", "amount", "reason"]

# A landing table may have a struct of this name, with further columns of its files. Cleaning carries them on.
EXTRA_COLUMNS = "_extra"

LANDING_COLUMNS = ("batch_date", "source_file", "line_no", "ingested_at")
FILE_ORDER = ("source_file", "line_no")


def _as_date(d):
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


@dataclass(frozen=True)
class BatchWindow:
    """Landing days to read: ``first <= batch_date <= last``; None is open."""

    first: dt.date | None = None
    last: dt.date | None = None

    @staticmethod
    def through(day) -> "BatchWindow":
        return BatchWindow(None, _as_date(day))

    @staticmethod
    def between(first, last) -> "BatchWindow":
        return BatchWindow(_as_date(first), _as_date(last))

    def apply(self, df: DataFrame) -> DataFrame:
        if self.first is not None:
            df = df.filter(F.col("batch_date") >= F.lit(self.first))
        if self.last is not None:
            df = df.filter(F.col("batch_date") <= F.lit(self.last))
        return df


ALL_BATCHES = BatchWindow()


def read_raw(spark: SparkSession, data_dir: str, dataset: str, window: BatchWindow = ALL_BATCHES) -> DataFrame:
    """One landing table ('customers', 'products' or 'transactions')."""
    path = f"{data_dir.rstrip('/')}/{RAW_TABLES[dataset]}.parquet"
    return window.apply(spark.read.parquet(path))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{RETURNS_TABLE}.parquet")


def read_extracts_and_columns(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every landed table, returns included, with its own columns."""
    tables = {name: (read_raw(spark, data_dir, name), columns) for name, columns in BUSINESS_COLUMNS.items()}
    return tables | {"returns": (read_returns(spark, data_dir), RETURNS_COLUMNS)}


@dataclass(frozen=True)
class RawTables:
    customers: DataFrame
    products: DataFrame
    transactions: DataFrame


def read_raw_tables(
    spark: SparkSession,
    data_dir: str,
    dimensions: BatchWindow = ALL_BATCHES,
    transactions: BatchWindow | None = None,
) -> RawTables:
    """The three landing tables; dimension and sales windows may differ."""
    transactions = dimensions if transactions is None else transactions
    return RawTables(
        customers=read_raw(spark, data_dir, "customers", dimensions),
        products=read_raw(spark, data_dir, "products", dimensions),
        transactions=read_raw(spark, data_dir, "transactions", transactions),
    )
