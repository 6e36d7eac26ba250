"""Keyed merges of the raw extracts into stored latest-version tables.

Each query lands the extract in two deliveries (what had arrived by the
mid-year run date, then the rest) and merges each delivery into the stored
table by key, writing a new version of the table per merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.versions import change_history, merge_latest
from tillroll.plans.runs import FIRST_RUN_DATE
from tillroll.session import work_location
from tillroll.sinks.tables import read_table, replace_table
from tillroll.sources.raw import BatchWindow, read_raw

CUSTOMER_FIELDS = ["first_name", "last_name", "email", "registration_date"]


def merge_deliveries(spark: SparkSession, deliveries: list[DataFrame], key: str, label: str) -> DataFrame:
    """Merge each delivery into a versioned stored table; returns the final version."""
    root = work_location(spark, label)
    stored = None
    for i, delivery in enumerate(deliveries):
        path = f"{root}/v{i:04d}"
        replace_table(merge_latest(stored, delivery, key), path)
        stored = read_table(spark, path)
    return stored


def _two_deliveries(spark, data_dir, dataset, columns):
    first = read_raw(spark, data_dir, dataset, BatchWindow.through(FIRST_RUN_DATE)).select(*columns)
    rest = read_raw(spark, data_dir, dataset, BatchWindow.between(FIRST_RUN_DATE + dt.timedelta(days=1), None)).select(*columns)
    return [first, rest]


def customer_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["customer_id", *CUSTOMER_FIELDS, "batch_date", "source_file", "line_no"]
    merged = merge_deliveries(spark, _two_deliveries(spark, data_dir, "customers", cols), "customer_id", "customer-latest")
    return merged.select("customer_id", *CUSTOMER_FIELDS, "batch_date")


def product_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["product_name", "category", "price"]
    cols = ["product_id", *fields, "batch_date", "source_file", "line_no"]
    merged = merge_deliveries(spark, _two_deliveries(spark, data_dir, "products", cols), "product_id", "product-latest")
    return merged.select("product_id", *fields, "batch_date")


def transaction_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "amount",
        "batch_date", "source_file", "line_no", "ingested_at",
    ]
    merged = merge_deliveries(spark, _two_deliveries(spark, data_dir, "transactions", cols), "transaction_id", "corrections")
    return merged.select(*cols)


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "customers")
    return change_history(raw, "customer_id", CUSTOMER_FIELDS)
