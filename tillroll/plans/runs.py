"""Multi-run jobs: keyed upsert across runs, snapshots, create-once, publishing.

The functions taking ``(spark, data_dir)`` replay a fixed two-run scenario on
the extracts in ``data_dir``: run 1 sees what had landed by the first run
date, run 2 sees everything up to the second. Their outputs go to a fresh
location under the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality, returns
from tillroll.operators.cleaning import clean_transactions, stored_lines
from tillroll.operators.revenue import REVENUE_COLUMNS, customer_profile, customer_revenue
from tillroll.operators.versions import latest_by_key, latest_of_stored
from tillroll.plans.batch import SUMMARY_KEYS, SUMMARY_TITLE, BatchRun, run_batch, store_clean_tables
from tillroll.plans.star import Star, star_from
from tillroll.session import staged, work_location
from tillroll.sinks.store import RunStore
from tillroll.sinks.tables import (
    create_if_absent,
    export_csv,
    read_csv_as_text,
    read_table,
    replace_rows,
    replace_table,
    write_clustered,
    write_json_document,
)
from tillroll.functions import month_label
from tillroll.sources.csv_extract import landing_table, read_extract
from tillroll.sources.raw import BatchWindow, RawTables, read_raw_tables, read_returns

# Run dates of the two-run scenario: mid-year, then year end.
FIRST_RUN_DATE = dt.date(2024, 6, 30)
SECOND_RUN_DATE = dt.date(2024, 12, 31)


def report_time(run_date: dt.date) -> dt.datetime:
    """Report timestamp of a scheduled run: 06:00 on the run date."""
    return dt.datetime.combine(run_date, dt.time(6, 0))


def _first_run(spark, data_dir):
    return read_raw_tables(spark, data_dir, BatchWindow.through(FIRST_RUN_DATE))


def _store(spark, label):
    return RunStore(spark, work_location(spark, label))


# ---------------------------------------------------------------- one run


def etl_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job on every landed row; returns the stored revenue table."""
    store = _store(spark, "etl-batch-run")
    run = run_batch(spark, read_raw_tables(spark, data_dir), store, "full", publish="always")
    return run.revenue


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that cleaning drops and why, stored beside the clean tables and read back."""
    store = _store(spark, "rejected-rows")
    store_clean_tables(read_raw_tables(spark, data_dir), store, "full")
    return store.read("full", "rejects")


def load_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-load the three clean tables; returns their stored row counts."""
    location = work_location(spark, "star-tables")
    star = star_from(spark, data_dir)
    tables = {"customers": star.customers, "products": star.products, "transactions": star.valid}
    for name, df in tables.items():
        replace_table(df, f"{location}/{name}")
    stored = {name: read_table(spark, f"{location}/{name}") for name in tables}
    return quality.table_counts(stored).select(
        F.col("name").alias("table_name"), F.col("n").cast("bigint").alias("record_count")
    )


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue CSV and text summary of a batch run; returns the eight summary lines."""
    store = _store(spark, "report-files")
    run_batch(spark, read_raw_tables(spark, data_dir), store, "full", generated_at=report_time(SECOND_RUN_DATE), publish="always")
    text = spark.read.text(store.run_path("full", "reports/summary_report"))
    lines = text.filter(F.col("value").contains(": ") & ~F.col("value").startswith(SUMMARY_TITLE))
    order = F.create_map(*[x for i, k in enumerate(SUMMARY_KEYS) for x in (F.lit(k), F.lit(i + 1))])
    return lines.select(
        order[F.substring_index("value", ": ", 1)].cast("bigint").alias("line_no"), F.col("value").alias("text")
    )


def corrected_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job on the last version of each customer, product and sales line; returns the stored revenue table.

    The star replaces the current one only if no declared constraint is broken.
    """
    store = _store(spark, "corrected-star")
    return run_corrected_batch(spark, read_raw_tables(spark, data_dir), store, "full").revenue


def run_corrected_batch(spark: SparkSession, raw: RawTables, store: RunStore, run_id: str, **options) -> BatchRun:
    """``run_batch`` where re-sent rows replace their older versions, with enforced constraints.

    An id counts once, in the version last in file order, whether or not that
    version is valid. ``options`` are those of ``run_batch``.
    """
    customers = staged(latest_by_key(raw.customers, "customer_id"), "latest-customers")
    products = staged(latest_by_key(raw.products, "product_id"), "latest-products")
    lines = stored_lines(latest_of_stored(raw.transactions, "transaction_id"))
    latest = RawTables(customers, products, lines)
    return run_batch(spark, latest, store, run_id, mode="replace", with_constraints=True, **options)


def net_revenue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue net of returned goods, per customer; returns the stored table.

    Returns that belong to no valid sales line are stored beside it as
    ``quarantined_returns``.
    """
    location = work_location(spark, "net-revenue")
    return net_returns(spark, read_raw_tables(spark, data_dir), read_returns(spark, data_dir), location)


def net_returns(spark: SparkSession, raw: RawTables, raw_returns: DataFrame, location: str) -> DataFrame:
    """Store valid lines, assigned and quarantined returns and net revenue under ``location``; returns the latter.

    Fails if the refunds netted and quarantined don't add up to those of all
    returns that count.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        replace_table(df, f"{location}/{name}")
        return read_table(spark, f"{location}/{name}", df.schema)

    valid = stored(Star(raw).valid_with_landing, "transactions")
    assigned = stored(returns.assign_returns(returns.counted_returns(raw_returns), valid), "returns")
    quarantined = stored(assigned.filter("customer_id is null").drop("customer_id", "product_id"), "quarantined_returns")
    net = stored(returns.net_revenue(customer_revenue(valid), assigned), "net_revenue")
    returns.require_balance(assigned, net, quarantined)
    return net


def load_sales_files(spark: SparkSession, folder: str, path: str, landed_at: dt.datetime) -> DataFrame:
    """Clean the sales lines of headed CSV files into the table at ``path``, with all columns of any header.

    The files' headers may differ in order and number of columns. Columns
    beside the known ones play no part in cleaning.
    """
    lines = landing_table(read_extract(spark, "transactions", folder), "transactions", landed_at)
    replace_rows(clean_transactions(lines), path)
    return read_table(spark, path)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the revenue table as headed CSV and read the files back as text."""
    store = _store(spark, "csv-export")
    run = run_batch(spark, read_raw_tables(spark, data_dir), store, "full", publish="always")
    path = store.run_path("full", "exports/customer_revenue_csv")
    return read_csv_as_text(spark, path).select("customer_id", "total_amount", "transaction_count")


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines stored partitioned by sale month, sorted for lookups; read back."""
    location = work_location(spark, "clustered-layout")
    valid = star_from(spark, data_dir).valid.withColumn("month", month_label("transaction_date"))
    write_clustered(valid, location, "month", ["customer_id", "product_id", "transaction_date"])
    return spark.read.schema(valid.schema).parquet(location).select(*valid.columns)


def quality_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested quality report for the year-end run, written as one JSON document."""
    location = work_location(spark, "quality-report")
    star = star_from(spark, data_dir, BatchWindow.through(SECOND_RUN_DATE))
    report = quality.quality_report(
        quality.data_summary(*star.loaded()), SECOND_RUN_DATE, report_time(SECOND_RUN_DATE)
    )
    write_json_document(report, location)
    return spark.read.schema(report.schema).json(location)


# ---------------------------------------------------------------- two runs


def _two_revenue_runs(spark: SparkSession, data_dir: str, mode: str):
    store = _store(spark, f"revenue-{mode}")
    run1 = read_raw_tables(spark, data_dir, BatchWindow.through(FIRST_RUN_DATE))
    run2 = read_raw_tables(
        spark,
        data_dir,
        dimensions=BatchWindow.through(SECOND_RUN_DATE),
        transactions=BatchWindow.between(FIRST_RUN_DATE + dt.timedelta(days=1), SECOND_RUN_DATE),
    )
    run_batch(spark, run1, store, "run-1", mode=mode, publish="always")
    run_batch(spark, run2, store, "run-2", mode=mode, publish="always")
    return store


def customer_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue after two daily runs in upsert mode: run 2 replaces by customer, others stay."""
    return _two_revenue_runs(spark, data_dir, "upsert").current("customer_revenue").select(*REVENUE_COLUMNS)


def customer_revenue_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue after the same two runs in replace mode: only run 2's customers remain."""
    return _two_revenue_runs(spark, data_dir, "replace").current("customer_revenue").select(*REVENUE_COLUMNS)


def dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive run 1's revenue under the second run date before running it."""
    store = _store(spark, "dated-snapshot")
    run_batch(spark, _first_run(spark, data_dir), store, f"run-{FIRST_RUN_DATE}", publish="always", run_date=FIRST_RUN_DATE)
    second = read_raw_tables(spark, data_dir, BatchWindow.through(SECOND_RUN_DATE))
    store.archive(["customer_revenue"], SECOND_RUN_DATE)
    run_batch(spark, second, store, f"run-{SECOND_RUN_DATE}", publish="always", run_date=SECOND_RUN_DATE)
    schema = "customer_id bigint, total_amount decimal(20,2), transaction_count bigint, snapshot_date date"
    return store.read_archive("customer_revenue", schema).select("snapshot_date", *REVENUE_COLUMNS)


def customer_profile_create_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer profile only if absent: call 2 on more data changes nothing."""
    location = work_location(spark, "customer-profile")
    first = star_from(spark, data_dir, BatchWindow.through(FIRST_RUN_DATE))
    create_if_absent(customer_profile(first.customers, first.valid), location)
    full = star_from(spark, data_dir)
    create_if_absent(customer_profile(full.customers, full.valid), location)
    return read_table(spark, location)


def publish_after_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two gated runs, the second on all landed rows; the current revenue table afterwards.

    Each run writes its own folder and is published only when its gates pass.
    One that fails leaves the revenue before it current, which has no rows if
    there was none.
    """
    store = _store(spark, "publish-after-gates")
    for run_id, raw in (("run-1", _first_run(spark, data_dir)), ("run-2", read_raw_tables(spark, data_dir))):
        try:
            run_batch(spark, raw, store, run_id)
        except quality.QualityGateError:
            continue
    current = store.current("customer_revenue")
    if current is None:
        return spark.createDataFrame([], "customer_id bigint, total_amount decimal(20,2), transaction_count bigint")
    return current.select(*REVENUE_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed, changed and unchanged customers between two dated runs."""
    store = _store(spark, "snapshot-diff")
    run_batch(spark, _first_run(spark, data_dir), store, "run-1", mode="replace", publish="always")
    run_batch(spark, read_raw_tables(spark, data_dir), store, "run-2", mode="replace", publish="always")
    return revenue_diff(store.read("run-1", "customer_revenue"), store.read("run-2", "customer_revenue"))


def revenue_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    o = old.select("customer_id", F.col("total_amount").alias("old_total"), F.col("transaction_count").alias("old_count"))
    n = new.select("customer_id", F.col("total_amount").alias("new_total"), F.col("transaction_count").alias("new_count"))
    both = o.join(n, "customer_id", "full_outer")
    status = (
        F.when(F.col("old_count").isNull(), F.lit("added"))
        .when(F.col("new_count").isNull(), F.lit("removed"))
        .when((F.col("old_total") != F.col("new_total")) | (F.col("old_count") != F.col("new_count")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select("customer_id", "old_total", "new_total", "old_count", "new_count", status.alias("status"))
