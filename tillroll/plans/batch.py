"""The batch job: raw extracts to the stored star, revenue table and reports.

One run:

1. clean customers, products and sales lines; keep lines valid against both
   clean dimensions;
2. replace-load ``customers``, ``products``, ``transactions`` and the
   ``rejects`` (every dropped row and why) into the run's own folder, then continue from the *stored* tables (a lineage cut:
   later steps survive lost executors without recomputing the cleaning);
3. compute per-customer revenue and merge it with the previous current run's
   revenue table (``upsert``: new totals replace old ones by customer, other
   customers keep theirs) or replace it (``replace``);
4. export the revenue table as headed CSV, write the text summary and the
   integrity report;
5. publish the run (optionally only after the quality gates pass, and the
   declared table constraints hold).

Every step is deterministic and writes only inside the run's folder, so a
stopped run can simply be rerun with the same id. A published run can't: its
outputs may be current.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import integrity, quality
from tillroll.operators.cleaning import clean_transactions, parse_transactions, rejected_rows, sorted_out, stored_lines
from tillroll.operators.revenue import REVENUE_COLUMNS, customer_revenue
from tillroll.plans.star import Star
from tillroll.sinks.store import RunStore
from tillroll.sinks.tables import export_csv, replace_table, upsert_by_key, write_text_lines
from tillroll.sources.csv_extract import landing_tables, read_extracts
from tillroll.sources.raw import RawTables

STAR_TABLES = ("customers", "products", "transactions", "customer_revenue")
# Title of the text summary; the run timestamp follows the dash.
SUMMARY_TITLE = "Sales batch run - "
SUMMARY_RULE = "=" * 50
SUMMARY_KEYS = (
    "customers_count",
    "products_count",
    "transactions_count",
    "revenue_records_count",
    "avg_customer_revenue",
    "max_customer_revenue",
    "min_customer_revenue",
    "total_revenue",
)


@dataclass
class BatchRun:
    store: RunStore
    run_id: str
    integrity: DataFrame
    summary: DataFrame
    gates: DataFrame

    def table(self, name: str) -> DataFrame:
        return self.store.read(self.run_id, name)

    @property
    def revenue(self) -> DataFrame:
        return self.table("customer_revenue").select(*REVENUE_COLUMNS)


def summary_lines(summary: DataFrame) -> DataFrame:
    """The eight 'key: value' lines of a ``data_summary`` row, numbered 1 to 8."""
    pairs = F.array(
        *[
            F.struct(F.lit(i + 1).cast("bigint").alias("line_no"), F.concat(F.lit(f"{k}: "), F.col(k).cast("string")).alias("text"))
            for i, k in enumerate(SUMMARY_KEYS)
        ]
    )
    return summary.select(F.explode(pairs).alias("l")).select("l.line_no", "l.text")


def write_summary_report(summary: DataFrame, path: str, generated_at: dt.datetime) -> DataFrame:
    """Title, rule and the eight summary lines as one text file; returns the eight lines."""
    spark = summary.sparkSession
    lines = summary_lines(summary)
    head = spark.createDataFrame(
        [(-1, f"{SUMMARY_TITLE}{generated_at.isoformat(sep=' ')}"), (0, SUMMARY_RULE)], "line_no bigint, text string"
    )
    write_text_lines(head.unionByName(lines), path)
    return lines


def store_clean_tables(raw: RawTables, store: RunStore, run_id: str) -> None:
    """Write the clean tables of a run and, beside them, the rows that cleaning dropped.

    The sales lines are read several times, so they should come straight from stored ones.
    """
    lines = parse_transactions(raw.transactions)
    valid, invalid, shared = sorted_out(lines)
    star = Star(raw)
    replace_table(star.customers, store.run_path(run_id, "customers"))
    replace_table(star.products, store.run_path(run_id, "products"))
    replace_table(clean_transactions(lines, parts=(valid, shared)), store.run_path(run_id, "clean_transactions"))
    replace_table(rejected_rows(raw.customers, raw.products, lines, parts=(valid, invalid, shared)), store.run_path(run_id, "rejects"))


def run_batch(
    spark: SparkSession,
    raw: RawTables,
    store: RunStore,
    run_id: str,
    mode: str = "upsert",
    generated_at: dt.datetime | None = None,
    publish: str = "after_gates",
    run_date: dt.date | None = None,
    with_constraints: bool = False,
) -> BatchRun:
    """Run the batch job into ``store`` under ``run_id``.

    ``publish`` is 'after_gates' (default: raise ``QualityGateError`` and
    leave the previous run current when a gate fails), 'always' or 'never'.
    ``with_constraints`` also raises ``ConstraintError``, in the same way, when
    a declared constraint is broken; shared email addresses are only reported.
    Revenue is merged onto the current run's or, with a ``run_date``, onto the
    latest run dated before it.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError("mode must be 'upsert' or 'replace'")
    if store.is_published(run_id):
        raise ValueError(f"run {run_id} is published; use a new run id")
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    store_clean_tables(raw, store, run_id)
    customers, products, clean = (store.read(run_id, t) for t in ("customers", "products", "clean_transactions"))
    orphans = integrity.stored_orphan_keys(clean, customers, products)
    replace_table(integrity.valid_stored_transactions(clean, customers, products, orphans), store.run_path(run_id, "transactions"))
    valid = store.read(run_id, "transactions")

    new_revenue = customer_revenue(valid)
    previous = store.current_run(before=run_date)
    if mode == "upsert" and previous is not None and store.has(previous, "customer_revenue"):
        revenue = upsert_by_key(store.read(previous, "customer_revenue").select(*REVENUE_COLUMNS), new_revenue, "customer_id")
    else:
        revenue = new_revenue
    replace_table(revenue, store.run_path(run_id, "customer_revenue"))
    revenue = store.read(run_id, "customer_revenue")

    export_csv(revenue, store.run_path(run_id, "exports/customer_revenue_csv"))
    summary = quality.data_summary(customers, products, valid, revenue)
    replace_table(summary, store.run_path(run_id, "data_summary"))
    summary = store.read(run_id, "data_summary")
    write_summary_report(summary, store.run_path(run_id, "reports/summary_report"), generated_at)
    replace_table(
        integrity.stored_integrity_report(clean, valid, customers, products, orphans),
        store.run_path(run_id, "integrity_report"),
    )
    gates = quality.output_quality_gates(customers, products, valid, revenue)
    replace_table(gates, store.run_path(run_id, "quality_gates"))
    gates = store.read(run_id, "quality_gates")

    if with_constraints:
        checked = store.run_path(run_id, "constraints")
        replace_table(quality.constraint_violations(customers, products, valid, revenue), checked)
        quality.enforce_constraints(spark.read.parquet(checked), only_reported=("unique_email",))
    if publish == "after_gates":
        quality.enforce_gates(gates)
        store.publish(run_id, run_date)
    elif publish == "always":
        store.publish(run_id, run_date)
    return BatchRun(store, run_id, store.read(run_id, "integrity_report"), summary, gates)


def run_csv_batch(spark: SparkSession, folders: dict[str, str], store: RunStore, run_id: str, landed_at: dt.datetime, **options) -> BatchRun:
    """The batch job from headed CSV files.

    ``folders`` names the folder of 'customers', 'products' and
    'transactions'. Lines that don't fit their header are stored as the run's
    ``csv_rejects``. Further columns of the files are kept in the clean tables.
    ``options`` are those of ``run_batch``.
    """
    extracts = read_extracts(spark, folders)
    if not store.is_published(run_id):
        replace_table(extracts.rejects, store.run_path(run_id, "csv_rejects"))
    raw = landing_tables(extracts, landed_at)
    # Fields are looked up by name in every record, which takes longer than to store the lines.
    return run_batch(spark, replace(raw, transactions=stored_lines(raw.transactions)), store, run_id, **options)
