"""Summaries, gates and constraint checks over the loaded star tables.

Several one-row results combine counts from different tables. Each is built
as a labelled union of small aggregates folded into one row, so Spark runs
one job, reuses identical shuffles between branches, and never brings rows to
Spark's driver. Only the gate check collects its (few) result rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import half_even_2, null_if_token, strict_ymd_date
from tillroll.functions.money import MONEY
from tillroll.operators.cleaning import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, TRANSACTION_COLUMNS

# Labels of the four loaded tables in reports, in report order.
TABLE_LABELS = (
    ("customers", "Customers"),
    ("products", "Products"),
    ("transactions", "Transactions"),
    ("customer_revenue", "Customer Revenue"),
)
REVENUE_LINE_LABEL = "Total Revenue: $"


class QualityGateError(RuntimeError):
    """A run-failing gate did not pass; the run's outputs must not be published."""


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(name, n) for each named table, as one stacked frame."""
    parts = [_count_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(customers, products, transactions, revenue) -> DataFrame:
    counts = table_counts(
        {"customers": customers, "products": products, "transactions": transactions, "customer_revenue": revenue}
    )
    labels = customers.sparkSession.createDataFrame(list(TABLE_LABELS), "name string, table_name string")
    return counts.join(labels, "name").select("table_name", F.col("n").cast("bigint").alias("record_count"))


def revenue_metrics(revenue: DataFrame) -> DataFrame:
    """Mean, max, min and total of per-customer revenue, half-even to cents; 0 when empty."""
    zero = F.lit(0).cast(MONEY)
    stats = revenue.agg(
        F.sum("total_amount").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max("total_amount").alias("_max"),
        F.min("total_amount").alias("_min"),
    )
    return stats.select(
        F.coalesce(half_even_2(F.col("_sum") / F.col("_n").cast("decimal(20,0)")), zero).alias("avg_customer_revenue"),
        F.coalesce(half_even_2("_max"), zero).alias("max_customer_revenue"),
        F.coalesce(half_even_2("_min"), zero).alias("min_customer_revenue"),
        F.coalesce(half_even_2("_sum"), zero).alias("total_revenue"),
    )


def data_summary(customers, products, transactions, revenue) -> DataFrame:
    """One row: loaded table counts and per-customer revenue statistics."""
    counts = table_counts(
        {
            "customers_count": customers,
            "products_count": products,
            "transactions_count": transactions,
            "revenue_records_count": revenue,
        }
    )
    metric_names = ["avg_customer_revenue", "max_customer_revenue", "min_customer_revenue", "total_revenue"]
    metrics = revenue_metrics(revenue)
    stacked = counts.select("name", F.col("n").cast("decimal(38,2)").alias("v")).unionByName(
        metrics.select(F.explode(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).cast("decimal(38,2)").alias("v")) for m in metric_names])).alias("kv")).select("kv.*")
    )
    count_names = ["customers_count", "products_count", "transactions_count", "revenue_records_count"]
    pick = lambda n: F.max(F.when(F.col("name") == n, F.col("v")))  # pivot one label
    return stacked.agg(
        *[pick(n).cast("bigint").alias(n) for n in count_names],
        *[pick(n).cast(MONEY).alias(n) for n in metric_names],
    )


def total_revenue_line(revenue: DataFrame, label: str = REVENUE_LINE_LABEL) -> DataFrame:
    """'Total Revenue: $<sum rounded half up, two decimals>'; NULL when empty."""
    total = F.round(F.sum("total_amount"), 2).cast(MONEY)
    return revenue.agg(F.concat(F.lit(label), total.cast("string")).alias("line"))


def load_check_counts(customers, products, transactions, revenue) -> DataFrame:
    """Four labelled counts followed by the total revenue line."""
    counts = table_row_counts(customers, products, transactions, revenue).select(
        F.col("table_name").alias("label"), F.col("record_count").cast("string").alias("value")
    )
    line = total_revenue_line(revenue).select(F.lit("Total Revenue").alias("label"), F.col("line").alias("value"))
    return counts.unionByName(line)


def output_quality_gates(customers, products, transactions, revenue) -> DataFrame:
    """Run-failing gates: four non-empty tables, emails with '@', positive amounts."""
    counts = table_counts(
        {
            "rows_customers": customers,
            "rows_products": products,
            "rows_transactions": transactions,
            "rows_customer_revenue": revenue,
        }
    ).select(
        F.col("name").alias("check_name"),
        F.col("n").cast("bigint").alias("record_count"),
        F.when(F.col("n") == 0, 1).otherwise(0).cast("bigint").alias("violations"),
    )
    email = customers.agg(
        F.lit("email_without_at").alias("check_name"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("email").isNotNull() & ~F.col("email").contains("@")).alias("violations"),
    )
    amount = transactions.agg(
        F.lit("non_positive_amount").alias("check_name"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("amount") <= 0).alias("violations"),
    )
    gates = counts.unionByName(email).unionByName(amount)
    return gates.withColumn("passed", F.col("violations") == 0)


def enforce_gates(gates: DataFrame) -> list:
    """Collect the gate rows (a handful) and raise when any failed."""
    rows = gates.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError("quality gates failed: " + ", ".join(sorted(failed)))
    return rows


class ConstraintError(RuntimeError):
    """Loaded tables break declared constraints; they must not replace the current ones."""


def enforce_constraints(violations: DataFrame, only_reported: tuple[str, ...] = ()) -> None:
    """Raise ``ConstraintError`` naming every violated check but the ``only_reported`` ones."""
    broken = violations.filter((F.col("violations") > 0) & ~F.col("check_name").isin(*only_reported)).collect()
    if broken:
        raise ConstraintError("constraints violated: " + ", ".join(sorted(f"{r['table_name']}.{r['check_name']} ({r['violations']})" for r in broken)))


def _not_null_checks(df: DataFrame, table: str, columns) -> list:
    return [(table, f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in columns]


def _unique_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key value occurs more than once (every such row counted)."""
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"unique_{key}").alias("check_name"), "violations"
    )


def _fk_violations(df: DataFrame, dim: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(dim.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
    name = "fk_customer" if key == "customer_id" else "fk_product"
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "violations"
    )


def constraint_violations(customers, products, transactions, revenue) -> DataFrame:
    """Declared NOT NULL, unique, positive and foreign-key constraints, reported, not enforced."""
    row_checks = {
        "customers": (customers, _not_null_checks(customers, "customers", CUSTOMER_COLUMNS)),
        "products": (
            products,
            _not_null_checks(products, "products", PRODUCT_COLUMNS)
            + [("products", "positive_price", F.count_if(F.col("price") <= 0))],
        ),
        "transactions": (
            transactions,
            _not_null_checks(transactions, "transactions", TRANSACTION_COLUMNS)
            + [
                ("transactions", "positive_quantity", F.count_if(F.col("quantity") <= 0)),
                ("transactions", "positive_amount", F.count_if(F.col("amount") <= 0)),
            ],
        ),
        "customer_revenue": (
            revenue,
            _not_null_checks(revenue, "customer_revenue", ["customer_id", "total_amount", "transaction_count"]),
        ),
    }
    parts = []
    for table, (df, checks) in row_checks.items():
        # All per-row checks of one table in a single aggregate, then unpivoted.
        agg = df.agg(*[expr.cast("bigint").alias(name) for _, name, expr in checks])
        pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for _, name, _ in checks])
        parts.append(agg.select(F.explode(pairs).alias("c")).select(F.lit(table).alias("table_name"), "c.check_name", "c.violations"))
    parts += [
        _unique_violations(customers, "customers", "customer_id"),
        _unique_violations(customers, "customers", "email"),
        _unique_violations(products, "products", "product_id"),
        _unique_violations(transactions, "transactions", "transaction_id"),
        _unique_violations(revenue, "customer_revenue", "customer_id"),
        _fk_violations(transactions, customers, "transactions", "customer_id"),
        _fk_violations(transactions, products, "transactions", "product_id"),
        _fk_violations(revenue, customers, "customer_revenue", "customer_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Key values occurring in two or more rows of the clean dimension tables."""

    def dupes(df, table, key):
        return (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_name"),
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
            )
        )

    return (
        dupes(customers, "customers", "customer_id")
        .unionByName(dupes(customers, "customers", "email"))
        .unionByName(dupes(products, "products", "product_id"))
    )


def quality_report(summary: DataFrame, run_date, generated_at: dt.datetime) -> DataFrame:
    """Nested report row for a run date from a ``data_summary`` row."""
    rc = lambda c: F.struct(F.col(c).alias("record_count"))  # one table's record count
    return summary.select(
        F.lit(run_date).cast("date").alias("execution_date"),
        F.lit(generated_at).cast("timestamp").alias("report_generated"),
        F.struct(
            rc("customers_count").alias("customers"),
            rc("products_count").alias("products"),
            rc("transactions_count").alias("transactions"),
            rc("revenue_records_count").alias("customer_revenue"),
        ).alias("tables"),
        F.struct(
            "avg_customer_revenue", "max_customer_revenue", "min_customer_revenue", "total_revenue"
        ).alias("revenue_metrics"),
    )


def rejects_by_batch(rejects_with_batch: DataFrame) -> DataFrame:
    return rejects_with_batch.groupBy("table_name", "batch_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


def late_arrival_profile(raw_transactions: DataFrame) -> DataFrame:
    """Rows per landing lag in days, over date-valid raw lines (repeats counted)."""
    parsed = strict_ymd_date(null_if_token("transaction_date"))
    lines = raw_transactions.select(
        F.datediff("batch_date", parsed).cast("int").alias("lag_days"),
        F.col("amount").isNotNull().alias("has_amount"),
    ).filter(F.col("lag_days").isNotNull())
    return lines.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("has_amount").alias("amount_text_rows")
    )


__all__ = [
    "ConstraintError",
    "QualityGateError",
    "constraint_violations",
    "data_summary",
    "duplicate_keys",
    "enforce_constraints",
    "enforce_gates",
    "late_arrival_profile",
    "load_check_counts",
    "output_quality_gates",
    "quality_report",
    "rejects_by_batch",
    "revenue_metrics",
    "table_counts",
    "table_row_counts",
    "total_revenue_line",
]
