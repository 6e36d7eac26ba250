"""Referential integrity between clean sales lines and clean dimensions.

Integrity runs on the *cleaned* dimensions, so a customer dropped for a bad
email takes their sales lines with them. Membership uses semi and anti joins:
repeated dimension keys never multiply lines and NULL keys never match. The
join strategy (broadcast or shuffle) is left to Spark's adaptive execution,
which measures the dimension key sets at run time; a heavily used key (such as
a shared guest account) is split by adaptive skew handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import TRANSACTION_COLUMNS
from tillroll.operators.keys import key_bits, key_hash, marked_by_bits
from tillroll.session import staged


def _keys(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(key).filter(F.col(key).isNotNull())


def valid_transactions(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose customer and product both exist among the clean dimensions."""
    return (
        transactions.join(_keys(customers, "customer_id"), "customer_id", "left_semi")
        .join(_keys(products, "product_id"), "product_id", "left_semi")
        .select(*TRANSACTION_COLUMNS, *[c for c in transactions.columns if c not in TRANSACTION_COLUMNS])
    )


def _lines_without(transactions: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Each ``key`` of the lines that ``dim`` lacks, NULL included, with its number of ``lines``."""
    per_key = transactions.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return per_key.join(_keys(dim, key), key, "left_anti")


def stored_orphan_keys(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer ids and the product ids of lines that have no clean row, each with its number of ``lines``, stored."""
    return tuple(
        staged(_lines_without(transactions, dim, key), f"missing-{key}") for dim, key in ((customers, "customer_id"), (products, "product_id"))
    )


def valid_stored_transactions(
    transactions: DataFrame, customers: DataFrame, products: DataFrame, orphans: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """``valid_transactions`` for stored lines, which are cheap to read again.

    Most lines have a known customer and product. So the ids that are missing
    are found first, and only lines that may have one of them are moved to be
    looked up. ``orphans`` are the lines' ``stored_orphan_keys``, if known.
    """
    marked = transactions
    for missing, key in zip(orphans or stored_orphan_keys(transactions, customers, products), ("customer_id", "product_id")):
        marked = marked_by_bits(marked, key_hash([key]), key_bits(missing.select(key_hash([key]).alias("_hash"))), f"_no_{key}")
    doubtful = F.col("_no_customer_id") | F.col("_no_product_id")
    sure, unsure = (marked.filter(c).select(*transactions.columns) for c in (~doubtful, doubtful))
    return sure.unionByName(valid_transactions(unsure, customers, products))


def first_clean_day(tagged: DataFrame, key: str) -> DataFrame:
    """Per key, the first landing day on which a clean row of it existed."""
    return tagged.filter(F.col("reason").isNull()).groupBy(key).agg(F.min("batch_date").alias(f"{key}_from"))


def customer_orphans(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose customer is NULL or not among the clean customers."""
    return transactions.join(_keys(customers, "customer_id"), "customer_id", "left_anti").select(*transactions.columns)


def product_orphans(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is NULL or not among the clean products."""
    return transactions.join(_keys(products, "product_id"), "product_id", "left_anti").select(*transactions.columns)


def _flagged_pairs(transactions: DataFrame, customers: DataFrame, products: DataFrame, *measures: F.Column) -> DataFrame:
    """Per (customer, product): ``lines``, the ``measures`` and whether each of the two is known.

    Lines are summed up before the joins, so a heavily used customer brings at
    most one row per product to them. Dimension keys are made distinct, so the
    left joins keep each pair once.
    """
    pairs = transactions.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"), *measures)
    cust = _keys(customers, "customer_id").distinct().withColumn("has_customer", F.lit(True))
    prod = _keys(products, "product_id").distinct().withColumn("has_product", F.lit(True))
    return (
        pairs.join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
        .withColumn("has_customer", F.coalesce("has_customer", F.lit(False)))
        .withColumn("has_product", F.coalesce("has_product", F.lit(False)))
    )


def integrity_report(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan, valid and total counts; a line orphaned both ways counts twice."""

    def lines(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

    return _flagged_pairs(transactions, customers, products).agg(
        lines(~F.col("has_customer")).alias("orphaned_customer_transactions"),
        lines(~F.col("has_product")).alias("orphaned_product_transactions"),
        lines(F.col("has_customer") & F.col("has_product")).alias("valid_transactions"),
        lines(F.lit(True)).alias("total_transactions"),
    )


def stored_integrity_report(
    transactions: DataFrame, valid: DataFrame, customers: DataFrame, products: DataFrame, orphans: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """``integrity_report`` where the valid ones among the lines are stored too, and need only be counted.

    ``orphans`` are the lines' ``stored_orphan_keys``, if known.
    """
    no_customer, no_product = orphans or stored_orphan_keys(transactions, customers, products)
    counts = {
        "orphaned_customer_transactions": no_customer.select("lines"),
        "orphaned_product_transactions": no_product.select("lines"),
        "valid_transactions": valid.agg(F.count(F.lit(1)).alias("lines")),
        "total_transactions": transactions.agg(F.count(F.lit(1)).alias("lines")),
    }
    stacked = reduce(DataFrame.union, (df.select(F.lit(name).alias("name"), "lines") for name, df in counts.items()))
    return stacked.agg(*(F.coalesce(F.sum(F.when(F.col("name") == name, F.col("lines"))), F.lit(0)).alias(name) for name in counts))


def orphan_revenue_loss(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and amount lost per orphan kind: 'customer', 'product' or 'both'."""
    flagged = _flagged_pairs(transactions, customers, products, F.sum("amount").alias("amount"))
    kind = (
        F.when(~F.col("has_customer") & ~F.col("has_product"), F.lit("both"))
        .when(~F.col("has_customer"), F.lit("customer"))
        .when(~F.col("has_product"), F.lit("product"))
    )
    lost = flagged.select(kind.alias("kind"), "lines", "amount").filter(F.col("kind").isNotNull())
    per_kind = lost.groupBy("kind").agg(
        F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(20,2)").alias("amount")
    )
    spark = transactions.sparkSession
    kinds = spark.createDataFrame([("customer",), ("product",), ("both",)], "kind string")
    return kinds.join(per_kind, "kind", "left").select(
        "kind",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount"),
    )
