"""Report queries over a landing folder.

Every function takes ``(spark, data_dir)``, reads the raw extracts found in
``data_dir`` and returns a lazy DataFrame. They are the entry points a
scheduler or notebook calls; the logic lives in ``tillroll.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import email_is_valid, month_label, null_if_token
from tillroll.operators import cleaning, integrity, profile, quality, ranking, returns, revenue
from tillroll.operators.components import connected_components
from tillroll.operators.versions import change_history, versions_by_day
from tillroll.plans.star import star_from
from tillroll.sources.raw import read_extracts_and_columns, read_raw, read_raw_tables, read_returns

# Customer id of the guest checkout, which many people share.
GUEST_ACCOUNT = 1


# ---------------------------------------------------------------- single rules


def email_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.email_flags(read_raw(spark, data_dir, "customers"))


def date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_flags(read_raw(spark, data_dir, "transactions"))


def registration_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.registration_date_parse(read_raw(spark, data_dir, "customers"))


def category_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.category_normalize(read_raw(spark, data_dir, "products"))


def price_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_coercion(read_raw(spark, data_dir, "products"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.dedup_keep_first(read_raw(spark, data_dir, "transactions"))
    return kept.select(*cleaning.TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- cleaning


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).customers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).products


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).transactions


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return cleaning.rejected_rows(raw.customers, raw.products, raw.transactions)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return cleaning.cleaning_audit(raw.customers, raw.products, raw.transactions)


def rejects_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return quality.rejects_by_batch(
        cleaning.rejected_rows(raw.customers, raw.products, raw.transactions, with_batch_date=True)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(read_raw(spark, data_dir, "transactions"))


# ---------------------------------------------------------------- integrity


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).valid


def customer_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return integrity.customer_orphans(s.transactions, s.customers)


def product_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return integrity.product_orphans(s.transactions, s.products)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return integrity.integrity_report(s.transactions, s.customers, s.products)


def orphan_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return integrity.orphan_revenue_loss(s.transactions, s.customers, s.products)


# ---------------------------------------------------------------- revenue


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).revenue


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).profile


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.customer_segments(star_from(spark, data_dir).profile)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.segment_summary(revenue.customer_segments(star_from(spark, data_dir).profile))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.category_revenue(s.valid, s.products)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(star_from(spark, data_dir).valid)


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.category_monthly_revenue(s.valid, s.products)


def customer_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.customer_category_revenue(s.valid, s.products)


def cohort_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.cohort_monthly_revenue(star_from(spark, data_dir).valid)


def days_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.days_to_first_purchase(s.customers, s.valid)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.inactive_customers(s.customers, s.valid)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_ranking(star_from(spark, data_dir).revenue)


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_sizes(star_from(spark, data_dir).products)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.recent_transactions(s.valid, s.customers, s.products)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.revenue_reconciliation(s.valid, s.products)


# ---------------------------------------------------------------- summaries and checks


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(*star_from(spark, data_dir).loaded())


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_summary(*star_from(spark, data_dir).loaded())


def total_revenue_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.total_revenue_line(star_from(spark, data_dir).revenue)


def load_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_check_counts(*star_from(spark, data_dir).loaded())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(*star_from(spark, data_dir).loaded())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return quality.duplicate_keys(s.customers, s.products)


def output_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate rows over the loaded tables; raises ``QualityGateError`` when one fails."""
    gates = quality.output_quality_gates(*star_from(spark, data_dir).loaded())
    rows = quality.enforce_gates(gates)
    return spark.createDataFrame(rows, gates.schema)


# ---------------------------------------------------------------- trends, prices and returns


def category_revenue_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_from(spark, data_dir)
    return revenue.category_revenue_daily_trend(s.valid, s.products)


def reported_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue as it stood at the end of each month in which rows landed.

    Files sort by landing day, so a line that is first among its duplicates was so
    at every close since it landed. It counts from the day on which it, its
    customer and its product had all landed, and one pass gives all closes.
    """
    raw = read_raw_tables(spark, data_dir)
    customers = integrity.first_clean_day(cleaning.tag_customers(raw.customers), "customer_id")
    products = integrity.first_clean_day(cleaning.tag_products(raw.products), "product_id")
    lines = cleaning.clean_transactions(raw.transactions, with_landing=True).join(customers, "customer_id").join(products, "product_id")
    months = [df.select(month_label("batch_date").alias("closing_month")).distinct() for df in (raw.customers, raw.products, raw.transactions)]
    closes = months[0].union(months[1]).union(months[2]).distinct()
    return revenue.reported_revenue_history(lines.withColumn("counted_from", F.greatest("batch_date", "customer_id_from", "product_id_from")), closes)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.products_bought_together(star_from(spark, data_dir).valid, [GUEST_ACCOUNT])


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.customer_repeat_rate(star_from(spark, data_dir).valid)


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.product_revenue_classes(star_from(spark, data_dir).valid)


def _kept_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.tag_products(read_raw(spark, data_dir, "products")).filter("reason is null")


def sales_with_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = versions_by_day(_kept_prices(spark, data_dir), "product_id", "price")
    return revenue.sales_with_list_price(star_from(spark, data_dir).valid, prices)


def price_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each product's price; rows without a usable price end no version."""
    return change_history(_kept_prices(spark, data_dir), "product_id", ["price"])


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = star_from(spark, data_dir).valid_with_landing
    return returns.product_return_rates(sold, returns.assign_returns(returns.counted_returns(read_returns(spark, data_dir)), sold))


# ---------------------------------------------------------------- audits of the landed extracts


def duplicate_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_groups(read_raw(spark, data_dir, "transactions"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_extracts_and_columns(spark, data_dir)
    return profile.stacked([profile.column_profile(df, name, columns) for name, (df, columns) in tables.items()])


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_extracts_and_columns(spark, data_dir)
    return profile.stacked([profile.landing_file_audit(df, name) for name, (df, _) in tables.items()])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that shared a valid email address at some time, directly or over others.

    Each address links its customers to the smallest id among them, so an
    address that very many share brings one link each.
    """
    rows = read_raw(spark, data_dir, "customers").select("customer_id", null_if_token("email").alias("email"))
    addresses = rows.filter(email_is_valid(F.col("email"))).distinct()
    first = addresses.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    found = connected_components(addresses.join(first, "email"), "customer_id", "first_id")
    grouped = rows.select("customer_id").distinct().join(found, F.col("customer_id") == F.col("node"), "left").select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
