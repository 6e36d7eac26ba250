"""Revenue analytics over valid sales lines.

Revenue is always the exact decimal sum of line amounts (the line total,
never price times quantity). Means are the exact quotient rounded half up to
cents. Aggregations run as partial (map-side) then final hash aggregates, so a
very active customer costs one partial row per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_mean, month_label, value_segment
from tillroll.functions.money import HIGH_VALUE_MIN, MEDIUM_VALUE_MIN, MONEY
from tillroll.operators.versions import value_as_of

REVENUE_COLUMNS = ["customer_id", "total_amount", "transaction_count"]


def _money_sum(col: str = "amount"):
    return F.sum(col).cast(MONEY)


def customer_revenue(valid: DataFrame) -> DataFrame:
    """Total amount and line count per buying customer."""
    return valid.groupBy("customer_id").agg(
        _money_sum().alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")
    )


def customer_profile(customers: DataFrame, valid: DataFrame) -> DataFrame:
    """Every clean customer row with revenue statistics.

    Statistics are aggregated before the join, so the join sees one row per
    buying customer. Customers without lines get zeros and their registration
    date as first and last purchase date.
    """
    stats = valid.groupBy("customer_id").agg(
        _money_sum().alias("_total"),
        F.count(F.lit(1)).alias("_count"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )
    joined = customers.join(stats, "customer_id", "left")
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.coalesce("_total", zero).alias("total_amount"),
        F.coalesce("_count", F.lit(0).cast("bigint")).alias("transaction_count"),
        F.coalesce(half_up_mean("_total", "_count"), zero).alias("avg_transaction_amount"),
        F.coalesce("_first", "registration_date").alias("first_transaction_date"),
        F.coalesce("_last", "registration_date").alias("last_transaction_date"),
    )


def customer_segments(profile: DataFrame, high=HIGH_VALUE_MIN, medium=MEDIUM_VALUE_MIN) -> DataFrame:
    """Paying customers with full name and value segment, highest revenue first."""
    return (
        profile.filter(F.col("total_amount") > 0)
        .select(
            "customer_id",
            F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
            "email",
            "total_amount",
            "transaction_count",
            "avg_transaction_amount",
            value_segment("total_amount", high, medium).alias("customer_segment"),
        )
        .orderBy(F.desc("total_amount"), "customer_id")
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), _money_sum("total_amount").alias("revenue")
    )


def _with_category(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Lines matched to every clean product row with the same id.

    A repeated product id counts the line once per product row, as the
    stored star does.
    """
    return valid.join(products.select("product_id", "category"), "product_id", "inner")


def _measures(revenue_name: str, count_name: str):
    return [
        F.count_distinct("customer_id").alias("unique_customers"),
        _money_sum().alias(revenue_name),
        F.count(F.lit(1)).alias(count_name),
    ]


def category_revenue(valid: DataFrame, products: DataFrame) -> DataFrame:
    out = _with_category(valid, products).groupBy("category").agg(
        *_measures("category_revenue", "total_transactions")
    )
    return out.withColumn(
        "avg_transaction_amount", half_up_mean("category_revenue", "total_transactions")
    ).orderBy(F.desc("category_revenue"), "category")


def monthly_revenue(valid: DataFrame) -> DataFrame:
    out = valid.withColumn("month", month_label("transaction_date")).groupBy("month").agg(
        *_measures("monthly_revenue", "transaction_count")
    )
    return out.withColumn(
        "avg_transaction_amount", half_up_mean("monthly_revenue", "transaction_count")
    ).orderBy("month")


def reported_revenue_history(lines: DataFrame, closes: DataFrame) -> DataFrame:
    """Revenue per sale month as each month's close reported it, and the change since the close before.

    ``lines`` have the day they ``counted_from``. They are summed up by that
    day's month and the sale month, and each close adds up the sums so far.
    """
    sums = lines.groupBy(month_label("counted_from").alias("counted_from"), month_label("transaction_date").alias("month")).agg(
        _money_sum().alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    # The closes are broadcast: there is one row per calendar month, however many lines there are.
    reported = sums.join(F.broadcast(closes), F.col("counted_from") <= F.col("closing_month"))
    return reported.groupBy("closing_month", "month").agg(
        _money_sum().alias("monthly_revenue"),
        F.sum("lines").alias("transaction_count"),
        F.coalesce(F.sum(F.when(F.col("counted_from") == F.col("closing_month"), F.col("amount"))), F.lit(0)).cast(MONEY).alias("revenue_change"),
    )


def products_bought_together(valid: DataFrame, shared_accounts: list[int]) -> DataFrame:
    """For each product, the others in the same baskets: what one customer bought on one day.

    Accounts that many people share form no baskets. Each pair is counted once
    and then listed in both directions.
    """
    own = valid.filter(~F.col("customer_id").isin(shared_accounts))
    baskets = own.groupBy("customer_id", "transaction_date").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    counts = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("product_baskets"))
    firsts = baskets.select("products", F.posexplode("products").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    directions = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")]
    listed = together.select(F.explode(F.array(*directions)).alias("pair"), "baskets").select("pair.*", "baskets")
    return listed.join(counts, "product_id").select(
        "product_id", "other_product_id", "baskets", "product_baskets", (F.col("baskets") / F.col("product_baskets")).alias("share")
    )


def category_monthly_revenue(valid: DataFrame, products: DataFrame) -> DataFrame:
    out = (
        _with_category(valid, products)
        .withColumn("month", month_label("transaction_date"))
        .groupBy("category", "month")
        .agg(*_measures("revenue", "transaction_count"))
    )
    return out.withColumn("avg_transaction_amount", half_up_mean("revenue", "transaction_count"))


def category_revenue_daily_trend(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and sale date, and over the seven calendar days up to it.

    The window runs over daily sums, so a category has one row per day in it.
    """
    daily = _with_category(valid, products).groupBy("category", "transaction_date").agg(_money_sum().alias("revenue"))
    week = Window.partitionBy("category").orderBy(F.unix_date("transaction_date")).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7_days", F.sum("revenue").over(week).cast(MONEY))


def customer_category_revenue(valid: DataFrame, products: DataFrame) -> DataFrame:
    return _with_category(valid, products).groupBy("customer_id", "category").agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("transaction_count")
    )


def cohort_monthly_revenue(valid: DataFrame) -> DataFrame:
    """Revenue by first-purchase month (cohort) and activity month.

    Lines are summed up by customer and month first, so that finding a
    customer's first month takes one row per month, however much they buy.
    """
    monthly = valid.groupBy("customer_id", month_label("transaction_date").alias("month")).agg(
        _money_sum().alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        monthly.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"), _money_sum().alias("revenue"), F.sum("lines").alias("transaction_count"))
    )


def customer_repeat_rate(valid: DataFrame) -> DataFrame:
    """Share of customers who bought in two or more months, by the month of their first purchase."""
    months = valid.groupBy("customer_id").agg(
        month_label(F.min("transaction_date")).alias("cohort_month"), (month_label(F.min("transaction_date")) != month_label(F.max("transaction_date"))).alias("repeats")
    )
    return (
        months.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("repeats").alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
    )


def sales_with_list_price(valid: DataFrame, prices: DataFrame) -> DataFrame:
    """Valid lines with the list price in force on the sale date and the discount given.

    ``prices`` has one row per product with its dated ``versions``, so the join
    never multiplies lines, and adaptive execution may split a best-seller's
    lines over several tasks.
    """
    priced = valid.join(prices, "product_id", "left").withColumn("list_price", value_as_of("transaction_date"))
    return priced.select(*valid.columns, "list_price", (F.col("quantity") * F.col("list_price") - F.col("amount")).cast(MONEY).alias("discount"))


def days_to_first_purchase(customers: DataFrame, valid: DataFrame) -> DataFrame:
    first = valid.groupBy("customer_id").agg(F.min("transaction_date").alias("first_transaction_date"))
    registered = customers.groupBy("customer_id").agg(F.min("registration_date").alias("registration_date"))
    return first.join(registered, "customer_id").select(
        "customer_id",
        "registration_date",
        "first_transaction_date",
        F.datediff("first_transaction_date", "registration_date").cast("int").alias("days"),
    )


def inactive_customers(customers: DataFrame, valid: DataFrame) -> DataFrame:
    """Clean customers with no valid line, newest registration first."""
    return (
        customers.join(valid.select("customer_id").distinct(), "customer_id", "left_anti")
        .select("customer_id", "first_name", "last_name", "email", "registration_date")
        .orderBy(F.desc("registration_date"), "customer_id")
    )


def revenue_ranking(revenue: DataFrame) -> DataFrame:
    return revenue.select(*REVENUE_COLUMNS).orderBy(F.desc("total_amount"), "customer_id")


def category_sizes(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))


def recent_transactions(valid: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines with customer and product names, newest first.

    Every matching dimension row is joined, so repeated keys multiply lines.
    """
    return (
        valid.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "transaction_id",
            "customer_id",
            "product_id",
            "transaction_date",
            "quantity",
            "amount",
            "first_name",
            "last_name",
            "product_name",
        )
        .orderBy(F.desc("transaction_date"), "transaction_id")
    )


def revenue_reconciliation(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Valid total against customer, category and monthly totals.

    Customer and monthly revenue partition the valid lines, so their totals
    are the valid total whenever grouping is right; category revenue is summed
    over the product join and exceeds it when product ids repeat. The four
    one-row totals are stacked with labels and folded into one row.
    """
    totals = (
        valid.agg(_money_sum().alias("v")).withColumn("k", F.lit("valid_total"))
        .unionByName(customer_revenue(valid).agg(_money_sum("total_amount").alias("v")).withColumn("k", F.lit("customer_total")))
        .unionByName(category_revenue(valid, products).agg(_money_sum("category_revenue").alias("v")).withColumn("k", F.lit("category_total")))
        .unionByName(monthly_revenue(valid).agg(_money_sum("monthly_revenue").alias("v")).withColumn("k", F.lit("monthly_total")))
    )
    names = ["valid_total", "customer_total", "category_total", "monthly_total"]
    row = totals.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).cast(MONEY).alias(n) for n in names])
    consistent = F.col(names[0]).eqNullSafe(F.col(names[1]))
    for n in names[2:]:
        consistent = consistent & F.col(names[0]).eqNullSafe(F.col(n))
    return row.withColumn("consistent", consistent)
