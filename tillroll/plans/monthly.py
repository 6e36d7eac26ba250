"""The star loaded month by month, from what landed since the last run.

Each run reads one calendar month of landed rows and what earlier runs stored.
A clean sales line whose customer or product has no clean row yet waits, and
the run that brings the missing row loads it. A line without a customer or
product id waits for ever.

Every run writes its rows under an attempt of its own. One entry in the log then
makes all of its tables current together, so a stopped run leaves no trace in
the results and is simply done again. A month that lands after later ones were
loaded is loaded in its place, and the later ones again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.functions.money import MONEY
from tillroll.operators.cleaning import CUSTOMER_COLUMNS, DUPLICATE_KEY, PRODUCT_COLUMNS, TRANSACTION_COLUMNS, clean_customers, clean_products, dedup_keep_first
from tillroll.operators.keys import dated_key_hash, key_bits, key_hash, may_share
from tillroll.plans.incremental import DayLog, new_attempt
from tillroll.session import staged, work_location
from tillroll.sources.raw import BatchWindow, RawTables, read_raw_tables

_LINE = "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, quantity bigint, amount decimal(10,2)"
# The stored tables. ``first_lines`` has the first line of each duplicate key in a run, ``lines`` those loaded or waiting.
SCHEMAS = {
    "customers": "customer_id bigint, first_name string, last_name string, email string, registration_date date",
    "products": "product_id bigint, product_name string, category string, price decimal(10,2)",
    "first_lines": f"{_LINE}, sale_month string",
    "lines": f"{_LINE}, waited boolean, loaded boolean",
    "customer_revenue": "customer_id bigint, total_amount decimal(20,2), transaction_count bigint, waited_lines bigint",
}


@dataclass(frozen=True)
class MonthlyStar:
    spark: SparkSession
    root: str

    @property
    def log(self) -> DayLog:
        """The loaded months, each under its first day."""
        return DayLog(self.spark, f"{self.root}/loaded_months")

    def attempts(self, before: dt.date = dt.date.max) -> list[str]:
        return [attempt for month, (_, attempt) in sorted(self.log.attempts().items()) if month < before]

    def rows(self, name: str, attempts: list[str]) -> DataFrame:
        """What these attempts wrote to a table."""
        if not attempts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        stored = self.spark.read.schema(f"{SCHEMAS[name]}, attempt string").parquet(f"{self.root}/{name}")
        return stored.filter(F.col("attempt").isin(attempts)).drop("attempt")

    def write(self, df: DataFrame, name: str, attempt: str, *partitions: str) -> DataFrame:
        df.write.partitionBy(*partitions).parquet(f"{self.root}/{name}/attempt={attempt}")
        return self.rows(name, [attempt])

    def customers(self) -> DataFrame:
        return self.rows("customers", self.attempts())

    def products(self) -> DataFrame:
        return self.rows("products", self.attempts())

    def transactions(self) -> DataFrame:
        return self.rows("lines", self.attempts()).filter("loaded").select(*TRANSACTION_COLUMNS)

    def waiting(self) -> DataFrame:
        return self.rows("lines", self.attempts()[-1:]).filter("not loaded").select(*TRANSACTION_COLUMNS)

    def revenue(self) -> DataFrame:
        """Revenue per customer, with the number of lines that had to wait."""
        return self.rows("customer_revenue", self.attempts()[-1:])


def landing_months(raw: RawTables) -> list[dt.date]:
    """First days of the calendar months in which rows of any table landed, ascending."""
    days = [df.select(F.trunc("batch_date", "month").alias("month")).distinct() for df in (raw.customers, raw.products, raw.transactions)]
    return [r["month"] for r in reduce(DataFrame.union, days).distinct().orderBy("month").collect()]


def load_months(spark: SparkSession, raw: RawTables, root: str, stop_after: int | None = None) -> MonthlyStar:
    """Load every month that is not loaded yet into ``root``; ``stop_after`` ends after so many, to resume later."""
    star = MonthlyStar(spark, root)
    for month in star.log.pending(landing_months(raw))[:stop_after]:
        last_day = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        window, attempt = BatchWindow.between(month, last_day), new_attempt()
        _load_month(star, RawTables(*map(window.apply, (raw.customers, raw.products, raw.transactions))), star.attempts(before=month), attempt)
        star.log.record([month], attempt)
    return star


def _without_seen(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """The stored lines whose duplicate key isn't among ``seen``, those of earlier months.

    Earlier keys are tested where they are stored, and only those that this
    month may hold are moved. Then only lines that may have one of them are compared.
    """
    place = dated_key_hash("transaction_date", DUPLICATE_KEY)
    this_month = key_bits(firsts.select(place.alias("_hash")))
    seen = staged(may_share(seen.select(*DUPLICATE_KEY), place, this_month)[1], "seen-keys")
    fresh, compared = may_share(firsts, key_hash(DUPLICATE_KEY), key_bits(seen.select(key_hash(DUPLICATE_KEY).alias("_hash"))))
    return fresh.unionByName(compared.join(seen, [compared[k].eqNullSafe(seen[k]) for k in DUPLICATE_KEY], "left_anti"))


def _load_month(star: MonthlyStar, landed: RawTables, earlier: list[str], attempt: str) -> None:
    star.write(clean_customers(landed.customers).select(*CUSTOMER_COLUMNS), "customers", attempt)
    star.write(clean_products(landed.products).select(*PRODUCT_COLUMNS), "products", attempt)

    firsts = dedup_keep_first(landed.transactions, TRANSACTION_COLUMNS).withColumn("sale_month", month_label("transaction_date"))
    firsts = star.write(firsts, "first_lines", attempt, "sale_month")
    # Duplicates share their sale date, so only files of these sale months can hold earlier ones.
    sale_months = [r["sale_month"] for r in firsts.select("sale_month").distinct().collect()]
    seen = star.rows("first_lines", earlier).filter(F.col("sale_month").isin(sale_months))
    new = _without_seen(firsts, seen).filter("quantity > 0 and amount > 0")

    waiting = star.rows("lines", earlier[-1:]).filter("not loaded")
    lines = new.select(*TRANSACTION_COLUMNS, F.lit(False).alias("waited")).union(waiting.select(*TRANSACTION_COLUMNS, F.lit(True)))
    for name, key in (("customers", "customer_id"), ("products", "product_id")):
        known = star.rows(name, [*earlier, attempt]).select(key).distinct().withColumn(f"has_{key}", F.lit(True))
        lines = lines.join(known, key, "left")
    loaded = F.col("has_customer_id").isNotNull() & F.col("has_product_id").isNotNull()
    lines = star.write(lines.select(*TRANSACTION_COLUMNS, "waited", loaded.alias("loaded")), "lines", attempt)

    added = lines.filter("loaded").select("customer_id", F.col("amount").cast(MONEY).alias("total_amount"), F.lit(1).alias("transaction_count"), F.col("waited").cast("int").alias("waited_lines"))
    revenue = star.rows("customer_revenue", earlier[-1:]).union(added).groupBy("customer_id")
    star.write(revenue.agg(F.sum("total_amount").cast(MONEY).alias("total_amount"), *(F.sum(c).alias(c) for c in ("transaction_count", "waited_lines"))), "customer_revenue", attempt)


def incremental_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole star loaded month by month; returns the stored revenue table."""
    return load_months(spark, read_raw_tables(spark, data_dir), work_location(spark, "monthly-star")).revenue()
