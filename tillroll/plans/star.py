"""The clean star schema derived from the landing tables, built lazily.

``Star`` wires the cleaners and the integrity step together once, so every
report reads the same definitions. Nothing is computed until a report or a
sink runs an action.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, integrity, revenue
from tillroll.sources.raw import ALL_BATCHES, BatchWindow, RawTables, read_raw_tables


@dataclass
class Star:
    raw: RawTables

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw.transactions)

    @cached_property
    def valid(self) -> DataFrame:
        return integrity.valid_transactions(self.transactions, self.customers, self.products)

    @cached_property
    def valid_with_landing(self) -> DataFrame:
        """The valid lines with their place in the landed files."""
        return integrity.valid_transactions(cleaning.clean_transactions(self.raw.transactions, with_landing=True), self.customers, self.products)

    @cached_property
    def revenue(self) -> DataFrame:
        return revenue.customer_revenue(self.valid)

    @cached_property
    def profile(self) -> DataFrame:
        return revenue.customer_profile(self.customers, self.valid)

    def loaded(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The four loaded tables: customers, products, valid transactions, revenue."""
        return self.customers, self.products, self.valid, self.revenue


def star_from(
    spark: SparkSession,
    data_dir: str,
    dimensions: BatchWindow = ALL_BATCHES,
    transactions: BatchWindow | None = None,
) -> Star:
    return Star(read_raw_tables(spark, data_dir, dimensions, transactions))


def star_of(customers: DataFrame, products: DataFrame, transactions: DataFrame) -> Star:
    return Star(RawTables(customers, products, transactions))
