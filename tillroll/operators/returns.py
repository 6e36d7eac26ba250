"""Returned goods, netted against the sales lines they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import decimal_text_to_cents, null_if_token, strict_ymd_date, whole_number
from tillroll.functions.money import MONEY
from tillroll.operators.versions import latest_by_key


def counted_returns(raw_returns: DataFrame) -> DataFrame:
    """Returns that count: the latest version of each, with a real date and a positive quantity and refund.

    A return re-sent with amount 0 is cancelled by that.
    """
    latest = latest_by_key(raw_returns, "return_id")
    typed = latest.select(
        "return_id",
        "transaction_id",
        strict_ymd_date(null_if_token("return_date")).alias("return_date"),
        whole_number(null_if_token("quantity")).alias("quantity"),
        decimal_text_to_cents(null_if_token("amount")).alias("amount"),
        null_if_token("reason").alias("reason"),
    )
    return typed.filter("return_date is not null and quantity > 0 and amount > 0")


def assign_returns(returns: DataFrame, valid: DataFrame) -> DataFrame:
    """``returns`` with the ``customer_id`` and ``product_id`` of the sales line each belongs to.

    ``valid`` are valid sales lines with their place in the landed files. Of
    several lines that share an id the last one takes all its returns, so no
    refund counts twice. Both are NULL where no valid line has the id.
    """
    lines = latest_by_key(valid.select("transaction_id", "customer_id", "product_id", "source_file", "line_no"), "transaction_id")
    return returns.join(lines.drop("source_file", "line_no"), "transaction_id", "left")


def _per_line(assigned: DataFrame, owner: str) -> DataFrame:
    """Refunds and returned lines per ``owner`` column; a line with several returns counts once."""
    lines = assigned.filter(F.col(owner).isNotNull()).groupBy(owner, "transaction_id").agg(F.sum("amount").alias("amount"))
    return lines.groupBy(owner).agg(F.sum("amount").cast(MONEY).alias("refund_amount"), F.count(F.lit(1)).alias("returned_lines"))


def net_revenue(revenue: DataFrame, assigned: DataFrame) -> DataFrame:
    """Gross revenue, refunds and what is left, per buying customer. Refunds aren't capped."""
    refund, lines = F.coalesce("refund_amount", F.lit(0).cast(MONEY)), F.coalesce("returned_lines", F.lit(0).cast("bigint"))
    return revenue.join(_per_line(assigned, "customer_id"), "customer_id", "left").select(
        "customer_id",
        F.col("total_amount").alias("gross_amount"),
        refund.alias("refund_amount"),
        (F.col("total_amount") - refund).cast(MONEY).alias("net_amount"),
        lines.alias("returned_lines"),
    )


def product_return_rates(valid: DataFrame, assigned: DataFrame) -> DataFrame:
    """How many of each product's sold lines came back, and the refunds for them."""
    lines = F.coalesce("returned_lines", F.lit(0).cast("bigint"))
    sold = valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold_lines"))
    return sold.join(_per_line(assigned, "product_id"), "product_id", "left").select(
        "product_id",
        "sold_lines",
        lines.alias("returned_lines"),
        (lines / F.col("sold_lines")).alias("return_rate"),
        F.coalesce("refund_amount", F.lit(0).cast(MONEY)).alias("refund_amount"),
    )


class UnbalancedRefundsError(RuntimeError):
    """Refunds netted and quarantined don't add up to the refunds of all returns that count."""


def require_balance(returns: DataFrame, net: DataFrame, quarantined: DataFrame) -> None:
    """Raise unless every refund is either netted against a customer or quarantined."""
    parts = [returns.agg(F.sum("amount").alias("total")), net.agg(-F.sum("refund_amount")), quarantined.agg(-F.sum("amount"))]
    left = parts[0].union(parts[1]).union(parts[2]).agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    if left != 0:
        raise UnbalancedRefundsError(f"refunds of {left} are neither netted nor quarantined")
