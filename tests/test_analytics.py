"""Approximate and learned queries checked against exact or brute-force results."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.operators import sketches
from tillroll.plans.star import star_from


@pytest.fixture(scope="module")
def star(spark, data_root):
    return star_from(spark, f"{data_root}/sf0.01")


def test_distinct_estimates_within_five_percent(star):
    exact = {r[0]: r[1] for r in star.valid.join(star.products.select("product_id", "category"), "product_id")
             .groupBy("category").agg(F.count_distinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in sketches.approx_category_unique_customers(star.valid, star.products).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_m = {r[0]: r[1] for r in star.valid.groupBy(month_label("transaction_date")).agg(F.count_distinct("customer_id")).collect()}
    approx_m = {r[0]: r[1] for r in sketches.approx_monthly_unique_customers(star.valid).collect()}
    assert exact_m.keys() == approx_m.keys()
    assert all(abs(approx_m[k] - exact_m[k]) <= 0.05 * exact_m[k] for k in exact_m)


def test_quantiles_are_totals_within_rank_error(star):
    totals = sorted(r[0] for r in star.revenue.select("total_amount").collect())
    n = len(totals)
    for r in sketches.approx_revenue_quantiles(star.revenue).collect():
        assert r.value in totals
        below = sum(1 for t in totals if t < r.value)
        assert abs(below - r.quantile * n) <= 0.01 * n + 1


def test_quantiles_of_empty_table(spark):
    empty = spark.createDataFrame([], "customer_id bigint, total_amount decimal(20,2), transaction_count bigint")
    assert sketches.approx_revenue_quantiles(empty).count() == 0


def test_top_customers_bounds(star):
    exact = {r[0]: r[1] for r in star.valid.groupBy("customer_id").count().collect()}
    n = sum(exact.values())
    top = {r.customer_id: r.approx_lines for r in sketches.approx_top_customers(star.valid).collect()}
    assert len(top) <= 20
    for c, cnt in exact.items():
        if cnt > 0.05 * n:
            assert c in top
    for c, approx in top.items():
        assert abs(approx - exact[c]) <= 0.001 * n
        assert exact[c] >= 0.01 * n
