"""Month-by-month loads, month-end history, baskets and forecasts (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as b
from helpers import assert_same, duck, multiset
from tillroll.operators import revenue
from tillroll.plans import monthly, monthly_sql, reports
from tillroll.plans.star import Star
from tillroll.sources.raw import BatchWindow, RawTables, read_raw_tables

JAN, FEB, MAR = dt.date(2024, 1, 10), dt.date(2024, 2, 10), dt.date(2024, 3, 10)


@pytest.fixture(scope="module")
def shop(spark):
    """Customer 2 lands in February, product 200 in March; line 5 repeats line 1, and line 6 has no customer."""
    person = lambda i: (i, "A", "B", f"p{i}@x.com", "2020-01-01")
    customers = b.customers(spark, [person(1)], day=JAN).union(b.customers(spark, [person(2), person(1)], day=FEB))
    products = b.products(spark, [(100, "P", "toys", "5")], day=JAN).union(b.products(spark, [(200, "Q", "toys", "5")], day=MAR))
    lines = [(1, 1, 100, "2024-01-09", "1", "10"), (2, 2, 100, "2024-01-09", "1", "20"), (3, 2, 200, "2024-01-09", "1", "40"), (7, 1, 100, "2024-01-08", "0", "5")]
    later = [(4, 1, 100, "2024-01-09", "1", "80"), (5, 1, 100, "2024-01-09", "1", "10"), (6, None, 100, "2024-01-09", "1", "9"), (8, 1, 100, "2024-01-08", "1", "5")]
    first = b.transactions(spark, lines, day=JAN)
    return RawTables(customers, products, first.union(first).union(b.transactions(spark, later, day=FEB)))


def found(df):
    return {r[0]: tuple(map(int, r[1:])) for r in df.collect()}


def test_lines_wait_for_their_customer_and_product(spark, shop, tmp_path, monkeypatch):
    """Also after a run that stopped before its tables became current."""
    root = str(tmp_path / "star")
    star = monthly.load_months(spark, shop, root, stop_after=1)
    assert found(star.revenue()) == {1: (10, 1, 0)} and {r.transaction_id for r in star.waiting().collect()} == {2, 3}
    with monkeypatch.context() as m:
        m.setattr(monthly.DayLog, "record", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            monthly.load_months(spark, shop, root)
    assert found(star.revenue()) == {1: (10, 1, 0)} and star.customers().count() == 1
    monthly.load_months(spark, shop, root, stop_after=1)
    assert found(star.revenue()) == {1: (90, 2, 0), 2: (20, 1, 1)} and {r.transaction_id for r in star.waiting().collect()} == {3, 6}
    for _ in range(2):  # the second time, nothing is left to load
        monthly.load_months(spark, shop, root)
        assert found(star.revenue()) == {1: (90, 2, 0), 2: (60, 2, 2)} and len(star.attempts()) == 3
    assert sorted(r.transaction_id for r in star.transactions().collect()) == [1, 2, 3, 4]
    assert (star.customers().count(), star.products().count()) == (3, 2)


def test_lines_with_keys_of_earlier_months_are_left_out(spark):
    sale = "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, amount decimal(10,2)"
    lines = lambda rows: spark.createDataFrame([(i, c, 100, dt.date(2024, 1, 5), a) for i, c, a in rows], sale)
    firsts = lines([(1, 1, None), (2, 2, None), (3, None, None), (4, 4, None)])
    seen = lines([(8, 2, None), (8, 2, None), (9, None, None), (10, 50, None)])
    assert sorted(r.transaction_id for r in monthly._without_seen(firsts, seen).collect()) == [1, 4]
    assert monthly._without_seen(firsts, seen.limit(0)).count() == 4


def test_a_month_that_lands_late_is_loaded_in_its_place(spark, shop, tmp_path):
    root = str(tmp_path / "star")
    since_february = RawTables(*(df.filter(F.col("batch_date") >= FEB) for df in (shop.customers, shop.products, shop.transactions)))
    assert found(monthly.load_months(spark, since_february, root).revenue()) == {}
    assert found(monthly.load_months(spark, shop, root).revenue()) == {1: (90, 2, 0), 2: (60, 2, 2)}


def test_monthly_loads_match_sql(spark, data_root, tmp_path):
    """On what landed in five months of the odd tables."""
    raw = read_raw_tables(spark, f"{data_root}/odd", BatchWindow.between("2023-01-01", "2023-05-31"))
    folder = b.write_landing(raw.customers, raw.products, raw.transactions, str(tmp_path / "landing"))
    con = duck(tmp_path / "landing", ("raw_customers", "raw_products", "raw_transactions"), files="/*.parquet")
    rows = monthly.incremental_star_run(spark, folder).collect()
    assert_same(rows, con.sql(monthly_sql.INCREMENTAL_STAR_RUN_SQL).fetchall())
    assert sum(r.waited_lines for r in rows) > 0


def test_history_equals_the_monthly_report_at_each_close(spark, shop, tmp_path, data_root):
    """Against the report made anew from what had landed by then."""
    small = b.write_landing(shop.customers, shop.products, shop.transactions, str(tmp_path / "shop"))
    for folder, closes in ((small, ["2024-01-31", "2024-02-29", "2024-03-31"]), (f"{data_root}/odd", ["2023-03-31", "2024-07-31"])):
        history = reports.reported_revenue_history(spark, folder)
        for close in closes:
            got = history.filter(F.col("closing_month") == close[:7]).select("month", "monthly_revenue", "transaction_count")
            want = revenue.monthly_revenue(Star(read_raw_tables(spark, folder, BatchWindow.through(close))).valid).select(*got.columns)
            assert multiset(got.collect()) == multiset(want.collect()) and not want.isEmpty()
    changes = {r.closing_month: int(r.revenue_change) for r in reports.reported_revenue_history(spark, small).collect()}
    assert changes == {"2024-01": 10, "2024-02": 100, "2024-03": 40}


def test_pairs_count_once_per_basket(spark):
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    lines = [(5, 10, day), (5, 20, day), (5, 20, day), (5, 30, day), (5, 10, other), (6, 20, day), (6, 10, day), (1, 10, day), (1, 40, day), (7, 50, day)]
    valid = spark.createDataFrame(lines, "customer_id bigint, product_id bigint, transaction_date date")
    got = {(r.product_id, r.other_product_id): (r.baskets, r.product_baskets) for r in revenue.products_bought_together(valid, [1]).collect()}
    assert got == {(10, 20): (2, 3), (20, 10): (2, 2), (10, 30): (1, 3), (30, 10): (1, 1), (20, 30): (1, 2), (30, 20): (1, 1)}
    assert revenue.products_bought_together(valid.limit(0), [1]).collect() == []


def months_table(spark, rows):
    return spark.createDataFrame([(c, m, Decimal(v)) for c, m, v in rows], "category string, month string, revenue decimal(20,2)")
