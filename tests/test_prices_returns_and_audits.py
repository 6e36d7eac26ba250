"""Prices, returns, trends and audits on small tables with results worked out by hand (all rows made up)."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import builders as b
from helpers import assert_same, duck
from tillroll.operators import cleaning, profile, quality, returns, revenue, versions
from tillroll.operators.ranking import with_running_total
from tillroll.operators.versions import versions_by_day
from tillroll.plans import adhoc, adhoc_sql
from tillroll.plans.batch import run_batch
from tillroll.plans.runs import net_returns, run_corrected_batch
from tillroll.sinks.store import RunStore
from tillroll.sinks.tables import write_json_document
from tillroll.sources.raw import RawTables

JAN, FEB = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
VALID = "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, quantity bigint, amount decimal(10,2)"


def valid_lines(spark, rows):
    """rows: (transaction_id, customer_id, product_id, date, quantity, amount)."""
    return spark.createDataFrame([(*r[:3], dt.date.fromisoformat(r[3]), r[4], D(r[5])) for r in rows], VALID)


def shop(spark, lines, day=JAN):
    customers = b.customers(spark, [(1, "A", "B", "a@x.com", "2020-01-01"), (2, "C", "D", "c@x.com", "2020-01-01")], day)
    return RawTables(customers, b.products(spark, [(100, "P", "toys", "5.00"), (200, "Q", "games", "7.00")], day), b.transactions(spark, lines, day))


def test_list_price_is_the_last_one_landed_by_the_sale_date(spark):
    raw = b.products(spark, [(100, "P", "toys", "5.00"), (100, "P", "toys", "6.00"), (100, "P", "toys", "free")], JAN)
    raw = raw.union(b.products(spark, [(100, "P", "toys", "8.00")], FEB)).union(b.products(spark, [(200, "Q", "toys", "3.00")], FEB))
    prices = versions_by_day(cleaning.tag_products(raw).filter("reason is null"), "product_id", "price")
    lines = valid_lines(spark, [(1, 1, 100, "2024-01-09", 1, "5"), (2, 1, 100, "2024-01-10", 2, "11"), (3, 1, 100, "2024-02-09", 1, "6.50"), (4, 1, 100, "2024-02-10", 1, "8"), (5, 1, 300, "2024-03-01", 1, "1")])
    got = {r.transaction_id: (r.list_price, r.discount) for r in revenue.sales_with_list_price(lines, prices).collect()}
    assert got == {1: (None, None), 2: (D("6.00"), D("1.00")), 3: (D("6.00"), D("-0.50")), 4: (D("8.00"), D("0.00")), 5: (None, None)}


def test_returns_are_netted_once_and_the_rest_is_quarantined(spark, tmp_path):
    lines = [(1, 1, 100, "2024-01-09", "1", "10.00"), (2, 1, 100, "2024-01-08", "1", "20.00"), (3, 2, 100, "2024-01-08", "1", "5.00"), (4, 9, 100, "2024-01-08", "1", "5.00"), (3, 1, 200, "2024-01-07", "1", "1.00")]
    rows = [
        (1, 1, "2024-01-11", "1", "4.00", None), (2, 1, "2024-01-12", "1", "7.00", "NA"),  # two returns of one line, more than it cost
        (3, 2, "2024-01-11", "1", "20.00", None), (3, 2, "2024-01-11", "0", "0", None),  # cancelled later
        (4, 3, "2024-01-11", "1", "1.00", None),  # two lines have the id: the last one takes it
        (5, 4, "2024-01-11", "1", "2.00", None), (6, None, "2024-01-11", "1", "3.00", None),  # no valid line
        (7, 1, "2024-02-30", "1", "9.00", None), (8, 1, "2024-01-11", "1", "$9.00", None),  # don't count
    ]
    raw = b.returns(spark, rows)
    net = {tuple(r) for r in net_returns(spark, shop(spark, lines), raw.union(raw), str(tmp_path)).collect()}
    assert net == {(1, D("31.00"), D("12.00"), D("19.00"), 2), (2, D("5.00"), D("0.00"), D("5.00"), 0)}
    assert {r.return_id for r in spark.read.parquet(f"{tmp_path}/quarantined_returns").collect()} == {5, 6}


def test_lost_refunds_are_noticed(spark):
    amounts = lambda column, *values: spark.createDataFrame([(D(v),) for v in values], f"{column} decimal(10,2)")
    returns.require_balance(amounts("amount", "3", "4"), amounts("refund_amount", "4"), amounts("amount", "3"))
    with pytest.raises(returns.UnbalancedRefundsError, match="3.00"):
        returns.require_balance(amounts("amount", "3", "4"), amounts("refund_amount", "4"), amounts("amount"))


def test_corrected_rows_replace_older_versions(spark, tmp_path):
    lines = [(1, 1, 100, "2024-01-09", "1", "10.00"), (2, 2, 100, "2024-01-09", "1", "3.00"), (1, 1, 100, "2024-01-09", "1", "8.00"), (2, 2, 100, "2024-01-09", "0", "0.00")]
    run = run_corrected_batch(spark, shop(spark, lines), RunStore(spark, str(tmp_path)), "r1")
    assert [tuple(r) for r in run.revenue.collect()] == [(1, D("8.00"), 1)]


def test_only_rows_with_several_versions_are_compared(spark, monkeypatch):
    rows = b.transactions(spark, [(i % 50, i, 100, "2024-01-09", "1", "10.00") for i in range(52)])
    compared, latest = [], versions.latest_by_key
    monkeypatch.setattr(versions, "latest_by_key", lambda df, *a: compared.append(df.count()) or latest(df, *a))
    got = {r.transaction_id: r.customer_id for r in versions.latest_of_stored(rows, "transaction_id").collect()}
    assert got == {i: i for i in range(50)} | {0: 50, 1: 51}
    assert compared == [4]


def test_broken_constraints_leave_the_previous_tables(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    run_corrected_batch(spark, shop(spark, [(1, 1, 100, "2024-01-09", "1", "10.00")]), store, "r1")
    # Two sales lines share an id, which plain loading accepts.
    raw = shop(spark, [(7, 1, 100, "2024-01-09", "1", "10.00"), (7, 2, 100, "2024-01-09", "1", "3.00")])
    with pytest.raises(quality.ConstraintError, match=r"transactions.unique_transaction_id \(2\)$"):
        run_batch(spark, raw, store, "r2", mode="replace", with_constraints=True)
    assert store.current_run() == "r1" and store.current("transactions").count() == 1


def test_shared_emails_are_only_reported(spark, tmp_path):
    raw = shop(spark, [(1, 1, 100, "2024-01-09", "1", "10.00")])
    shared = RawTables(raw.customers.withColumn("email", F.lit("a@x.com")), raw.products, raw.transactions)
    run = run_corrected_batch(spark, shared, RunStore(spark, str(tmp_path)), "r1")
    assert run.table("constraints").filter("check_name = 'unique_email'").first().violations == 2


def test_undated_run_published_last_is_current(spark, tmp_path):
    store, raw = RunStore(spark, str(tmp_path)), shop(spark, [(1, 1, 100, "2024-01-09", "1", "10.00")])
    run_batch(spark, raw, store, "dated", run_date=dt.date(2024, 6, 30))
    run_batch(spark, raw, store, "undated")
    assert store.current_run() == "undated"
    assert store.current_run(before=dt.date(2024, 7, 1)) == "dated"


def test_seven_day_revenue_counts_calendar_days(spark):
    lines = valid_lines(spark, [(1, 1, 100, "2024-02-27", 1, "1"), (2, 1, 100, "2024-03-04", 1, "2"), (3, 1, 100, "2024-03-04", 1, "4"), (4, 1, 100, "2024-03-05", 1, "8"), (5, 1, 200, "2024-03-05", 1, "16")])
    products = spark.createDataFrame([(100, "toys"), (200, "")], "product_id bigint, category string")
    got = {(r.category, r.transaction_date.isoformat()): (int(r.revenue), int(r.revenue_7_days)) for r in revenue.category_revenue_daily_trend(lines, products).collect()}
    assert got == {("toys", "2024-02-27"): (1, 1), ("toys", "2024-03-04"): (6, 7), ("toys", "2024-03-05"): (8, 14), ("", "2024-03-05"): (16, 16)}


def test_profile_counts_values_as_given(spark):
    rows = [(1, "b"), (1, "b"), (2, "é🙂x"), (3, "a"), (3, "a"), (None, "NA"), (4, ""), (5, None), (6, " a")]
    df = spark.createDataFrame(rows, "id bigint, name string")
    got = {r.column_name: tuple(r)[2:] for r in profile.column_profile(df, "t", ["id", "name"]).collect()}
    assert got == {"id": (9, 1, 6, 1, "1", 2), "name": (9, 3, 4, 3, "a", 2)}
    assert [tuple(r) for r in profile.column_profile(df.limit(0), "t", ["id"]).collect()] == [("t", "id", 0, 0, 0, 0, None, 0)]


def test_duplicate_groups_list_dropped_lines_in_file_order(spark):
    same = (1, 100, "2024-01-09")
    raw = b.transactions(spark, [(5, *same, "0", "3.00"), (4, *same, "1", "3.0"), (6, *same, "1", "4.00"), (7, *same, "x", "3.00")])
    raw = raw.union(raw.filter("transaction_id = 5")).union(b.transactions(spark, [(1, *same, "1", "3")], day=FEB))
    (row,) = cleaning.duplicate_groups(raw).collect()
    assert (row.kept_transaction_id, row.kept_line_no, row.dropped_transaction_ids, row.dropped_rows) == (5, 2, [5, 4, 1], 3)


def test_running_totals_carry_over_ranges(spark):
    rows = spark.range(2000).withColumn("v", (F.col("id") % 7).cast("decimal(10,2)"))
    got = with_running_total(rows.repartition(9), "v", [F.desc("v"), F.asc("id")]).orderBy("rank").collect()
    want, total = sorted(((-(i % 7), i) for i in range(2000))), 0
    for rank, ((v, i), r) in enumerate(zip(want, got), 1):
        total -= v
        assert (r.rank, r.id, r.running) == (rank, i, total)
    assert {r.total for r in got} == {total}


def test_reports_come_in_their_order(spark):
    """Ties included."""
    lines = valid_lines(spark, [(3, 2, 100, "2024-02-01", 1, "5"), (1, 1, 200, "2024-02-01", 1, "5"), (2, 3, 300, "2024-01-01", 1, "9"), (4, 4, 300, "2024-02-03", 1, "1")])
    products = spark.createDataFrame([(100, "P", "toys"), (200, "Q", "games"), (300, "R", "art")], "product_id bigint, product_name string, category string")
    people = [(i, "A", "B", "a@x.com", dt.date(2020, 1, 1 + i // 7)) for i in (9, 8, 7, 6, 4, 3, 2, 1)]
    customers = spark.createDataFrame(people, "customer_id bigint, first_name string, last_name string, email string, registration_date date").repartition(5)
    column = lambda df, name: [r[name] for r in df.collect()]
    assert column(revenue.revenue_ranking(revenue.customer_revenue(lines)), "customer_id") == [3, 1, 2, 4]
    assert column(revenue.customer_segments(revenue.customer_profile(customers, lines)), "customer_id") == [3, 1, 2, 4]
    assert column(revenue.category_revenue(lines, products), "category") == ["art", "games", "toys"]
    assert column(revenue.monthly_revenue(lines), "month") == ["2024-01", "2024-02"]
    assert column(revenue.inactive_customers(customers, lines), "customer_id") == [7, 8, 9, 6]
    assert column(revenue.recent_transactions(lines, customers, products), "transaction_id") == [4, 1, 3, 2]


def test_summary_lines_and_json_report_of_a_run(spark, tmp_path):
    lines = [(1, 1, 100, "2024-01-09", "1", "10.00"), (2, 2, 100, "2024-01-09", "1", "3.01"), (3, 2, 200, "2024-01-09", "1", "2.00")]
    store = RunStore(spark, str(tmp_path / "s"))
    run = run_batch(spark, shop(spark, lines), store, "r1", generated_at=dt.datetime(2024, 1, 11, 6))
    report = [r.value for r in spark.read.text(store.run_path("r1", "reports/summary_report")).collect()]
    assert report[0].endswith("2024-01-11 06:00:00") and report[2:] == [
        "customers_count: 2", "products_count: 2", "transactions_count: 3", "revenue_records_count: 2",
        "avg_customer_revenue: 7.50", "max_customer_revenue: 10.00", "min_customer_revenue: 5.01", "total_revenue: 15.01",
    ]  # the mean of 7.505 rounds half to even
    write_json_document(quality.quality_report(run.summary, JAN, dt.datetime(2024, 1, 11, 6)), str(tmp_path / "json"))
    (text,) = spark.read.text(str(tmp_path / "json")).collect()
    document = json.loads(text.value)
    assert document["execution_date"] == "2024-01-10" and document["report_generated"].startswith("2024-01-11T06:00:00")
    assert {name: t["record_count"] for name, t in document["tables"].items()} == {"customers": 2, "products": 2, "transactions": 3, "customer_revenue": 2}
    assert document["revenue_metrics"] == {"avg_customer_revenue": 7.5, "max_customer_revenue": 10.0, "min_customer_revenue": 5.01, "total_revenue": 15.01}


def test_adhoc_statements_see_the_loaded_tables(spark, data_root):
    path = f"{data_root}/sf0.001"
    assert_same(adhoc.adhoc_sql(spark, path).collect(), duck(path).sql(adhoc_sql.ADHOC_SQL_SQL).fetchall())
    count = adhoc.adhoc_sql(spark, path, "SELECT COUNT(*) AS n FROM customer_profile p JOIN customers c USING (customer_id)").first().n
    assert count > 0
