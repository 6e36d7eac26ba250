"""Each cleaning rule on small rows built here, odd values included (all made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as b
from tillroll.functions import (
    decimal_text_to_cents,
    email_is_valid,
    iso_registration_date,
    normalize_category,
    null_if_token,
    strict_ymd_date,
    whole_number,
)
from tillroll.operators import cleaning, integrity, quality, revenue
from tillroll.plans.batch import store_clean_tables
from tillroll.sinks.store import RunStore
from tillroll.sources.raw import RawTables


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact_match(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
              "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", " NA", "na", "Na", "x"]
    got = _one_col(spark, values, null_if_token)
    assert got[:19] == [None] * 19
    assert got[19:] == [" NA", "na", "Na", "x"]


@pytest.mark.parametrize(
    "email,valid",
    [
        ("a+b@x.co.uk", True), ("a..b@x.com", True), ("A@X.COM", True), ("user@example.com\n", True),
        ("a@x.c", False), ("é@x.com", False), (" a@x.com", False), ("a@x.com\r", False), ("", False),
        (None, False), ("user@nodot", False), ("user", False), ("a@b@c.com", False), ("a@x.com\n\n", False),
    ],
)
def test_email_shape(spark, email, valid):
    assert _one_col(spark, [email], email_is_valid) == [valid]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-02-29", dt.date(2024, 2, 29)), ("2022-1-5", dt.date(2022, 1, 5)), ("2024-3-05", dt.date(2024, 3, 5)),
        ("2023-02-29", None), ("2024-13-07", None), ("2022", None), ("22-1-5", None), ("0000-01-01", None),
        ("2022-001-005", None), ("2024-03-05 10:00:00", None), (" 2024-03-05", None), ("2024-03-05 ", None),
        ("03/05/2024", None), ("2024-03-05T00:00:00", None), ("", None), (None, None),
    ],
)
def test_strict_sale_date(spark, text, expected):
    assert _one_col(spark, [text], strict_ymd_date) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-08-06", dt.date(2021, 8, 6)), ("2021-08-06T11:59:00", dt.date(2021, 8, 6)),
        ("2021-8-6", None), ("08/06/2021", None), ("not-a-date", None), ("2021-02-30", None),
        ("2021-08-06T25:00:00", None), ("2021-08-06 11:59:00", None), (None, None),
    ],
)
def test_registration_date(spark, text, expected):
    assert _one_col(spark, [text], iso_registration_date) == [expected]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("OFFICE_SUPPLIES", "Office Supplies"), ("office supplies", "Office Supplies"), ("pet_food", "Pet_Food"),
        ("home-garden", "Home-Garden"), ("3d printers", "3D Printers"), ("men's wear", "Men'S Wear"),
        ("ELECTRONICS", "Electronics"), (" electronics ", "Electronics"), ("\tsports\t", "Sports"),
        (" café & bar ", "Café & Bar"), ("   ", ""), (None, "Unknown"), ("HOME & KITCHEN", "Home & Kitchen"),
    ],
)
def test_category(spark, raw, expected):
    assert _one_col(spark, [raw], normalize_category) == [expected]


def test_category_idempotent_on_output(spark):
    raws = ["home-garden", "3d printers", "men's wear", "OFFICE_SUPPLIES", "  apparel ", "Café & Bar"]
    once = _one_col(spark, raws, normalize_category)
    assert _one_col(spark, once, normalize_category) == once


@pytest.mark.parametrize(
    "text,expected",
    [
        ("abc", None), ("0", Decimal("0.00")), ("-1", Decimal("-1.00")), ("NaN", None), ("inf", None), ("$5", None),
        ("0.004", Decimal("0.00")), ("0.005", Decimal("0.01")), ("1e2", Decimal("100.00")), (" 12.5 ", Decimal("12.50")),
        ("202.625", Decimal("202.63")), ("\t7\t", Decimal("7.00")), ("١٢", None), ("1,000", None), (None, None),
    ],
)
def test_cents(spark, text, expected):
    assert _one_col(spark, [text], decimal_text_to_cents) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [("2.0", 2), ("2.5", None), (" 3", 3), ("1e1", 10), ("-2", -2), ("0", 0), ("x", None), ("+4", 4), (None, None)],
)
def test_whole_number(spark, text, expected):
    assert _one_col(spark, [text], whole_number) == [expected]


def _tx_rows(spark, rows, **kw):
    return cleaning.clean_transactions(b.transactions(spark, rows, **kw))


def test_first_copy_with_zero_quantity_removes_both(spark):
    rows = [(1, 10, 100, "2024-01-05", "0", "5.00"), (2, 10, 100, "2024-01-05", "2", "5.00")]
    assert _tx_rows(spark, rows).count() == 0


def test_unpadded_and_padded_dates_are_duplicates(spark):
    rows = [(1, 10, 100, "2022-1-5", "1", "5.00"), (2, 10, 100, "2022-01-05", "1", "5.00")]
    assert [r.transaction_id for r in _tx_rows(spark, rows).collect()] == [1]


def test_first_means_file_order_not_lowest_id(spark):
    rows = [(9, 10, 100, "2024-01-05", "1", "5.00"), (4, 10, 100, "2024-01-05", "1", "5.00")]
    assert [r.transaction_id for r in _tx_rows(spark, rows).collect()] == [9]


def test_null_keys_compare_equal_in_dedup(spark):
    rows = [(1, None, 100, "2024-01-05", "1", "5.00"), (2, None, 100, "2024-01-05", "1", "5.00")]
    assert [r.transaction_id for r in _tx_rows(spark, rows).collect()] == [1]


def test_amount_rounded_before_duplicates_compared(spark):
    rows = [(1, 10, 100, "2024-01-05", "1", "5.004"), (2, 10, 100, "2024-01-05", "1", "5.00")]
    assert [r.transaction_id for r in _tx_rows(spark, rows).collect()] == [1]


def test_transaction_reasons_in_rule_order(spark):
    rows = [
        (1, 10, 100, "bad", "2.5", "5.00"),  # unparseable quantity wins over bad date
        (2, 10, 100, "2024-13-01", "1", "5.00"),
        (3, 10, 100, "2024-01-05", "1", "5.00"),
        (4, 10, 100, "2024-01-05", "3", "5.00"),  # duplicate of 3
        (5, 11, 100, "2024-01-05", "1", "-5.00"),
        (6, 12, 100, "2024-01-05", "NA", "5.00"),  # NULL quantity fails positivity
        (7, 13, 100, "2024-01-05", "1", "$5"),
    ]
    raw = b.transactions(spark, rows)
    tagged = {r.transaction_id: (r.reason, r.raw_value) for r in cleaning.tag_transactions(raw).collect()}
    assert tagged == {
        1: ("unparseable_measure", None),
        2: ("invalid_date", "2024-13-01"),
        3: (None, None),
        4: ("duplicate", None),
        5: ("non_positive_measure", None),
        6: ("non_positive_measure", None),
        7: ("unparseable_measure", None),
    }


def test_only_lines_that_may_have_duplicates_are_compared(spark):
    rows = [(i, i, 100, "2024-01-05", "1", "5.00") for i in range(200)]
    rows += [(200, 7, 100, "2024-01-05", "2", "5.00"), (201, 7, 100, "bad", "2", "5.00"), (202, None, 100, "2024-01-05", "1", "5.00")]
    lines = cleaning.stored_lines(b.transactions(spark, rows))
    lone, shared = cleaning._lone_and_shared(lines, cleaning.DUPLICATE_KEY)
    assert sorted(r.transaction_id for r in shared.collect()) == [7, 200]
    assert lone.count() == 201
    kept = sorted(r.transaction_id for r in cleaning.clean_transactions(lines).collect())
    assert kept == [*range(200), 202]
    reasons = {r.transaction_id: r.reason for r in cleaning.tag_transactions(lines).collect() if r.reason}
    assert reasons == {200: "duplicate", 201: "invalid_date"}


def test_only_doubtful_lines_are_stored_apart_from_the_clean_tables(spark, tmp_path, monkeypatch):
    rows = [(i, i, 100, "2024-01-05", "1", "5.00") for i in range(50)]
    rows += [(50, 7, 100, "2024-01-05", "2", "5.00"), (51, 60, 100, "bad", "2", "5.00"), (52, 61, 100, "2024-01-05", "0", "5.00")]
    raw = RawTables(b.customers(spark, []), b.products(spark, []), b.transactions(spark, rows))
    stored, staged = [], cleaning.staged
    monkeypatch.setattr(cleaning, "staged", lambda df, label: stored.append(staged(df, label)) or stored[-1])
    store = RunStore(spark, str(tmp_path))
    store_clean_tables(raw, store, "r1")
    assert [sorted(r.transaction_id for r in df.collect()) for df in stored if "transaction_id" in df.columns] == [[7, 50, 51, 52]]
    assert sorted(r.transaction_id for r in store.read("r1", "clean_transactions").collect()) == [*range(50)]
    assert {r.record_id: r.reason for r in store.read("r1", "rejects").collect()} == {50: "duplicate", 51: "invalid_date", 52: "non_positive_measure"}


def test_customers_rules_and_rejects(spark):
    rows = [
        (1, "NA", None, "a@x.com", "2020-01-01"),
        (2, "Bo", "Li", "bad-email", "2020-01-01"),
        (3, "Al", "O'Neil", "al@x.com", "not-a-date"),
        (3, "Al", "O'Neil", "al@x.com", "2020-02-02T10:00:00"),
    ]
    raw = b.customers(spark, rows)
    clean = cleaning.clean_customers(raw).orderBy("customer_id").collect()
    assert [(r.customer_id, r.first_name, r.last_name, r.registration_date) for r in clean] == [
        (1, "Unknown", "Unknown", dt.date(2020, 1, 1)),
        (3, "Al", "O'Neil", dt.date(2020, 2, 2)),
    ]
    rejects = cleaning.rejected_rows(raw, b.products(spark, []), b.transactions(spark, [])).collect()
    assert sorted((r.record_id, r.reason, r.raw_value) for r in rejects) == [
        (2, "invalid_email", "bad-email"),
        (3, "invalid_registration_date", "not-a-date"),
    ]


def test_audit_input_equals_kept_plus_rejected(spark, data_root):
    from tillroll.sources.raw import read_raw_tables

    raw = read_raw_tables(spark, f"{data_root}/odd")
    audit = cleaning.cleaning_audit(raw.customers, raw.products, raw.transactions).collect()
    by_table = {}
    for r in audit:
        by_table.setdefault(r.table_name, {})[r.reason] = r.rows
    for table, counts in by_table.items():
        assert counts["input"] == sum(v for k, v in counts.items() if k != "input"), table
    assert by_table["transactions"]["input"] == raw.transactions.count()


def test_cleaning_is_idempotent_on_clean_customers(spark, data_root):
    from tillroll.sources.raw import read_raw

    raw = read_raw(spark, f"{data_root}/odd", "customers")
    once = cleaning.clean_customers(raw)
    again_raw = once.select(
        "customer_id", "first_name", "last_name", "email", F.col("registration_date").cast("string").alias("registration_date"),
        F.lit(dt.date(2024, 1, 1)).alias("batch_date"), F.lit("f").alias("source_file"), F.lit(2).cast("bigint").alias("line_no"),
        F.lit(dt.datetime(2024, 1, 1)).alias("ingested_at"),
    )
    assert once.exceptAll(cleaning.clean_customers(again_raw)).count() == 0


def test_integrity_null_and_unknown_keys(spark):
    cust = cleaning.clean_customers(b.customers(spark, [(10, "A", "B", "a@x.com", "2020-01-01")] * 2))
    prod = cleaning.clean_products(b.products(spark, [(100, "P", "toys", "5.00")]))
    tx = cleaning.clean_transactions(
        b.transactions(spark, [
            (1, 10, 100, "2024-01-05", "1", "5.00"),
            (2, None, 100, "2024-01-05", "1", "6.00"),
            (3, 99, 999, "2024-01-05", "1", "7.00"),
            (4, 10, None, "2024-01-05", "1", "8.00"),
        ])
    )
    valid = integrity.valid_transactions(tx, cust, prod).collect()
    assert [r.transaction_id for r in valid] == [1]  # repeated customer row does not multiply
    report = integrity.integrity_report(tx, cust, prod).first()
    assert tuple(report) == (2, 2, 1, 4)  # line 3 counts as both kinds of orphan
    loss = {r.kind: (r.lines, r.amount) for r in integrity.orphan_revenue_loss(tx, cust, prod).collect()}
    assert loss == {"customer": (1, Decimal("6.00")), "product": (1, Decimal("8.00")), "both": (1, Decimal("7.00"))}


def test_only_lines_whose_customer_or_product_may_be_missing_are_looked_up(spark, monkeypatch):
    cust = cleaning.clean_customers(b.customers(spark, [(i, "A", "B", "a@x.com", "2020-01-01") for i in range(50)] * 2))
    prod = cleaning.clean_products(b.products(spark, [(100, "P", "toys", "5.00")]))
    rows = [(i, i, 100, "2024-01-05", "1", "5.00") for i in range(50)]
    rows += [(50, None, 100, "2024-01-05", "1", "6.00"), (51, 99, 999, "2024-01-05", "1", "7.00"), (52, 1, None, "2024-01-05", "1", "8.00")]
    tx = cleaning.clean_transactions(b.transactions(spark, rows))
    looked_up, in_full = [], integrity.valid_transactions
    monkeypatch.setattr(integrity, "valid_transactions", lambda lines, *dims: looked_up.append(lines.count()) or in_full(lines, *dims))
    valid = integrity.valid_stored_transactions(tx, cust, prod)
    assert sorted(r.transaction_id for r in valid.collect()) == [*range(50)]
    assert looked_up == [3]
    assert integrity.stored_integrity_report(tx, valid, cust, prod).collect() == integrity.integrity_report(tx, cust, prod).collect()


def test_profile_defaults_and_rounding(spark):
    cust = cleaning.clean_customers(b.customers(spark, [(1, "A", "B", "a@x.com", "2020-01-01"), (2, "C", "D", "c@x.com", "2021-05-05")]))
    prod = cleaning.clean_products(b.products(spark, [(100, "P", "toys", "5.00")]))
    tx = cleaning.clean_transactions(
        b.transactions(spark, [(1, 1, 100, "2024-01-05", "1", "1.00"), (2, 1, 100, "2024-02-05", "1", "1.01")])
    )
    valid = integrity.valid_transactions(tx, cust, prod)
    prof = {r.customer_id: r for r in revenue.customer_profile(cust, valid).collect()}
    assert prof[1].avg_transaction_amount == Decimal("1.01")  # 1.005 rounds half up
    assert (prof[2].total_amount, prof[2].transaction_count, prof[2].avg_transaction_amount) == (0, 0, 0)
    assert prof[2].first_transaction_date == prof[2].last_transaction_date == dt.date(2021, 5, 5)


def test_summary_mean_half_even_and_empty(spark):
    rev = spark.createDataFrame(
        [(1, Decimal("1.00"), 1), (2, Decimal("1.01"), 1)], "customer_id bigint, total_amount decimal(20,2), transaction_count bigint"
    )
    assert quality.revenue_metrics(rev).first().avg_customer_revenue == Decimal("1.00")  # 1.005 to even
    sample = spark.createDataFrame(
        [(i, Decimal(v), 1) for i, v in enumerate(["125.48", "49.99", "139.97", "199.99", "224.97", "39.99"])],
        "customer_id bigint, total_amount decimal(20,2), transaction_count bigint",
    )
    assert tuple(quality.revenue_metrics(sample).first()) == (
        Decimal("130.06"), Decimal("224.97"), Decimal("39.99"), Decimal("780.39")
    )
    empty = rev.limit(0)
    assert tuple(quality.revenue_metrics(empty).first()) == (0, 0, 0, 0)
    assert quality.total_revenue_line(empty).first().line is None
    assert quality.total_revenue_line(sample).first().line == "Total Revenue: $780.39"


@pytest.mark.parametrize("total,segment", [("99.99", "Low Value"), ("100.00", "Medium Value"), ("199.99", "Medium Value"), ("200.00", "High Value")])
def test_segments(spark, total, segment):
    prof = spark.createDataFrame(
        [(1, "A", "B", "a@x.com", Decimal(total), 1, Decimal(total), None, None)],
        "customer_id bigint, first_name string, last_name string, email string, total_amount decimal(20,2), "
        "transaction_count bigint, avg_transaction_amount decimal(20,2), first_transaction_date date, last_transaction_date date",
    )
    row = revenue.customer_segments(prof).first()
    assert (row.customer_name, row.customer_segment) == ("A B", segment)


def test_gates_fail_on_bad_tables(spark):
    cust = spark.createDataFrame([(1, "A", "B", "no-at-sign", dt.date(2020, 1, 1))], "customer_id bigint, first_name string, last_name string, email string, registration_date date")
    prod = spark.createDataFrame([], "product_id bigint, product_name string, category string, price decimal(10,2)")
    tx = spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, 1), 1, Decimal("-1.00"))], "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, quantity bigint, amount decimal(10,2)")
    rev = spark.createDataFrame([], "customer_id bigint, total_amount decimal(20,2), transaction_count bigint")
    gates = {r.check_name: r.passed for r in quality.output_quality_gates(cust, prod, tx, rev).collect()}
    assert gates == {
        "rows_customers": True, "rows_products": False, "rows_transactions": True, "rows_customer_revenue": False,
        "email_without_at": False, "non_positive_amount": False,
    }
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gates(quality.output_quality_gates(cust, prod, tx, rev))


def test_batch_plans_have_no_python_udfs(spark, data_root):
    from tillroll.plans import reports

    for name in ["customer_revenue", "rejected_rows", "category_revenue", "customer_profile", "data_summary"]:
        plan = getattr(reports, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_quantity_with_a_tiny_fraction_is_not_whole(spark):
    texts = {"2.0000000000000000001": None, "1e-19": None, "2.0": 2, "20e-1": 2, "15e-1": None, "1.5e1": 15, "0.0e-3": 0, "1e1": 10, "-3.00": -3, "2.5": None, ".": None, "": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_number("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == texts


def test_audit_counts_tables_that_keep_nothing(spark):
    none = b.customers(spark, [(1, "A", "B", "no-address", "2020-01-01")])
    audit = cleaning.cleaning_audit(none, b.products(spark, []), b.transactions(spark, [])).collect()
    got = {(r.table_name, r.reason): r.rows for r in audit}
    assert got == {
        ("customers", "input"): 1, ("customers", "kept"): 0, ("customers", "invalid_email"): 1,
        ("products", "input"): 0, ("products", "kept"): 0, ("transactions", "input"): 0, ("transactions", "kept"): 0,
    }


def test_customer_revenue_does_not_read_arrival_times(spark, data_root):
    from tillroll.plans import reports

    plan = reports.customer_revenue(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in plan
