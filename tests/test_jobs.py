"""Multi-run jobs on small landing tables built here (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as b
from helpers import assert_same
from tillroll.operators import cleaning, quality
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import daily, incremental, runs
from tillroll.plans.batch import run_batch, run_csv_batch
from tillroll.sinks.store import RunStore
from tillroll.sinks.tables import create_if_absent, read_table
from tillroll.sources.raw import BatchWindow, read_raw_tables

D1, D2 = dt.date(2024, 6, 1), dt.date(2024, 7, 1)


def _landing(spark, folder, tx_rows_day1, tx_rows_day2):
    cust = b.customers(spark, [(1, "A", "B", "a@x.com", "2020-01-01"), (2, "C", "D", "c@x.com", "2020-01-01")], day=D1)
    prod = b.products(spark, [(100, "P", "toys", "5.00")], day=D1)
    tx = b.transactions(spark, tx_rows_day1, day=D1).unionByName(
        b.transactions(spark, tx_rows_day2, day=D2, source=f"dt={D2}/transactions-000.csv")
    )
    return b.write_landing(cust, prod, tx, folder)


def _revenue(df):
    return {r.customer_id: (r.total_amount, r.transaction_count) for r in df.collect()}


@pytest.fixture()
def two_days(spark, tmp_path):
    return _landing(
        spark,
        str(tmp_path / "landing"),
        [(1, 1, 100, "2024-05-30", "1", "10.00"), (2, 2, 100, "2024-05-30", "1", "20.00")],
        [(3, 2, 100, "2024-06-30", "1", "7.00")],
    )


def _runs(spark, landing, root, mode):
    store = RunStore(spark, root)
    run_batch(spark, read_raw_tables(spark, landing, BatchWindow.through(D1)), store, "r1", mode=mode)
    second = read_raw_tables(spark, landing, dimensions=BatchWindow.through(D2), transactions=BatchWindow.between(D2, D2))
    run_batch(spark, second, store, "r2", mode=mode)
    return store


def test_upsert_replaces_by_customer_and_keeps_others(spark, two_days, tmp_path):
    store = _runs(spark, two_days, str(tmp_path / "s"), "upsert")
    assert _revenue(store.current("customer_revenue")) == {1: (Decimal("10.00"), 1), 2: (Decimal("7.00"), 1)}


def test_replace_keeps_only_second_run(spark, two_days, tmp_path):
    store = _runs(spark, two_days, str(tmp_path / "s"), "replace")
    assert _revenue(store.current("customer_revenue")) == {2: (Decimal("7.00"), 1)}


def test_failed_gate_leaves_previous_run_current(spark, tmp_path):
    landing = _landing(
        spark, str(tmp_path / "landing"),
        [(1, 1, 100, "2024-05-30", "1", "10.00")],
        [(3, 2, 100, "bad-date", "1", "7.00")],  # second run has no valid line
    )
    store = RunStore(spark, str(tmp_path / "s"))
    run_batch(spark, read_raw_tables(spark, landing, BatchWindow.through(D1)), store, "r1")
    second = read_raw_tables(spark, landing, dimensions=BatchWindow.through(D2), transactions=BatchWindow.between(D2, D2))
    with pytest.raises(quality.QualityGateError):
        run_batch(spark, second, store, "r2", mode="replace")
    assert store.current_run() == "r1"
    assert _revenue(store.current("customer_revenue")) == {1: (Decimal("10.00"), 1)}


def test_rerun_of_stopped_run_gives_same_outputs(spark, two_days, tmp_path):
    store = RunStore(spark, str(tmp_path / "s"))
    raw = read_raw_tables(spark, two_days)
    run_batch(spark, raw, store, "r1", publish="never")  # stopped before publishing
    assert store.current_run() is None
    first = store.read("r1", "customer_revenue").collect()
    run_batch(spark, raw, store, "r1")
    assert_same(store.current("customer_revenue").collect(), first)
    summary = spark.read.text(store.run_path("r1", "reports/summary_report")).collect()
    assert len(summary) == 10 and summary[1].value == "=" * 50


def test_create_if_absent_never_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    assert create_if_absent(spark.range(3), path) is True
    assert create_if_absent(spark.range(10), path) is False
    assert read_table(spark, path).count() == 3


def test_snapshot_same_date_overwrites(spark, two_days, tmp_path):
    store = RunStore(spark, str(tmp_path / "s"))
    assert store.archive(["customer_revenue"], D2) == []  # nothing before the first run
    run_batch(spark, read_raw_tables(spark, two_days, BatchWindow.through(D1)), store, "r1", run_date=D1)
    store.archive(["customer_revenue"], D2)
    store.archive(["customer_revenue"], D2)
    snap = store.read_archive("customer_revenue")
    assert snap.count() == 2 and snap.select("snapshot_date").distinct().count() == 1


def test_load_step_stores_no_ingestion_times(spark, monkeypatch):
    stored, staged = [], cleaning.staged
    monkeypatch.setattr(cleaning, "staged", lambda df, label: stored.append(staged(df, label)) or stored[-1])
    firsts = incremental.load_step(b.transactions(spark, [(1, 1, 100, "2024-01-01", "1", "5.00")]), None)
    assert [(r.transaction_id, r.kept) for r in firsts.collect()] == [(1, True)]
    assert [r.ingested_at for df in stored for r in df.collect()] == [None]


def test_incremental_load_resumes_and_equals_batch_cleaning(spark, tmp_path):
    rows1 = [(1, 1, 100, "2024-05-30", "0", "10.00"), (2, 2, 100, "2024-05-30", "1", "20.00")]
    rows2 = [(3, 1, 100, "2024-05-30", "2", "10.00"), (4, 2, 100, "2024-06-30", "1", "7.00"), (5, 2, 100, "2024-06-30", "1", "7.00")]
    landing = _landing(spark, str(tmp_path / "landing"), rows1, rows2)
    root = str(tmp_path / "load")
    incremental.incremental_load(spark, landing, root, stop_after=1)  # stopped after the first day
    resumed = incremental.incremental_load(spark, landing, root)
    again = incremental.incremental_load(spark, landing, root)  # nothing left: same table
    want = clean_transactions(read_raw_tables(spark, landing).transactions).collect()
    assert_same(resumed.collect(), want)
    assert_same(again.collect(), want)
    assert sorted(r.transaction_id for r in want) == [2, 4]  # the zero-quantity first copy removes 3


def test_backfill_keeps_last_day_values(spark, two_days, tmp_path):
    root = str(tmp_path / "replay")
    incremental.replay(spark, two_days, root, stop_after=1)
    out = {r.customer_id: (r.total_amount, r.transaction_count, r.last_batch_date) for r in incremental.replay(spark, two_days, root).collect()}
    assert out == {1: (Decimal("10.00"), 1, D1), 2: (Decimal("7.00"), 1, D2)}


def _day(spark, day, *rows):
    return b.transactions(spark, list(rows), day=day)


def _add_lines(lines, landing):
    lines.write.mode("append").parquet(f"{landing}/raw_transactions.parquet")


@pytest.mark.parametrize("step", ["day", "month"])
def test_day_that_lands_late_is_loaded_and_later_days_redone(spark, two_days, tmp_path, step):
    load, replay = str(tmp_path / "load"), str(tmp_path / "replay")
    incremental.incremental_load(spark, two_days, load, step)
    incremental.replay(spark, two_days, replay, step)
    # Line 9 comes before line 3 in file order and has the same key, so it takes its place.
    _add_lines(_day(spark, dt.date(2024, 6, 20), (9, 2, 100, "2024-06-30", "1", "7.00"), (10, 1, 100, "2024-06-19", "1", "3.00")), two_days)
    got = incremental.incremental_load(spark, two_days, load, step)
    assert sorted(r.transaction_id for r in got.collect()) == [1, 2, 9, 10]
    assert_same(got.collect(), clean_transactions(read_raw_tables(spark, two_days).transactions).collect())
    assert _revenue(incremental.replay(spark, two_days, replay, step)) == {1: (Decimal("3.00"), 1), 2: (Decimal("7.00"), 1)}


def test_stop_between_write_and_log_changes_nothing(spark, two_days, tmp_path, monkeypatch):
    jobs = {str(tmp_path / "load"): incremental.incremental_load, str(tmp_path / "replay"): incremental.replay}
    for root, job in jobs.items():
        before = job(spark, two_days, root, stop_after=1).collect()
        with monkeypatch.context() as stopped:
            stopped.setattr(incremental.DayLog, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError, match="stopped"):
                job(spark, two_days, root)
        assert_same(job(spark, two_days, root, stop_after=0).collect(), before)
        assert_same(job(spark, two_days, root).collect(), job(spark, two_days, root + "-anew").collect())


def test_logged_day_can_be_redone(spark, two_days, tmp_path):
    root = str(tmp_path / "load")
    incremental.incremental_load(spark, two_days, root)
    _add_lines(b.transactions(spark, [(9, 1, 100, "2024-05-29", "1", "4.00")], day=D1, source=f"dt={D1}/transactions-001.csv"), two_days)
    assert incremental.incremental_load(spark, two_days, root).count() == 3
    assert incremental.incremental_load(spark, two_days, root, redo_from=D1).count() == 4


def test_daily_run_for_an_earlier_date_ignores_later_ones(spark, two_days, tmp_path):
    store = RunStore(spark, str(tmp_path / "s"))
    daily.daily_run(spark, two_days, store, D2)
    row = daily.daily_run(spark, two_days, store, D1).first()
    assert (row.revenue_records_count, row.total_revenue) == (2, Decimal("30.00"))
    assert _revenue(store.current("customer_revenue")) == {1: (Decimal("10.00"), 1), 2: (Decimal("27.00"), 2)}


def test_rerun_of_a_date_archives_the_run_before_it_and_may_fail(spark, two_days, tmp_path):
    store = RunStore(spark, str(tmp_path / "s"))
    for date in (D1, D2, D2):
        daily.daily_run(spark, two_days, store, date)
    snapshot = _revenue(store.read_archive("customer_revenue"))
    assert snapshot == {1: (Decimal("10.00"), 1), 2: (Decimal("20.00"), 1)}
    current = store.current_run()
    no_email = str(tmp_path / "bad")  # no customer passes, so the gates fail
    raw = read_raw_tables(spark, two_days)
    b.write_landing(raw.customers.withColumn("email", F.lit("none")), raw.products, raw.transactions, no_email)
    with pytest.raises(quality.QualityGateError):
        daily.daily_run(spark, no_email, store, D2)
    assert store.current_run() == current and _revenue(store.current("customer_revenue"))[2] == (Decimal("27.00"), 2)


def test_published_run_is_never_written_again(spark, two_days, tmp_path):
    store = RunStore(spark, str(tmp_path / "s"))
    run_batch(spark, read_raw_tables(spark, two_days), store, "r1")
    with pytest.raises(ValueError, match="published"):
        run_batch(spark, read_raw_tables(spark, two_days), store, "r1")


def test_batch_job_from_csv_files(spark, tmp_path):
    texts = {
        "customers": "customer_id,first_name,last_name,email,registration_date\n1,A,B,a@x.com,2020-01-01\n2,C,D,none,2020-01-01\n",
        "products": "product_id,product_name,category,price\n100,P,toys,5.00\n",
        "transactions": "amount,transaction_id,customer_id,product_id,transaction_date,quantity\n"
        "10.00,1,1,100,2024-05-30,1\n2.50,2,1,100,2024-05-30,2\n9.00,3,2,100,2024-05-30,1\n1,4,1,100,bad,1\n1,5,1,100,2024-05-30,1,extra\n",
    }
    for name, text in texts.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.csv").write_text(text)
    store = RunStore(spark, str(tmp_path / "s"))
    run = run_csv_batch(spark, {n: str(tmp_path / n) for n in texts}, store, "r1", dt.datetime(2024, 6, 1, 6))
    assert _revenue(run.revenue) == {1: (Decimal("12.50"), 2)}
    csv = spark.read.text(store.run_path("r1", "exports/customer_revenue_csv"))
    assert {r.value for r in csv.collect()} == {"customer_id,total_amount,transaction_count", "1,12.50,2"}
    assert [(r.table_name, r.line_no) for r in run.table("csv_rejects").collect()] == [("transactions", 6)]
    rejects = {(r.table_name, r.record_id, r.reason) for r in run.table("rejects").collect()}
    assert rejects == {("customers", 2, "invalid_email"), ("transactions", 4, "invalid_date")}
    for table, kept, rows in (("customers", "customers", 2), ("products", "products", 1), ("transactions", "clean_transactions", 4)):
        assert run.table(kept).count() + run.table("rejects").filter(F.col("table_name") == table).count() == rows


def _clean_without(spark, landing, withdrawn):
    return clean_transactions(read_raw_tables(spark, landing).transactions.filter(~F.col("transaction_id").isin(withdrawn))).collect()


@pytest.mark.parametrize("step", ["day", "month"])
def test_withdrawn_lines_give_way_to_their_duplicates(spark, tmp_path, step, monkeypatch):
    """Of the same day and of later days, in any order of reruns, after a stop, and only where something changes."""
    day2, key = dt.date(2024, 6, 2), (1, 100, "2024-05-30")
    landing = _landing(
        spark, str(tmp_path / "landing"),
        [(1, *key, "1", "1.00"), (2, *key, "0", "2.00"), (3, *key, "1", "3.00"), (4, *key, "1", "3.00"), (5, None, 100, "2024-05-30", "1", "5.00")],
        [(21, *key, "1", "1.00"), (22, *key, "1", "2.00"), (23, None, 100, "2024-05-30", "1", "5.00"), (24, 2, 100, "2024-06-30", "1", "9.00")],
    )
    _add_lines(_day(spark, day2, (11, *key, "1", "1.00"), (12, 2, 100, "2024-06-01", "1", "8.00")), landing)
    roots = [str(tmp_path / name) for name in ("a", "b")]
    for root in roots:
        incremental.incremental_load(spark, landing, root, step)
    raw = read_raw_tables(spark, landing).transactions
    again = {D1: raw.filter(~F.col("transaction_id").isin(1, 2, 3, 5)), day2: raw.filter("transaction_id != 11")}
    rerun = lambda root, *days: incremental.rerun_days(spark, again[days[0]], list(days), root).collect()
    assert_same(rerun(roots[0], D1), _clean_without(spark, landing, [1, 2, 3, 5]))
    want = _clean_without(spark, landing, [1, 2, 3, 5, 11])
    assert sorted(r.transaction_id for r in want) == [4, 12, 21, 22, 23, 24]
    assert_same(rerun(roots[0], day2), want)
    rerun(roots[1], day2)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental.DayLog, "record", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            rerun(roots[1], D1)
    assert_same(rerun(roots[1], D1), want)
    assert_same(rerun(roots[1], D1), want)
    for root in roots:
        assert incremental.DayLog(spark, f"{root}/processed_days").pending([D1, day2, D2]) == []
    with pytest.raises(ValueError, match="2024-06-03"):
        incremental.rerun_days(spark, raw, [dt.date(2024, 6, 3)], roots[0])


def test_runs_that_fail_their_gates_publish_nothing(spark, tmp_path):
    """The first run has no sales yet; the second has, or has none either."""
    for name, later, want in (("some", [(1, 1, 100, "2024-06-30", "1", "10.00")], {1: (Decimal("10.00"), 1)}), ("none", [], {})):
        assert _revenue(runs.publish_after_gates(spark, _landing(spark, str(tmp_path / name), [], later))) == want


def test_step_moves_only_earlier_keys_that_it_may_hold(spark, monkeypatch):
    line = lambda i, date: (i, i, 100, date, "1", "5.00")
    earlier = incremental.load_step(b.transactions(spark, [line(i, f"2024-0{1 + i % 2}-05") for i in range(200)]), None)
    moved, staged = {}, incremental.staged
    monkeypatch.setattr(incremental, "staged", lambda df, label: moved.setdefault(label, staged(df, label)))
    step = incremental.load_step(b.transactions(spark, [line(7, "2024-02-05"), line(300, "2024-02-05")], day=D2), earlier)
    assert {r.transaction_id: r.is_first for r in step.collect()} == {7: False, 300: True}
    assert [r.customer_id for r in moved["earlier-keys"].collect()] == [7]


def test_replay_gathers_no_customers_or_products(spark):
    known = lambda name: spark.createDataFrame([(1, dt.date(2024, 1, 1))], f"{name} bigint, {name}_from date")
    lines = b.transactions(spark, [(1, 1, 1, "2024-01-05", "1", "5.00"), (2, 2, 1, "2024-01-05", "1", "5.00")])
    revenue = incremental.day_revenue(lines, known("customer_id"), known("product_id"))
    assert [(r.customer_id, r.total_amount, r.transaction_count) for r in revenue.collect()] == [(1, Decimal("5.00"), 1)]
    assert "Broadcast" not in revenue._jdf.queryExecution().executedPlan().toString()
