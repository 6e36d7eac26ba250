"""Streaming jobs on landing files written here (made-up rows), with out-of-order arrival and restarts."""

import datetime as dt

import builders as b
from helpers import assert_same
from tillroll.operators import cleaning
from tillroll.operators.cleaning import clean_customers, clean_products, clean_transactions
from tillroll.operators.integrity import valid_transactions
from tillroll.operators.revenue import customer_revenue
from tillroll.streaming import transactions as st

DAY = dt.date(2024, 1, 2)


def _files(spark):
    # Shard 001 lands before shard 000 although 000 comes first in file order.
    late_shard = b.transactions(spark, [
        (11, 1, 100, "2024-01-01", "2", "5.00"),   # loses to line 2 of shard 000 (quantity 0): both go
        (12, 2, 100, "2024-01-01", "1", "9.00"),   # loses to line 3 of shard 000 (positive)
        (13, 1, 100, "2024-01-01", "1", "4.00"),
    ], day=DAY, source=f"dt={DAY}/transactions-001.csv")
    early_shard = b.transactions(spark, [
        (1, 1, 100, "2024-01-01", "0", "5.00"),
        (2, 2, 100, "2024-01-01", "3", "9.00"),
        (3, 2, 100, "2024-01-01", "1", "1.00"),
    ], day=DAY, source=f"dt={DAY}/transactions-000.csv")
    redelivered = early_shard.limit(1)
    return late_shard, early_shard.unionByName(redelivered)


def test_clean_stream_restart_equals_batch(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "clean", "ckpt"))
    late_shard, early_shard = _files(spark)
    late_shard.coalesce(1).write.mode("append").parquet(landing)
    st.stream_clean_transactions(spark, landing, table, ckpt)
    assert sorted(r.transaction_id for r in st.read_clean_table(spark, table).collect()) == [11, 12, 13]
    early_shard.coalesce(1).write.mode("append").parquet(landing)
    st.stream_clean_transactions(spark, landing, table, ckpt)  # restart from the checkpoint
    st.stream_clean_transactions(spark, landing, table, ckpt)  # nothing new: no change
    want = clean_transactions(late_shard.unionByName(early_shard)).collect()
    assert sorted(r.transaction_id for r in want) == [2, 3, 13]
    assert_same(st.read_clean_table(spark, table).collect(), want)


def test_revenue_stream_retracts_displaced_lines(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "rev", "ckpt"))
    late_shard, early_shard = _files(spark)
    customers = clean_customers(b.customers(spark, [(1, "A", "B", "a@x.com", "2020-01-01"), (2, "C", "D", "c@x.com", "2020-01-01")]))
    products = clean_products(b.products(spark, [(100, "P", "toys", "5.00")]))
    late_shard.coalesce(1).write.mode("append").parquet(landing)
    st.stream_clean_transactions(spark, landing, table, ckpt)
    early_shard.coalesce(1).write.mode("append").parquet(landing)
    st.stream_clean_transactions(spark, landing, table, ckpt)
    batch = customer_revenue(valid_transactions(clean_transactions(late_shard.unionByName(early_shard)), customers, products))
    assert_same(st.read_customer_revenue(spark, table, customers, products).collect(), batch.collect())


def test_clean_stream_holds_no_state_between_batches(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "clean", "ckpt"))
    for shard in _files(spark):
        shard.coalesce(1).write.mode("append").parquet(landing)
    st.stream_clean_transactions(spark, landing, table, ckpt, files_per_trigger=1)
    assert sorted(r.transaction_id for r in st.read_clean_table(spark, table).collect()) == [2, 3, 13]
    assert not (tmp_path / "ckpt" / "state").exists()


def test_clean_stream_stores_each_line_once(spark, tmp_path, monkeypatch):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "clean", "ckpt"))
    b.transactions(spark, [(1, 1, 100, "2024-01-01", "1", "5.00")]).write.parquet(landing)
    stored = []
    monkeypatch.setattr(cleaning, "staged", lambda df, label: stored.append(label) or df)
    st.stream_clean_transactions(spark, landing, table, ckpt)
    assert st.read_clean_table(spark, table).count() == 1
    assert stored == []


def test_redelivered_lines_dropped(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "lines", "ckpt"))
    late_shard, early_shard = _files(spark)
    late_shard.unionByName(early_shard).coalesce(1).write.mode("append").parquet(landing)
    early_shard.limit(1).coalesce(1).write.mode("append").parquet(landing)  # the same line delivered again
    st.stream_redelivery_dedup(spark, landing, table, ckpt, files_per_trigger=1)
    got = st.read_lines_table(spark, table).collect()
    assert len(got) == 6 and len({(r.source_file, r.line_no) for r in got}) == 6


def test_new_line_that_lands_days_late_is_kept(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "lines", "ckpt"))
    for day in (dt.date(2024, 1, 11), DAY):  # the older day's file arrives nine days late, then once more
        b.transactions(spark, [(day.day, 1, 100, "2024-01-01", "1", "5.00")], day=day).coalesce(1).write.mode("append").parquet(landing)
        st.stream_redelivery_dedup(spark, landing, table, ckpt)
    b.transactions(spark, [(DAY.day, 1, 100, "2024-01-01", "1", "5.00")], day=DAY).coalesce(1).write.mode("append").parquet(landing)
    st.stream_redelivery_dedup(spark, landing, table, ckpt)
    assert sorted(r.transaction_id for r in st.read_lines_table(spark, table).collect()) == [2, 11]


def test_micro_batches_compare_only_lines_that_may_have_duplicates(spark, tmp_path, monkeypatch):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "clean", "ckpt"))
    rows = [(i, i, 100, "2024-01-01", "1", "5.00") for i in range(50)] + [(50, 7, 100, "2024-01-01", "2", "5.00")]
    b.transactions(spark, rows).coalesce(1).write.parquet(landing)
    compared, first_per_key = [], cleaning.first_per_key
    monkeypatch.setattr(cleaning, "first_per_key", lambda lines, *a: compared.append(lines.count()) or first_per_key(lines, *a))
    st.stream_clean_transactions(spark, landing, table, ckpt)
    assert sorted(r.transaction_id for r in st.read_clean_table(spark, table).collect()) == [*range(50)]
    assert compared == [2, 0]
