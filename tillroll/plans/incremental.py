"""Restartable day-by-day jobs over the landing days of the extracts.

Both jobs walk the landing days in ascending order in *steps* (one day by
default, or the days of one calendar month). Each attempt at a step writes a
folder of its own, and one entry per day in the log then makes it current. A
stop before that entry leaves the stored result as it was, and no attempt ever
writes where another one reads.

A day counts as done when the log holds it and no earlier day was committed
after it. So a day that lands late is loaded when it appears, and the days
after it, which may depend on it, are redone.

``incremental_load`` cleans each day's sales lines into the stored clean
table. Duplicate removal sees every earlier day: landing files sort by landing
day, so a line is first in its duplicate group exactly when no earlier day
holds its key and it is first within its own day. Each day keeps the first line
of every key in it, whether or not that line counts. So when a day is delivered
again with lines withdrawn, ``rerun_days`` finds the lines that come back into
their own on that day or later, without reading other days' files again.

``replay`` replays the daily revenue upsert: each day's lines are cleaned on
their own, checked against the dimensions as they stood that day (a customer
or product counts from the first day a clean row of it landed), and each
customer's total and count for that day replace the stored ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import (
    DUPLICATE_KEY,
    FILE_ORDER,
    TRANSACTION_COLUMNS,
    dedup_keep_first,
    first_per_key,
    is_candidate,
    _lone_and_shared,
    stored_lines,
    tag_customers,
    tag_products,
)
from tillroll.operators.integrity import first_clean_day
from tillroll.operators.keys import dated_key_hash, key_bits, may_share
from tillroll.session import COMPRESSION, staged, work_location
from tillroll.sinks.files import child_names
from tillroll.sinks.tables import read_table, replace_table, upsert_by_key
from tillroll.sources.raw import BatchWindow, read_raw

LOG_SCHEMA = "batch_date date, attempt string, position bigint"
FIRSTS_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, quantity bigint, "
    "amount decimal(10,2), source_file string, line_no bigint, is_first boolean, kept boolean, attempt string, batch_date date"
)
REVENUE_SCHEMA = "customer_id bigint, total_amount decimal(20,2), transaction_count bigint, last_batch_date date"


def landing_days(raw: DataFrame) -> list[dt.date]:
    """Distinct landing days, ascending (one small row per day)."""
    return [r[0] for r in raw.select("batch_date").distinct().orderBy("batch_date").collect()]


def plan_steps(days: list[dt.date], step: str = "day") -> list[list[dt.date]]:
    if step == "day":
        return [[d] for d in days]
    if step == "month":
        groups: dict[tuple[int, int], list[dt.date]] = {}
        for d in days:
            groups.setdefault((d.year, d.month), []).append(d)
        return [groups[k] for k in sorted(groups)]
    raise ValueError("step must be 'day' or 'month'")


class DayLog:
    """Append-only log of landing days and the attempt that holds each one's current result."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self) -> DataFrame:
        """The latest entry of each landing day."""
        if not child_names(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        entries = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        latest = entries.groupBy("batch_date").agg(F.max(F.struct("position", "attempt")).alias("e"))
        return latest.select("batch_date", "e.attempt", "e.position")

    def attempts(self) -> dict[dt.date, tuple[int, str]]:
        """Position and attempt by landing day (one small row per day)."""
        return {r["batch_date"]: (r["position"], r["attempt"]) for r in self.current().collect()}

    def record(self, days: list[dt.date], attempt: str, confirm_later: bool = False) -> None:
        """Make ``attempt`` current for the days; ``confirm_later`` if later days have taken it into account."""
        before = self.attempts()
        position = max((p for p, _ in before.values()), default=0) + 1
        current = {d: a for d, (_, a) in before.items() if confirm_later and d > min(days)} | dict.fromkeys(days, attempt)
        rows = self.spark.createDataFrame([(d, a, position) for d, a in current.items()], LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def pending(self, days: list[dt.date], redo_from: dt.date | None = None) -> list[dt.date]:
        """The days from the first one that is not done, or from ``redo_from`` if that is earlier.

        A step whose days lie on both sides of that point is redone whole,
        because its result can't be taken apart.
        """
        done, newest, start = self.attempts(), 1, len(days)
        for i, day in enumerate(days):
            position = done.get(day, (0, ""))[0]
            if position < newest or (redo_from is not None and day >= redo_from):
                start = i
                break
            newest = position
        split = {done[d][1] for d in days[start:] if d in done}
        return days[next((i for i, d in enumerate(days[:start]) if done[d][1] in split), start) :]


def new_attempt() -> str:
    return f"attempt-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- incremental clean load


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in DUPLICATE_KEY]


def load_step(raw_step: DataFrame, earlier_keys: DataFrame | None) -> DataFrame:
    """The first line of each duplicate key on each day of a step, flagged ``is_first``
    when no earlier day holds the key, and ``kept`` when it is also positive.

    Every key with a candidate line on a day has exactly one row in that day's
    partition, so later steps find all keys seen so far there. A key has no more
    rows in a step than the step has days.

    Earlier keys are tested where they are stored. Only those that may be in the
    step are moved, and only lines that may have a duplicate are compared.
    """
    # No step asks when a line was ingested. These times pack badly, a fifth of what is stored.
    lines = stored_lines(raw_step.withColumn("ingested_at", F.lit(None).cast("timestamp")))
    if earlier_keys is not None:
        place = dated_key_hash("transaction_date", DUPLICATE_KEY)
        in_step = key_bits(lines.filter(is_candidate()).select(place.alias("_hash")))
        earlier_keys = staged(may_share(earlier_keys.select(*DUPLICATE_KEY), place, in_step)[1], "earlier-keys")
    lone, shared = _lone_and_shared(lines, DUPLICATE_KEY, earlier_keys)
    return _flagged(lone.filter(is_candidate()), F.lit(True)).unionByName(_compared(shared, earlier_keys))


def _compared(lines: DataFrame, earlier_keys: DataFrame | None) -> DataFrame:
    in_step = F.row_number().over(Window.partitionBy(*DUPLICATE_KEY).orderBy(*FILE_ORDER))
    firsts = first_per_key(lines, [*TRANSACTION_COLUMNS, "batch_date", *FILE_ORDER], ["batch_date", *DUPLICATE_KEY]).withColumn("_in_step", in_step)
    if earlier_keys is not None:
        seen = earlier_keys.distinct().withColumn("_seen", F.lit(True))
        firsts = firsts.join(seen, _null_safe_keys(firsts, seen), "left").select(
            *[firsts[c] for c in firsts.columns], F.coalesce(seen["_seen"], F.lit(False)).alias("_seen")
        )
    else:
        firsts = firsts.withColumn("_seen", F.lit(False))
    return _flagged(firsts, ~F.col("_seen") & (F.col("_in_step") == 1))


def _flagged(firsts: DataFrame, is_first: Column) -> DataFrame:
    positive = F.coalesce((F.col("quantity") > 0) & (F.col("amount") > 0), F.lit(False))
    return firsts.select(*TRANSACTION_COLUMNS, "batch_date", *FILE_ORDER, is_first.alias("is_first"), (is_first & positive).alias("kept"))


def incremental_load(
    spark: SparkSession, data_dir: str, root: str, step: str = "day", stop_after: int | None = None, redo_from: dt.date | None = None
) -> DataFrame:
    """Load landing days that are not done into ``root``; returns the stored clean table.

    ``stop_after`` ends the run after that many steps (to resume later).
    ``redo_from`` also redoes the days from that one on, for a day whose files
    were delivered anew.
    """
    raw = read_raw(spark, data_dir, "transactions")
    log = DayLog(spark, f"{root}/processed_days")
    for days in plan_steps(log.pending(landing_days(raw), redo_from), step)[:stop_after]:
        earlier = _current_firsts(spark, root, log)
        if earlier is not None:
            earlier = earlier.filter(F.col("batch_date") < F.lit(days[0]))
        attempt = new_attempt()
        firsts = load_step(BatchWindow.between(days[0], days[-1]).apply(raw), earlier)
        _store_firsts(firsts, root, attempt)
        log.record(days, attempt)
    return read_clean_load(spark, root)


def rerun_days(spark: SparkSession, delivered: DataFrame, days: list[dt.date], root: str) -> DataFrame:
    """Load chosen landing days anew from ``delivered``, their complete files; returns the stored clean table.

    The days' earlier rows are replaced, withdrawn lines with them. Only keys
    whose lines changed are decided again, over all days, and only the days
    where that changes a line are written again. The other days stay as they
    are, and stay done. Days may be rerun in any order, and again.
    """
    log = DayLog(spark, f"{root}/processed_days")
    if missing := sorted(set(days) - set(log.attempts())):
        raise ValueError(f"not loaded yet: {', '.join(map(str, missing))}")
    chosen, identity = F.col("batch_date").isin(days), ["batch_date", *TRANSACTION_COLUMNS, *FILE_ORDER]
    stored = _current_firsts(spark, root, log)
    new = staged(dedup_keep_first(delivered.filter(chosen), identity, per=("batch_date",)), "delivered-firsts")
    sides = stored.filter(chosen).select(*identity, F.lit(1).alias("side")).unionByName(new.withColumn("side", F.lit(-1)))
    changed = staged(sides.groupBy(*identity).agg(F.sum("side").alias("side")).filter("side != 0").select(*DUPLICATE_KEY).distinct(), "changed-keys")
    first_date, last_date = changed.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if first_date is None:
        return read_clean_load(spark, root)

    # Equal keys have equal sale dates, so files without any of these dates are passed over.
    others = stored.filter(~chosen & F.col("transaction_date").between(first_date, last_date))
    others = others.join(changed, _null_safe_keys(others, changed), "left_semi")
    rivals = others.select(*identity, "is_first").unionByName(new.join(changed, _null_safe_keys(new, changed), "left_semi").withColumn("is_first", F.lit(None).cast("boolean")))
    winners = rivals.groupBy(*(F.col(k).alias(f"_{k}") for k in DUPLICATE_KEY)).agg(F.min(F.struct(*FILE_ORDER)).alias("_first"))
    decided = rivals.join(winners, [rivals[k].eqNullSafe(winners[f"_{k}"]) for k in DUPLICATE_KEY])
    decided = staged(decided.withColumn("_wins", F.struct(*FILE_ORDER) == F.col("_first")).select(*identity, "is_first", "_wins"), "decided-lines")

    affected = [r[0] for r in decided.filter("is_first != _wins").select("batch_date").distinct().collect()]
    written = F.col("batch_date").isin([*days, *affected])
    same = stored.filter(written).join(changed, _null_safe_keys(stored, changed), "left_anti").select(*identity, "is_first", "kept")
    attempt = new_attempt()
    result = same.unionByName(_flagged(decided.filter(written), F.col("_wins")))
    _store_firsts(result, root, attempt)
    log.record([*days, *affected], attempt, confirm_later=True)
    return read_clean_load(spark, root)


def _store_firsts(firsts: DataFrame, root: str, attempt: str) -> None:
    firsts.write.option("compression", COMPRESSION).partitionBy("batch_date").parquet(f"{root}/step_firsts/attempt={attempt}")


def _current_firsts(spark: SparkSession, root: str, log: DayLog) -> DataFrame | None:
    """The first lines of every done day, from the attempts that the log names."""
    current = log.current()
    if current.isEmpty():
        return None
    stored = read_table(spark, f"{root}/step_firsts", FIRSTS_SCHEMA)
    return stored.join(current, ["attempt", "batch_date"], "left_semi")


def read_clean_load(spark: SparkSession, root: str) -> DataFrame:
    firsts = _current_firsts(spark, root, DayLog(spark, f"{root}/processed_days"))
    firsts = spark.createDataFrame([], FIRSTS_SCHEMA) if firsts is None else firsts
    return firsts.filter("kept").select(*TRANSACTION_COLUMNS)


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landing days loaded incrementally (one month of days per step)."""
    return incremental_load(spark, data_dir, work_location(spark, "incremental-load"), step="month")


# ---------------------------------------------------------------- backfill replay


def day_revenue(raw_tx: DataFrame, customers_from: DataFrame, products_from: DataFrame) -> DataFrame:
    """Per (customer, landing day): total and count of that day's valid lines.

    A customer is valid for a day or isn't, so customers are looked up once the
    lines are summed up. Ids and days pack so well in files that a small file may
    hold millions of them, too many to gather for each step. So the hints keep
    both lookups distributed.
    """
    firsts = dedup_keep_first(raw_tx, ["batch_date", *DUPLICATE_KEY, "quantity"], per=("batch_date",))
    sold = firsts.filter("quantity > 0 and amount > 0").join(products_from.hint("shuffle_hash"), "product_id")
    per_day = sold.filter("product_id_from <= batch_date").groupBy("customer_id", "batch_date").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")
    )
    known = per_day.join(customers_from.hint("merge"), "customer_id").filter("customer_id_from <= batch_date")
    return known.select("customer_id", "batch_date", "total_amount", "transaction_count")


def replay(
    spark: SparkSession, data_dir: str, root: str, step: str = "day", stop_after: int | None = None, redo_from: dt.date | None = None
) -> DataFrame:
    """Replay daily upserts into ``root``; returns the stored revenue table.

    ``stop_after`` and ``redo_from`` work as in ``incremental_load``. Each step
    upserts onto the revenue as it stood after the day before it.
    """
    raw_tx = read_raw(spark, data_dir, "transactions")
    log = DayLog(spark, f"{root}/processed_days")
    all_days = landing_days(raw_tx)
    steps = plan_steps(log.pending(all_days, redo_from), step)[:stop_after]
    if steps:
        customers = staged(first_clean_day(tag_customers(read_raw(spark, data_dir, "customers")), "customer_id"), "customers-from")
        products = staged(first_clean_day(tag_products(read_raw(spark, data_dir, "products")), "product_id"), "products-from")
    for days in steps:
        per_day = day_revenue(BatchWindow.between(days[0], days[-1]).apply(raw_tx), customers, products)
        latest = per_day.groupBy("customer_id").agg(
            F.max_by(F.struct("total_amount", "transaction_count", "batch_date"), "batch_date").alias("r")
        ).select(
            "customer_id",
            F.col("r.total_amount").alias("total_amount"),
            F.col("r.transaction_count").alias("transaction_count"),
            F.col("r.batch_date").alias("last_batch_date"),
        )
        before = _revenue_after(spark, root, log, [d for d in all_days if d < days[0]])
        attempt = new_attempt()
        replace_table(upsert_by_key(before, latest, "customer_id"), f"{root}/revenue/{attempt}")
        log.record(days, attempt)
    return _revenue_after(spark, root, log, all_days)


def _revenue_after(spark: SparkSession, root: str, log: DayLog, days: list[dt.date]) -> DataFrame:
    """The revenue table as the last done day of ``days`` left it."""
    done = log.attempts()
    last = max((d for d in days if d in done), default=None)
    if last is None:
        return spark.createDataFrame([], REVENUE_SCHEMA)
    return read_table(spark, f"{root}/revenue/{done[last][1]}", REVENUE_SCHEMA)


def backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue upserts replayed over every landing day (one month of days per step)."""
    return replay(spark, data_dir, work_location(spark, "backfill"), step="month")
