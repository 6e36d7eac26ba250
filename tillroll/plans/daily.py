"""The scheduled daily run for a run date D.

Steps, in order: check that all three extracts have landed rows by D (fail
naming every missing one, before anything is written); archive the current
outputs under D; run the batch job on rows landed by D into the run's own
folder; apply the quality gates (a failure stops here and the previous run
stays current); publish; write the JSON quality report. Each attempt has a
folder of its own. "Current" and "previous" outputs are those of the latest
run dated before D, so a rerun of a date replaces its archive partition with
the same content, and a run for an earlier date sees nothing of later ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans.batch import STAR_TABLES, run_batch
from tillroll.plans.runs import FIRST_RUN_DATE, SECOND_RUN_DATE, report_time
from tillroll.session import work_location
from tillroll.sinks.store import RunStore
from tillroll.sinks.tables import write_json_document
from tillroll.sources.raw import RAW_TABLES, BatchWindow, RawTables, read_raw


class MissingInputError(RuntimeError):
    """One or more extracts have no landed rows for the run date."""


def landed_inputs(raw: RawTables) -> DataFrame:
    """Per dataset: distinct files and rows landed in the given window."""
    parts = []
    for name in RAW_TABLES:
        df = getattr(raw, name)
        parts.append(
            df.agg(
                F.count_distinct("source_file").alias("files"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(F.lit(name).alias("dataset"), "files", "row_count")
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("present", F.col("row_count") > 0)


def check_inputs(presence: DataFrame) -> list:
    """Collect the three presence rows; raise naming every absent dataset."""
    rows = presence.collect()
    missing = sorted(r["dataset"] for r in rows if not r["present"])
    if missing:
        raise MissingInputError("no landed rows for: " + ", ".join(missing))
    return rows


def raw_through(spark: SparkSession, data_dir: str, run_date) -> RawTables:
    window = BatchWindow.through(run_date)
    return RawTables(*(read_raw(spark, data_dir, name, window) for name in RAW_TABLES))


def daily_run(spark: SparkSession, data_dir: str, store: RunStore, run_date: dt.date, generated_at: dt.datetime | None = None) -> DataFrame:
    """One scheduled run; returns its summary row with ``execution_date``."""
    generated_at = generated_at or report_time(run_date)
    raw = raw_through(spark, data_dir, run_date)
    check_inputs(landed_inputs(raw))
    store.archive(list(STAR_TABLES), run_date)
    run_id = f"run-{run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
    run = run_batch(spark, raw, store, run_id, generated_at=generated_at, run_date=run_date)
    report = quality.quality_report(run.summary, run_date, generated_at)
    write_json_document(report, store.run_path(run_id, "reports/quality_report_json"))
    return run.summary.select(F.lit(run_date).cast("date").alias("execution_date"), *run.summary.columns)


def input_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which extracts have landed rows by the year-end run date; fails if any is missing."""
    presence = landed_inputs(raw_through(spark, data_dir, SECOND_RUN_DATE))
    rows = check_inputs(presence)
    return spark.createDataFrame(rows, presence.schema)


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run of the year-end date, after the mid-year one; its summary row."""
    store = RunStore(spark, work_location(spark, "scheduled"))
    daily_run(spark, data_dir, store, FIRST_RUN_DATE)
    return daily_run(spark, data_dir, store, SECOND_RUN_DATE)
