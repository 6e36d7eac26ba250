"""A folder of runs, each written apart, with an explicit "current" run.

Layout under ``root``::

    runs/<run_id>/<table>/          every output of one run
    published/                      append-only log: (run_id, run_date, published_at)
    archive/<table>/snapshot_date=D dated copies of earlier outputs

A run becomes current only when it is published, which happens after its
quality gates pass. A failed or stopped run is never published, so readers
keep seeing the previous run. A published run is never written again: a rerun
of its date takes a new run id. The run of the latest date is current, so a run
for an earlier date, made later, doesn't displace newer outputs. A run without a
date counts as one of the day it was published on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.files import child_names, is_committed_table
from tillroll.sinks.tables import overwrite_partitions

PUBLISH_LOG_SCHEMA = "run_id string, run_date date, published_at timestamp"


@dataclass(frozen=True)
class RunStore:
    spark: SparkSession
    root: str

    def run_path(self, run_id: str, table: str | None = None) -> str:
        base = f"{self.root.rstrip('/')}/runs/{run_id}"
        return base if table is None else f"{base}/{table}"

    def _log_path(self) -> str:
        return f"{self.root.rstrip('/')}/published"

    def archive_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/archive/{table}"

    def _published(self) -> DataFrame:
        if not child_names(self.spark, self._log_path()):
            return self.spark.createDataFrame([], PUBLISH_LOG_SCHEMA)
        log = self.spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(self._log_path())
        return log.withColumn("run_date", F.coalesce("run_date", F.to_date("published_at")))

    def publish(self, run_id: str, run_date: dt.date | None = None) -> None:
        """Make ``run_id`` available as current (append-only)."""
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(run_id, run_date, at)], PUBLISH_LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._log_path())

    def is_published(self, run_id: str) -> bool:
        return not self._published().filter(F.col("run_id") == run_id).isEmpty()

    def current_run(self, before: dt.date | None = None) -> str | None:
        """The published run of the latest date, the last published one of several.

        With ``before``, only runs dated before that day count.
        """
        log = self._published()
        if before is not None:
            log = log.filter(F.col("run_date") < F.lit(before))
        latest = log.orderBy(F.desc("run_date"), F.desc("published_at")).select("run_id").take(1)
        return latest[0]["run_id"] if latest else None

    def read(self, run_id: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.run_path(run_id, table))

    def has(self, run_id: str, table: str) -> bool:
        return is_committed_table(self.spark, self.run_path(run_id, table))

    def current(self, table: str) -> DataFrame | None:
        run = self.current_run()
        return None if run is None else self.read(run, table)

    def archive(self, tables: list[str], snapshot_date: dt.date) -> list[str]:
        """Copy the tables of the latest run dated before ``snapshot_date`` under that date.

        Only that date's partition is replaced, so a rerun for the same date
        archives the same earlier run again and never its own outputs. Returns
        the archived table names (none before the first published run).
        """
        run = self.current_run(before=snapshot_date)
        if run is None:
            return []
        done = []
        for t in tables:
            if not self.has(run, t):
                continue
            snap = self.read(run, t).withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
            overwrite_partitions(snap, self.archive_path(t), ["snapshot_date"])
            done.append(t)
        return done

    def read_archive(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.archive_path(table))
