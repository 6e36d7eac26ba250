"""Streaming cleaning, revenue and redelivery handling for raw sales lines.

Sales lines arrive as a stream of landed files. Arrival order is not file
order (shards of one landing day interleave), yet duplicates must keep the line
that is *first in file order*, and the positivity filter applies after
duplicate removal. So every micro-batch stores the first of its lines for each
duplicate key. Readers take the first stored line of each key, and revenue is
summed up from those lines. Both move only lines that may have a duplicate. No state is held between micro-batches, so their
cost doesn't rise with the lines that have arrived before.

Stored tables are partitioned by micro-batch id and a replayed batch overwrites
its own partitions, so a restart from the checkpoint neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.operators.cleaning import FILE_ORDER, TRANSACTION_COLUMNS, clean_transactions, dedup_keep_first, parse_transactions, parsed_once
from tillroll.operators.integrity import valid_transactions
from tillroll.operators.revenue import customer_revenue
from tillroll.sinks.files import child_names
from tillroll.sinks.tables import overwrite_partitions

RAW_TRANSACTION_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date string, quantity string, "
    "amount string, batch_date date, source_file string, line_no bigint, ingested_at timestamp"
)
FIRST_LINE_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, quantity bigint, amount decimal(10,2), "
    "batch_date date, source_file string, line_no bigint, ingested_at timestamp, batch_id bigint"
)


def read_landing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines landing as Parquet files under ``path``, as a stream."""
    reader = spark.readStream.schema(RAW_TRANSACTION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, sink_writer, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(sink_writer)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- clean lines


def stream_clean_transactions(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Clean landed lines into ``table``, restartable from ``checkpoint``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(dedup_keep_first(parsed_once(parse_transactions(batch))).withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, ["batch_id"])

    _run(read_landing_stream(spark, landing, files_per_trigger), write, checkpoint, "clean_transactions")


def read_clean_table(spark: SparkSession, table: str, with_landing_day: bool = False) -> DataFrame:
    """The clean lines in a table that ``stream_clean_transactions`` keeps."""
    stored = spark.read.schema(FIRST_LINE_SCHEMA).parquet(table).withColumns({"entry_ok": F.lit(True), "date_ok": F.lit(True)})
    return clean_transactions(stored, with_landing=with_landing_day).select(*TRANSACTION_COLUMNS, *(["batch_date"] if with_landing_day else []))


# ---------------------------------------------------------------- revenue


def read_customer_revenue(spark: SparkSession, table: str, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per customer from the lines cleaned so far."""
    return customer_revenue(valid_transactions(read_clean_table(spark, table), customers, products))


def read_monthly_revenue(spark: SparkSession, table: str, customers: DataFrame, products: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Monthly revenue by sale month from the lines cleaned so far.

    Lines that landed over ``late_after_days`` after the sale are left out of
    revenue and counted in ``late_lines``.
    """
    valid = valid_transactions(read_clean_table(spark, table, with_landing_day=True), customers, products)
    late = F.datediff("batch_date", "transaction_date") > late_after_days
    return valid.groupBy(month_label("transaction_date").alias("month")).agg(
        F.sum(F.when(late, F.lit(0)).otherwise(F.col("amount"))).cast("decimal(20,2)").alias("monthly_revenue"),
        F.count_if(~late).alias("transaction_count"),
        F.count_if(late).alias("late_lines"),
    )


# ---------------------------------------------------------------- redelivered lines


def stream_redelivery_dedup(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Drop lines delivered twice (same source_file and line_no), however late either copy arrives.

    A copy belongs to the same landing day as its original, so the lines
    already stored for a micro-batch's landing days are all that it needs to
    be compared with. No state is held between micro-batches.
    """
    line = ["batch_date", *FILE_ORDER]

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(line)
        if child_names(spark, table):
            days = [r["batch_date"] for r in batch.select("batch_date").distinct().collect()]
            stored = _stored_lines(spark, table).filter(F.col("batch_date").isin(days) & (F.col("batch_id") < batch_id))
            new = new.join(stored.select(*line), line, "left_anti")
        overwrite_partitions(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, ["batch_date", "batch_id"])

    _run(read_landing_stream(spark, landing, files_per_trigger), write, checkpoint, "redelivery_dedup")


def _stored_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RAW_TRANSACTION_SCHEMA + ", batch_id bigint").parquet(table)


def read_lines_table(spark: SparkSession, table: str) -> DataFrame:
    """The lines in a table that ``stream_redelivery_dedup`` keeps."""
    return _stored_lines(spark, table).select(*(c.split()[0] for c in RAW_TRANSACTION_SCHEMA.split(", ")))
