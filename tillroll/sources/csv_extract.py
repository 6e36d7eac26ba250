"""Headed CSV extracts read by column name, with line numbers and rejects.

Each dataset is a folder of headed, comma-separated files (doubled-quote
escaping). Every field is kept as text exactly as written; the NULL tokens of
the extracts become NULL. Fields are matched to names by each file's own
header, so files may order their columns differently or have more of them. A
record with more fields than its header is rejected to a side output; a short
one is padded with NULL.

A quoted field may hold line breaks, so a record can span lines, and even the
splits in which a large file is read. Files are still read in parallel, line by
line:

1. one pass counts the lines of each split. The counts of earlier splits of a
   file give every line its number;
2. only a line with an odd number of quotes can begin or end a record that goes
   on over a line break. The same pass notes these lines, few in most files. They
   pair up in the order of their numbers, across splits too;
3. the lines from the first to the second of each pair are joined to one record.
   All other lines are records by themselves.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.nulls import NULL_TOKENS
from tillroll.session import staged
from tillroll.sinks.files import exists
from tillroll.sources.raw import BUSINESS_COLUMNS, EXTRA_COLUMNS, RawTables

# Stands for "no NULL marker" so that empty fields stay empty text until token mapping.
_NO_NULL_MARKER = "\u0000\u0001no-null\u0001\u0000"


class MissingExtractError(FileNotFoundError):
    """One or more input extracts are missing; the message names all of them."""


@dataclass
class CsvExtract:
    """The records, the rejects, and per dataset the names found in any of its headers."""

    rows: DataFrame
    rejects: DataFrame
    columns: dict[str, list[str]]


def require_inputs(spark: SparkSession, folders: dict[str, str]) -> None:
    missing = [f"{name} ({path})" for name, path in folders.items() if not exists(spark, path)]
    if missing:
        raise MissingExtractError("missing input files: " + ", ".join(missing))


def _path_part(path: str) -> str:
    """The path of a location without its scheme and authority."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    elif "://" in path:
        path = "/" + path.split("://", 1)[1].split("/", 1)[1]
    else:
        path = os.path.abspath(path)
    return path.rstrip("/")


@dataclass
class CsvFiles:
    """The lines of headed files, and what one pass over them found out."""

    lines: DataFrame  # source_file, block (start of the split), mid (rises within a split), text
    splits: DataFrame  # per split: first_mid, offset (lines before it in the file), first_text, odd (numbers of lines with an odd number of quotes)

    def spans(self) -> DataFrame:
        """(source_file, line_no, first) for every line of a record that spans lines."""
        odd = self.splits.select("source_file", F.explode("odd").alias("line_no"))
        in_file = Window.partitionBy("source_file").orderBy("line_no")
        pairs = odd.withColumns({"opens": F.row_number().over(in_file) % 2 == 1, "last": F.lead("line_no").over(in_file)})
        pairs = pairs.filter("opens and last is not null")
        return pairs.select("source_file", F.col("line_no").alias("first"), F.explode(F.sequence("line_no", "last")).alias("line_no"))

    def records(self, spans: DataFrame) -> DataFrame:
        """(source_file, line_no, text) of every record; ``line_no`` is that of its first line."""
        line_no = (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).alias("line_no")
        numbered = self.lines.join(self.splits.drop("first_text", "odd"), ["source_file", "block"]).select("source_file", line_no, "text")
        found = numbered.join(spans, ["source_file", "line_no"], "left")
        joined = (
            found.filter("first is not null")
            .groupBy("source_file", F.col("first").alias("line_no"))
            .agg(F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("at"), "text"))).alias("parts"))
            .select("source_file", "line_no", F.array_join(F.col("parts.text"), "\n").alias("text"))
        )
        return found.filter("first is null").select("source_file", "line_no", "text").union(joined).withColumn("text", _without_return("text"))


def _without_return(text_col: str) -> Column:
    return F.regexp_replace(text_col, r"\r\z", "")


def _odd_quotes(text_col: str) -> Column:
    return (F.length(text_col) - F.length(F.replace(text_col, F.lit('"'), F.lit("")))) % 2 == 1


def scan_files(spark: SparkSession, folder: str) -> CsvFiles:
    """The lines of all files under ``folder``; ``source_file`` is relative to it."""
    root = _path_part(folder) + "/"
    file = F.col("_metadata.file_path")
    at = F.instr(file, root)
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.when(at > 0, F.substring(file, at + len(root), F.length(file))).otherwise(file).alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("mid"),
            F.col("value").alias("text"),
        )
    )
    splits = lines.groupBy("source_file", "block").agg(
        F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n"), F.min_by("text", "mid").alias("first_text"), F.collect_list(F.when(_odd_quotes("text"), F.col("mid"))).alias("odd")
    )
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbers = F.transform("odd", lambda mid: mid - F.col("first_mid") + F.col("offset") + 1)
    return CsvFiles(lines, staged(splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("odd", numbers), "csv-splits"))


def with_fields(records: DataFrame, width: int, tokens=()) -> DataFrame:
    """``records`` and the first ``width`` fields of their text by position (NULL when empty, absent or one of ``tokens``), as ``fields``.

    The record is parsed in a column of its own. Spark would parse it again for each field taken from the expression itself.
    Only a record with quotes needs the CSV parser. Any other is split at its commas, which is several times faster.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    options = {"quote": '"', "escape": '"', "nullValue": _NO_NULL_MARKER, "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    has_quote = F.col("text").contains('"')
    parsed = records.withColumns({"_parsed": F.when(has_quote, F.from_csv("text", schema, options)), "_split": F.when(~has_quote, F.split("text", ","))})
    named = parsed.withColumns({f"_c{i}": F.coalesce(F.col(f"_parsed.c{i}"), F.get("_split", F.lit(i))) for i in range(width)})
    values = (F.when(~F.col(f"_c{i}").isin("", *tokens), F.col(f"_c{i}")) for i in range(width))
    return named.select(*records.columns, F.array(*values).alias("fields"))


def _field_count(text_col: str) -> Column:
    """Number of fields: delimiters outside quoted sections, plus one. A doubled quote ends one section and starts the next."""
    text = F.col(text_col)
    unquoted = F.when(text.contains('"'), F.regexp_replace(text, r'"[^"]*"', "")).otherwise(text)
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def read_extract(spark: SparkSession, table_name: str, folder: str, tokens=NULL_TOKENS) -> CsvExtract:
    """One dataset's records as (table_name, source_file, line_no, col_values).

    A record with more fields than its header is rejected, and so is one with a
    quote that is never closed; the lines after it are read as usual.
    """
    files = scan_files(spark, folder)
    spans = staged(files.spans(), "csv-spans")
    found = files.records(spans)
    if spans.filter("first = 1").isEmpty():
        first = files.splits.filter("offset = 0 and n > 0").select("source_file", _without_return("first_text").alias("text"))
    else:
        first = found.filter("line_no = 1")
    first = staged(first.withColumn("n_fields", _field_count("text")), "csv-headers")
    width = first.agg(F.max("n_fields")).first()[0] or 0
    headers = with_fields(first, width).select("source_file", F.slice("fields", 1, F.col("n_fields")).alias("header"))
    # Files share a few headers, however many files there are.
    columns = [r[0] for r in headers.select(F.posexplode("header")).groupBy("col").agg(F.min("pos").alias("pos")).orderBy("pos", "col").select("col").collect()]
    data = found.filter((F.col("line_no") > 1) & (F.col("text") != "")).join(headers, "source_file")
    reason = F.when(_odd_quotes("text"), "unclosed_quote").when(_field_count("text") > F.size("header"), "extra_fields")
    # Every record is parsed once and stored; rows and rejects are taken from there.
    parsed = staged(
        with_fields(data, width, tokens).withColumn("reason", reason).select(
            F.lit(table_name).alias("table_name"), "source_file", "line_no", "reason",
            F.when(F.col("reason").isNull(), F.map_from_arrays("header", F.slice("fields", 1, F.size("header")))).alias("col_values"),
            F.when(F.col("reason").isNotNull(), F.col("text")).alias("raw_line"),
        ),
        "csv-rows",
    )
    return CsvExtract(parsed.filter("reason is null").drop("reason", "raw_line"), parsed.filter("reason is not null").drop("col_values"), {table_name: columns})


def read_extracts(spark: SparkSession, folders: dict[str, str], tokens=NULL_TOKENS) -> CsvExtract:
    """Several datasets at once; fails first, naming every missing folder."""
    require_inputs(spark, folders)
    parts = [read_extract(spark, name, path, tokens) for name, path in folders.items()]
    rows, rejects = parts[0].rows, parts[0].rejects
    for p in parts[1:]:
        rows, rejects = rows.unionByName(p.rows), rejects.unionByName(p.rejects)
    return CsvExtract(rows, rejects, {name: c for p in parts for name, c in p.columns.items()})


def landing_table(extract: CsvExtract, name: str, landed_at: dt.datetime) -> DataFrame:
    """The rows of one dataset as a landing table, the input of every job here.

    A file's landing day is the date in its ``dt=`` folder, or else that of
    ``landed_at``. Ids that aren't whole numbers become NULL. Columns that the
    dataset isn't known for are kept as text, NULL where a file lacks them.
    """
    day = F.regexp_extract("source_file", r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    value = lambda c: F.try_element_at("col_values", F.lit(c)).alias(c)
    fields = [value(c).try_cast("bigint").alias(c) if c.endswith("_id") else value(c) for c in BUSINESS_COLUMNS[name]]
    landing = [F.coalesce(day, F.lit(landed_at.date())).alias("batch_date"), "source_file", "line_no", F.lit(landed_at).alias("ingested_at")]
    new = [value(c) for c in extract.columns[name] if c not in BUSINESS_COLUMNS[name]]
    return extract.rows.filter(F.col("table_name") == name).select(*fields, *landing, *([F.struct(*new).alias(EXTRA_COLUMNS)] if new else []))


def landing_tables(extract: CsvExtract, landed_at: dt.datetime) -> RawTables:
    """The rows of the three extracts as landing tables."""
    return RawTables(*(landing_table(extract, name, landed_at) for name in ("customers", "products", "transactions")))
