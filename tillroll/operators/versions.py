"""Keyed versions of landed rows: latest version per key and change history.

"Latest" and "earlier" always mean file order (source_file, line_no), the
order in which the extracts landed. Latest-per-key is a ``max_by``
aggregate, so each task keeps one candidate per key before the shuffle
(partial aggregation) instead of shipping every version of a hot key to one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import key_bits, key_hash, may_share

FILE_ORDER = ["source_file", "line_no"]


def latest_by_key(df: DataFrame, key: str, order: list[str] = FILE_ORDER) -> DataFrame:
    """The row last in ``order`` for each ``key``; exact repeated rows collapse."""
    cols = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_of_stored(df: DataFrame, key: str, order: list[str] = FILE_ORDER) -> DataFrame:
    """``latest_by_key`` for stored rows, which are cheap to read again.

    Most keys have one row. Those rows stay where they are, and only rows that
    may have other versions are moved to be compared.
    """
    versions = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    single, several = may_share(df, key_hash([key]), key_bits(versions.select(key_hash([key]).alias("_hash"))))
    columns = [key, *(c for c in df.columns if c != key)]
    return single.select(*columns).unionByName(latest_by_key(several, key, order))


def merge_latest(stored: DataFrame | None, incoming: DataFrame, key: str, order: list[str] = FILE_ORDER) -> DataFrame:
    """Merge new versions into a stored latest-per-key table; later versions win."""
    both = incoming if stored is None else stored.unionByName(incoming.select(*stored.columns))
    return latest_by_key(both, key, order)


def versions_by_day(df: DataFrame, key: str, value: str, since: str = "batch_date", order: list[str] = FILE_ORDER) -> DataFrame:
    """One row per ``key`` with its ``versions``: the value in force from each day on, by day.

    In force is the value of the row last in ``order`` among those up to that
    day. A key has at most one version per day, however many rows it has.
    """
    newest = df.groupBy(key, since).agg(F.max(F.struct(*order, F.col(value).alias("value"))).alias("row"))
    so_far = F.max("row").over(Window.partitionBy(key).orderBy(since))
    version = F.struct(F.col(since).alias("since"), so_far["value"].alias("value"))
    return newest.select(key, version.alias("version")).groupBy(key).agg(F.array_sort(F.collect_list("version")).alias("versions"))


def value_as_of(day: str) -> Column:
    """The value of ``versions`` in force on a day; NULL before the first one."""
    return F.try_element_at(F.filter("versions", lambda v: v["since"] <= F.col(day)), F.lit(-1))["value"]


def change_history(df: DataFrame, key: str, tracked: list[str], since: str = "batch_date", order: list[str] = FILE_ORDER) -> DataFrame:
    """Type-2 history: one row per version of each key.

    A version starts at each row whose tracked values differ from the previous
    row's in file order (NULLs compare equal). ``valid_from`` is the ``since``
    value of its first row, ``valid_to`` the next version's ``valid_from``
    (NULL for the last), ``is_current`` marks the last version.
    """
    w = Window.partitionBy(key).orderBy(*order)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = df.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()).withColumn("_start", changed).filter(
        F.col("_first") | F.col("_start")
    )
    wv = Window.partitionBy(key).orderBy(*order)
    return starts.select(
        key,
        *tracked,
        F.col(since).alias("valid_from"),
        F.lead(since).over(wv).alias("valid_to"),
        F.lead(F.lit(1)).over(wv).isNull().alias("is_current"),
    )
