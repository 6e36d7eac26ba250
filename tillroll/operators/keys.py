"""Cheap tests for keys that occur elsewhere, made before lines are shuffled.

Most sales lines share their key with no other line. Comparing lines by key
moves all of them across the cluster, though only a few have anything to be
compared with. So each key's hash is given one of a fixed number of bits, and
the bits of the keys in question are sent to all tasks. A line whose bit isn't
set has none of these keys, and stays where it is. A set bit proves nothing, so
lines that have one are then compared in full.

The bits take the same small room for any number of keys. With far more keys
more bits are set by chance, and more lines compared than need be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 1 << 26
# So much of a hash tells keys apart well enough, and takes less room in a shuffle than all of it.
_SHORT = (1 << 40) - 1


def key_hash(key: list[str]) -> Column:
    return F.xxhash64(*key)


def dated_key_hash(day: str, key: list[str]) -> Column:
    """A number below ``KEY_BITS`` for a key that holds a date, close to those of the same calendar month.

    So keys of which most are from one month set few bits of other months.
    """
    months = 64
    month = F.pmod(F.year(day) * 12 + F.month(day), F.lit(months)).cast("bigint")
    return month * (KEY_BITS // months) + F.pmod(key_hash(key), F.lit(KEY_BITS // months))


def _word(hash_: Column) -> Column:
    return F.shiftright(F.pmod(hash_, F.lit(KEY_BITS)), 6)


def _bit(hash_: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(hash_, F.lit(64)).cast("int"))


def key_bits(hashes: DataFrame) -> DataFrame:
    """The bits of the hashes in column ``_hash``, 64 to a row."""
    return hashes.groupBy(_word(F.col("_hash")).alias("_word")).agg(F.bit_or(_bit(F.col("_hash"))).alias("_bits"))


def repeated_bits(hashes: DataFrame) -> DataFrame:
    """The bits of those hashes in column ``_hash`` that occur more than once."""
    short = hashes.select(F.col("_hash").bitwiseAND(F.lit(_SHORT)).alias("_hash"))
    return key_bits(short.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).filter("_lines > 1"))


def may_share(lines: DataFrame, hash_: Column, bits: DataFrame, among: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``lines`` in two parts: those with none of the keys behind ``bits``, and those that may have one.

    ``hash_`` is the hash that the bits were made of. Lines for which ``among`` isn't true belong to the first part.
    """
    marked = marked_by_bits(lines, hash_, bits, "_shares", among)
    return marked.filter(~F.col("_shares")).select(*lines.columns), marked.filter("_shares").select(*lines.columns)


def marked_by_bits(lines: DataFrame, hash_: Column, bits: DataFrame, name: str, among: Column | None = None) -> DataFrame:
    """``lines`` with a column ``name``: whether they may have one of the keys behind ``bits``."""
    word = _word(F.col("_hash")) if among is None else F.when(among, _word(F.col("_hash"))).otherwise(F.lit(-1))
    joined = lines.withColumn("_hash", hash_).withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    is_set = F.coalesce(F.col("_bits").bitwiseAND(_bit(F.col("_hash"))), F.lit(0)) != 0
    return joined.select(*lines.columns, is_set.alias(name))
