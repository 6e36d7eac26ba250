"""Stable shard numbers by jump consistent hashing, with gapless slots in each shard.

The shard follows from the key and the number of shards alone: there is no ring
table to keep. When a shard is appended, a key either stays or moves into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SLOT_CELLS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``; null keys hash like any other.

    The key's random sequence says at which shard counts it would move. From
    shard b the next such count is (b + 1) / r for a uniform r in (0, 1]; the
    last one below ``shards`` is the answer. The sequence comes from hashing
    the key with the number of the draw. There are at most ``shards`` jumps,
    as each goes at least one shard ahead.
    """
    spread = F.lit(float(1 << 31))

    def jump(at: Column, draw: Column) -> Column:
        ahead = F.floor((at["next"] + 1) * spread / (F.shiftrightunsigned(F.xxhash64(key, draw), 33) + 1).cast("double"))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), ahead.cast("long").alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the place within the shard.

    Slots run from 0 without gaps, in an order that hashes of the key fix. Each
    shard is cut into ``SLOT_CELLS`` cells by that hash; rows are numbered
    within their cell, after the rows of the cells before it. No task sorts a
    whole shard. The cell counts are at most ``shards`` * ``SLOT_CELLS`` rows,
    which bounds what is broadcast. Keys should be unique; repeated keys still
    get slots of their own.
    """
    key = F.col(key_col)
    placed = rows.withColumns({"shard": jump_shard(key, shards), "grown_shard": jump_shard(key, shards + 1), "_cell": F.pmod(F.xxhash64(key, F.lit("cell")), F.lit(SLOT_CELLS)).cast("int")})
    counts = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(F.xxhash64(key), key))
    return placed.withColumn("_within", within).join(F.broadcast(offsets), ["shard", "_cell"]).withColumn("slot", F.col("_before") + F.col("_within") - 1).drop("_cell", "_before", "_within")
