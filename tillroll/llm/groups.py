"""Comparing rows that share a key, however many rows one key has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = ["block", "left_block", "right_block"]


def block_pairs(members: DataFrame, key: list[str], row_id: str, block_rows: int) -> DataFrame:
    """Deal the rows of each key into pairs of blocks of about ``block_rows`` rows.

    A key with more rows than that is cut into blocks by a hash of ``row_id``,
    and every two blocks meet in a group of their own, named by ``key``,
    ``left_block`` and ``right_block``. All rows of a key thus meet, and no
    task holds more than two blocks at once. ``block`` is the row's own block.
    Keys with a single row have nothing to compare and are left out. Rows come
    sorted by group, as ``whole_groups`` needs them.
    """
    sizes = members.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("rows"))
    own, other = F.col("block"), F.col("other")
    return (
        members.join(sizes.filter("rows > 1").drop("rows"), key)
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left_block": F.least(own, other), "right_block": F.greatest(own, other)})
        .drop("blocks", "other")
        .repartition(*key, "left_block", "right_block")
        .sortWithinPartitions(*key, "left_block", "right_block")
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition sorted by ``key``, each as one frame, across batch borders."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else []
        for start, end in zip(starts[:-1], starts[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[starts[-1] :] if len(starts) else None
    if rest is not None:
        yield rest


def join_groups(group: np.ndarray, members: np.ndarray) -> None:
    """Give all ``members`` (positions) and whatever they were joined to the same smallest label in ``group``."""
    labels = np.unique(group[members])
    if len(labels) > 1:
        group[np.isin(group, labels)] = labels[0]
