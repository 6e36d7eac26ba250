"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

A text's fingerprint has a bit set where most of its word shingles' hashes
have it set, so similar texts differ in few bits. Two fingerprints that differ
in at most k bits agree in at least one of k + 1 stretches of bits. Each
stretch value therefore is a shard with a BK-tree of its own: children hang
under their Hamming distance to the parent, and a search follows only the
edges within the radius. Trees go to the tasks that hold their shard's
queries; a shard of any size is cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import BLOCK_COLUMNS, block_pairs, join_groups, whole_groups
from tillroll.operators.components import connected_components
from tillroll.session import staged

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
TREE_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; zero without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text shorter than one shingle counts as a single shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    ends = starts[min(shingle_words, len(words)) :]
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(ends), HASHES_AT_ONCE):
        pairs = zip(starts[first : first + HASHES_AT_ONCE], ends[first : first + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[s : e - 1], HASH_SEED) for s, e in pairs], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``id_col`` and its text's ``fingerprint`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(id_col, of(F.col(text_col)).alias("fingerprint"))


def tree_search(values: np.ndarray, nodes: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each tree node with the queries within ``radius`` bits of it.

    ``nodes`` and ``queries`` are positions in ``values``. The first node of a
    subtree is its parent; the others hang below it, keyed by their distance.
    All queries walk down together, each along the edges it may follow.
    """
    subtrees = [(nodes, queries)]
    while subtrees:
        nodes, queries = subtrees.pop()
        parent, below = nodes[0], nodes[1:]
        asked = np.bitwise_count(values[queries] ^ values[parent]).astype(np.int16)
        yield parent, queries[asked <= radius]
        edges = np.bitwise_count(values[below] ^ values[parent]).astype(np.int16)
        for edge in np.unique(edges):
            follow = queries[np.abs(asked - edge) <= radius]
            if len(follow):
                subtrees.append((below[edges == edge], follow))


def _links_in_shards(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["shard", *BLOCK_COLUMNS[1:]]):
            signed, block = rows["fingerprint"].to_numpy(), rows["block"].to_numpy()
            left, right = rows["left_block"].iloc[0], rows["right_block"].iloc[0]
            nodes, queries = np.flatnonzero(block == left), np.flatnonzero(block == right)
            if len(nodes) and len(queries):
                group = np.arange(len(rows))
                for parent, found in tree_search(signed.view(np.uint64), nodes, queries, radius):
                    if len(found):
                        join_groups(group, np.append(found, parent))
                linked = group != np.arange(len(rows))
                if linked.any():
                    yield pd.DataFrame({"a": signed[linked], "b": signed[group[linked]]})

    return search


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and the smallest id it is linked to, directly or over others.

    Columns: ``id_col``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``. Documents link when their fingerprints differ in at most
    ``max_bits`` bits. Null and empty texts have fingerprint zero and link like
    any other; an empty table gives an empty result. Equal fingerprints are
    collapsed first, so thousands of copies cost one search. Other columns of
    ``docs`` are ignored.
    """
    prints = staged(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    stretches = max_bits + 1
    borders = [64 * i // stretches for i in range(stretches + 1)]
    shards = [
        # The stretch's number goes above its bits, so that no two stretches share a shard.
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).bitwiseXOR(F.lit(i << 58)) if high - low < 58 else F.col("fingerprint")
        for i, (low, high) in enumerate(zip(borders, borders[1:]))
    ]
    members = distinct.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
    dealt = block_pairs(members, ["shard"], "fingerprint", TREE_ROWS)
    links = dealt.select("shard", *BLOCK_COLUMNS, "fingerprint").mapInPandas(_links_in_shards(max_bits), "a long, b long")
    found = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    # Documents of linked fingerprints, then the smallest id among each component's documents.
    grouped = distinct.join(found, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
