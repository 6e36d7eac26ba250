"""Near-duplicate vectors by lattice hashing.

Several tables each project the unit vectors to eight random directions and
round them to the E8 lattice, the densest packing of that dimension. Similar
vectors fall into the same lattice cell or into one next to it, so each vector
also visits its nearest neighbouring cells. Vectors that meet are compared by
their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import BLOCK_COLUMNS, block_pairs, join_groups, whole_groups
from tillroll.operators.components import connected_components
from tillroll.session import staged

CELL_ROWS = 1024
VISITS = 3  # a vector's own cell and the two nearest ones around it


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even coordinate sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1.0, -1.0)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: even points, or such points shifted by one half."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def e8_neighbours() -> np.ndarray:
    """The 240 steps from a lattice point to the points nearest to it."""
    steps = []
    for (i, j), signs in product(combinations(range(8), 2), product((1.0, -1.0), repeat=2)):
        step = np.zeros(8)
        step[[i, j]] = signs
        steps.append(step)
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.vstack([steps, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def cells(vectors: np.ndarray, tables: int, cell_scale: float, seed: int) -> np.ndarray:
    """The ``VISITS`` cell numbers of each unit vector in each table, its own first: rows x tables x visits."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    steps, found = e8_neighbours(), []
    mixers = rng.integers(1 << 62, size=8, dtype=np.int64) * 2 + 1
    for table in range(tables):
        points = vectors @ rng.normal(size=(vectors.shape[1], 8)) * cell_scale / np.sqrt(8)
        own = nearest_e8(points)
        closest = np.argsort(-(points - own) @ steps.T, axis=1, kind="stable")[:, : VISITS - 1]
        visited = np.concatenate([own[:, None], own[:, None] + steps[closest]], axis=1)
        # Cells are numbered by a hash. Two cells with one number only cost comparisons.
        found.append(((visited * 2).astype(np.int64) * mixers).sum(axis=2) ^ table)
    return np.stack(found, axis=1)


def _visits(tables: int, cell_scale: float, seed: int):
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                vectors = np.array(rows["vector"].tolist(), np.float64)
                # Dividing by the largest component first keeps squares in range.
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                yield rows.assign(visits=list(cells(vectors, tables, cell_scale, seed).reshape(len(rows), -1)))

    return visit


def _meet_before(a: np.ndarray, b: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Whether the rows of ``a`` and ``b`` (pairs x tables x visits) also meet in an earlier table, or a smaller cell of this one."""
    before = np.zeros(len(a), bool)
    for t in range(table + 1):
        for visit in range(VISITS):
            for mine, other in ((a[:, t, 0], b[:, t, visit]), (b[:, t, 0], a[:, t, visit])):
                before |= (mine == other) & ((t < table) | (mine < cell))
    return before


def _links_in_cells(threshold: float):
    key = ["dims", "label", "table", "cell"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, [*key, *BLOCK_COLUMNS[1:]]):
            block = rows["block"].to_numpy()
            left_block, right_block = rows["left_block"].iloc[0], rows["right_block"].iloc[0]
            left, right = np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)
            if not len(left) or not len(right):
                continue
            vectors = np.array(rows["vector"].tolist(), np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            i, j = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
            i, j = left[i], right[j]
            if left_block == right_block:
                i, j = i[i < j], j[i < j]
            own = rows["visit"].to_numpy() == 0
            i, j = i[own[i] | own[j]], j[own[i] | own[j]]  # two passing visitors meet in the cells they live in
            if not len(i):
                continue
            ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
            visits = np.array(rows["visits"].tolist(), np.int64).reshape(len(rows), -1, VISITS)
            first = ~_meet_before(visits[i], visits[j], rows["table"].iloc[0], rows["cell"].iloc[0])
            count = np.bincount(i[first], copies[j[first]], len(rows)) + np.bincount(j[first], copies[i[first]], len(rows))
            group = np.arange(len(rows))
            order = np.argsort(i, kind="stable")
            for found in np.split(order, np.flatnonzero(np.diff(i[order])) + 1):
                join_groups(group, np.append(j[found], i[found[0]]))
            linked = np.union1d(i, j)
            yield pd.DataFrame({"id": ids[linked], "links": count[linked].astype(np.int64), "other": ids[group[linked]]})

    return compare


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    tables: int = 8,
    cell_scale: float = 4.0,
    seed: int = 7,
) -> DataFrame:
    """Each vector's number of links and the smallest id it is linked to, directly or over others.

    Columns: ``id_col``, ``n_links``, ``component_id``. Vectors of one label
    link at a cosine of at least ``threshold``; none links below it. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, like those with a null label or of different lengths. Other
    columns are ignored; an empty table gives an empty result.

    Equal vectors are collapsed into one with a count of copies. A larger
    ``cell_scale`` makes cells smaller: fewer comparisons, but more ``tables``
    for the same share of links found. With these, random vectors meet in fewer
    than one of 10,000 pairs, and 99 % of pairs at a cosine of 0.98 do.
    """
    c = F.col
    rows = vectors.select(c(id_col).alias("id"), c(label_col).cast("string").alias("label"), c(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(c("label").isNotNull() & finite, c("vector")))
    digests = {"digest": F.xxhash64("label", "vector"), "second_digest": F.xxhash64(F.lit(1), "vector", "label")}
    usable = rows.filter("vector is not null").withColumns(digests)
    distinct = usable.groupBy(*digests).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    placed = distinct.withColumn("visits", F.array().cast("array<long>"))
    placed = staged(placed.mapInPandas(_visits(tables, cell_scale, seed), placed.schema), "vectors")
    members = placed.select("id", "label", "vector", F.posexplode("visits").alias("visit", "cell")).withColumns(
        {"table": F.floor(c("visit") / VISITS).cast("int"), "visit": (c("visit") % VISITS).cast("int"), "dims": F.size("vector")}
    )
    key = ["dims", "label", "table", "cell"]
    # Most cells hold one vector. Vectors travel only to cells where one that lives there meets another.
    members = members.drop("vector")
    shared = members.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min("visit").alias("nearest")).filter("rows > 1 and nearest = 0").select(*key)
    members = members.join(shared, key, "left_semi").join(placed.select("id", "copies", "vector", "visits"), "id")
    links = staged(block_pairs(members, key, "id", CELL_ROWS).mapInPandas(_links_in_cells(threshold), "id long, links long, other long"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    known = placed.join(counts, "id", "left").join(found, "id", "left").select(
        *digests, (F.coalesce("links", F.lit(0)) + c("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return (
        rows.withColumns({k: F.when(c("vector").isNotNull(), v) for k, v in digests.items()})
        .join(known, list(digests), "left")
        .select(c("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
