"""Ranked search of texts by the words of many items at once, without an index.

An Aho-Corasick automaton of all items' terms runs over every text once. Each
term is guarded by the separators around it, so only whole words match. The
texts' counts of item terms are kept, and give the number of texts that hold a
term, the scores and each item's best texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import text_parts, word_text
from tillroll.session import staged

# Upper bound of the items' text that one automaton is built from. More items are searched for in several parts.
PART_BYTES = 1 << 20
SCORES_AT_ONCE = 1 << 21


def term_counts(text: Column, terms: list[bytes]) -> Column:
    """All words ``n`` of a text, and how often each of the ``terms`` (by position) is in it."""

    @F.arrow_udf("struct<n:long,terms:array<int>,counts:array<int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            # One character stands for one byte. Neighbouring words share the space between them.
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        if terms:
            automaton.make_automaton()
        for batch in batches:
            lengths, found = [], []
            for text in batch:
                words = word_text(text.as_py())
                lengths.append(len(words.split()))
                found.append(Counter(map(itemgetter(1), automaton.iter(f" {words.decode('latin-1')} "))) if terms else {})
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array([v for f in found for v in take(f)], pa.int32())) for take in (dict.keys, dict.values)]
            yield pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), *lists], ["n", "terms", "counts"])

    return count(text)


def _best_of_blocks(weights: np.ndarray, holders: list[tuple[np.ndarray, np.ndarray]], items: int, texts: int, words: int, top: int):
    """Scores blocks of counted texts for all items; yields each item's ``top`` best texts of a block.

    ``holders`` lists, for each term, the items that hold it and how often.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            size = max(1, SCORES_AT_ONCE // items)
            for start in range(0, len(whole), size):
                yield best(whole.slice(start, size))

    def best(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, lengths, terms, counts = batch.columns
        margin = np.array([12 * (75 + 25 * n * texts // words) for n in lengths.to_pylist()], np.int64)
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(terms).to_numpy())
        term, count = (c.flatten().to_numpy().astype(np.int64) for c in (terms, counts))
        value = weights[term] * (1_000_000_000 * count // (1000 * count + margin[row]))
        order = np.argsort(term, kind="stable")
        borders = np.flatnonzero(np.diff(term[order], prepend=-1, append=-1))
        scores = np.zeros((items, len(batch)), np.int64)
        for start, end in zip(borders[:-1], borders[1:]):
            entries = order[start:end]
            held_by, times = holders[term[entries[0]]]
            scores[np.ix_(held_by, row[entries])] += times[:, None] * value[entries]
        place = np.empty(len(batch), np.int64)
        place[pc.sort_indices(ids).to_numpy()] = np.arange(len(batch))
        item, chosen = [], []
        for number, of_item in enumerate(scores):
            found = np.flatnonzero(of_item)
            if len(found) > top:
                found = found[of_item[found] >= np.partition(of_item[found], -top)[-top]]
            found = found[np.lexsort((place[found], -of_item[found]))[:top]]
            item.append(np.full(len(found), number)), chosen.append(found)
        item, chosen = np.concatenate(item), np.concatenate(chosen)
        return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids.take(pa.array(chosen)), pa.array(scores[item, chosen])], ["item", "id", "score"])

    return score


def best_texts(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", top: int = 20) -> DataFrame:
    """Each item's ``top`` best texts with a score above 0: ``item_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z. A rare term weighs more, and a term's repeats count less the more
    there are and the longer the text is. Equal scores rank by id, null ids
    last. Item rows that share an id are one item with all their terms; equal
    rows count once. Null and empty texts hold no terms, and items without
    terms have no rows, like all items of an empty table. Other columns are
    ignored.
    """
    return reduce(DataFrame.unionAll, [_best_of_part(docs, rows, dict(items.dtypes)[item_col], id_col, text_col, item_col, top) for rows in text_parts(items, item_col, item_text_col, PART_BYTES)])


def _best_of_part(docs: DataFrame, rows: list[tuple], item_type: str, id_col: str, text_col: str, item_col: str, top: int) -> DataFrame:
    """``best_texts`` for one part of the items."""
    spark, of_item = docs.sparkSession, defaultdict(Counter)
    for item, text in rows:
        of_item[item].update(word_text(text).split())
    names = list(of_item)
    terms = sorted({term for counts in of_item.values() for term in counts})
    counted = staged(docs.select(F.col(id_col).alias("id"), term_counts(F.col(text_col), terms).alias("found")).select("id", "found.*"), "term-counts")
    texts, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the part, so no more than its bytes.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    numbers, held = {t: i for i, t in enumerate(terms)}, [([], []) for _ in terms]
    for item, counts in enumerate(of_item.values()):
        for term, times in counts.items():
            held[numbers[term]][0].append(item), held[numbers[term]][1].append(times)
    holders = [(np.array(a), np.array(b, np.int64)) for a, b in held]
    scored = counted.filter("size(terms) > 0").select("id", "n", "terms", "counts").mapInArrow(
        _best_of_blocks(weights, holders, max(1, len(names)), texts, words, top), f"item int, id {dict(docs.dtypes)[id_col]}, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = scored.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    known = spark.createDataFrame(list(enumerate(names)), f"item int, name {item_type}")
    return ranked.join(F.broadcast(known), "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
