"""Training texts that repeat benchmark items word for word.

Texts are indexed in shards, each with a suffix array: the order of all word
places by the words that follow. Every suffix of every item is looked up in it
by binary search, word by word, which narrows the array to the places that
share the suffix's beginning. This gives the longest verbatim matches and where
they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import text_parts, word_text
from tillroll.session import staged

# Upper bound of the items' text that is looked up at once. More items are looked up in several parts.
PART_BYTES = 1 << 22
SHARD_WORDS = 1 << 22


class SuffixArray:
    """Places of a sequence of word numbers, in the order of the ``depth`` words from there on."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.append(words, 0)
        rank, known = np.unique(words, return_inverse=True)[1], 1
        # Knowing the order by so many words gives the order by twice as many.
        while known < depth and len(rank) and rank.max() + 1 < len(rank):
            ahead = np.zeros_like(rank)
            ahead[:-known] = rank[known:] + 1
            rank = np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)[1]
            known *= 2
        self.places = np.argsort(rank, kind="stable")

    def _first(self, low: np.ndarray, high: np.ndarray, depth: int, words: np.ndarray) -> np.ndarray:
        """Binary search: where in each range the word behind the first ``depth`` ones is at least the given one."""
        while len(searching := np.flatnonzero(low < high)):
            middle = (low[searching] + high[searching]) // 2
            less = self.words[np.minimum(self.places[middle] + depth, len(self.words) - 1)] < words[searching]
            low[searching[less]] = middle[less] + 1
            high[searching[~less]] = middle[~less]
        return low

    def narrow(self, low: np.ndarray, high: np.ndarray, depth: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each range, whose places share ``depth`` words, that goes on with the given word."""
        start = self._first(low.copy(), high.copy(), depth, words)
        return start, self._first(start.copy(), high.copy(), depth, words + 1)


def slices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Items:
    """The words of benchmark items, ready to be looked up in shards of texts."""

    def __init__(self, rows: list[tuple], window: int):
        texts = [(name, word_text(text).split()) for name, text in rows]
        texts = [(name, words) for name, words in texts if words]
        self.names = [name for name, _ in texts]
        self.numbers: dict[bytes, int] = {}
        self.words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for _, words in texts for w in words], np.int64)
        sizes = np.array([len(words) for _, words in texts], np.int64)
        self.item = np.repeat(np.arange(len(texts)), sizes)
        self.start = np.cumsum(sizes) - sizes
        self.left = np.repeat(self.start + sizes, sizes) - np.arange(len(self.item))
        self.needed = np.minimum(window, sizes)[self.item]
        self.longest, self.shortest = (int(sizes.max()), int(self.needed.min())) if len(texts) else (0, 1)

    def look_up(self, texts: list[np.ndarray]) -> list[tuple[list[int], list[tuple[int, int, int, int]]]]:
        """For each text of word numbers, the items with a window in it, and its longest matches: start, length, item, start there."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        words = np.concatenate([part for t in texts for part in (t, [0])])
        # Word 0 is in no item. Only runs of item words as long as the shortest window can match.
        runs = np.diff(np.flatnonzero(words == 0), prepend=-1)
        kept = np.flatnonzero(np.repeat(runs > self.shortest, runs))
        index = SuffixArray(words[kept], self.longest)
        length, source = np.zeros(len(kept), np.int64), np.zeros(len(kept), np.int64)
        suffix = np.flatnonzero(self.left >= self.needed)
        low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(kept))
        windows, holders = [], []
        for depth in range(self.longest):
            low, high = index.narrow(low, high, depth, self.words[suffix + depth])
            found = low < high
            suffix, low, high = suffix[found], low[found], high[found]
            whole = np.flatnonzero(self.needed[suffix] <= depth + 1)
            # Suffixes that begin alike share a range, which is handled once.
            _, first, same = np.unique(low[whole], return_index=True, return_inverse=True)
            places = index.places[slices(low[whole[first]], high[whole[first]])]
            sizes = (high - low)[whole[first]]
            length[places], source[places] = depth + 1, np.repeat(suffix[whole[first]], sizes)
            complete = self.needed[suffix[whole]] == depth + 1
            if complete.any():
                number = np.arange(len(first)) + len(holders)
                windows.append((places, np.repeat(number, sizes)))
                order = np.argsort(same[complete], kind="stable")
                borders = np.searchsorted(same[complete][order], np.arange(len(first) + 1))
                items = self.item[suffix[whole[complete]]][order]
                holders += [np.unique(items[a:b]) for a, b in zip(borders[:-1], borders[1:])]
            going = self.left[suffix] > depth + 1
            suffix, low, high = suffix[going], low[going], high[going]
            if not len(suffix):
                break
        results: list = [([], []) for _ in texts]
        if not windows:
            return results
        places, numbers = (np.concatenate(part) for part in zip(*windows))
        text = np.searchsorted(ends, kept[places], side="right")
        for of_text, group in _groups(text, numbers):
            results[of_text][0].extend(np.unique(np.concatenate([holders[n] for n in np.unique(group)])).tolist())
        # A match that is the rest of the one before it is left out.
        begins = np.flatnonzero((length > 0) & (np.append(0, length[:-1]) != length + 1))
        text = np.searchsorted(ends, kept[begins], side="right")
        own = kept[begins] - np.append(0, ends)[text]
        item = self.item[source[begins]]
        for of_text, *match in zip(text.tolist(), own.tolist(), length[begins].tolist(), item.tolist(), (source[begins] - self.start[item]).tolist()):
            results[of_text][1].append(tuple(match))
        return results


def _groups(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    borders = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
    for start, end in zip(borders[:-1], borders[1:]):
        yield int(keys[order[start]]), values[order[start:end]]


def overlaps(text: Column, rows: list[tuple], item_type: str, window: int) -> Column:
    """``n_words`` of a text, the ``items`` with a window in it and the longest ``matches``."""
    result = f"struct<n_words:long,items:array<{item_type}>,matches:array<struct<start:long,length:long,item:{item_type},item_start:long>>>"
    arrow_type = SparkSession.active().createDataFrame([], f"overlap {result}").toArrow().schema.field("overlap").type

    @F.arrow_udf(result)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items(rows, window)

        def look_up(shard: list[np.ndarray]) -> list[dict]:
            found = items.look_up(shard) if len(items.words) else [([], [])] * len(shard)
            return [
                {
                    "n_words": len(words),
                    "items": [items.names[i] for i in held],
                    "matches": [{"start": a, "length": n, "item": items.names[i], "item_start": b} for a, n, i, b in matches],
                }
                for words, (held, matches) in zip(shard, found)
            ]

        for batch in batches:
            results, shard, size = [], [], 0
            for text in batch:
                words = word_text(text.as_py()).split()
                shard.append(np.fromiter(map(items.numbers.get, words, repeat(0)), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    results += look_up(shard)
                    shard, size = [], 0
            yield pa.array(results + (look_up(shard) if shard else []), arrow_type)

    return find(text)


def find_overlaps(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``overlap``: the text's ``n_words``, ``n_hit``, ``items`` and ``matches``.

    An item is in a text if any ``window`` consecutive words of it are, or all
    of its words if it has fewer. ``matches`` are the longest runs of words
    that the text shares with an item there: start and length in words, the
    item (one of them, if several share the run), and the start in the item.
    ``n_hit`` counts the text's words inside such runs.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z. Null and empty texts have no words; items without words are in no
    text. Rows are judged one by one, so ids may repeat or be null. A column
    named ``overlap`` is replaced.
    """
    item_type, found = dict(items.dtypes)[item_col], None
    for number, rows in enumerate(text_parts(items, item_col, item_text_col, PART_BYTES)):
        part = overlaps(F.col(text_col), rows, item_type, window)
        if number == 0:
            docs = docs.withColumn("overlap", part)
            continue
        docs = staged(docs, "overlaps").withColumn("_more", part)
        both = {name: F.concat(f"overlap.{name}", f"_more.{name}") for name in ("items", "matches")}
        docs = docs.withColumn("overlap", F.struct("overlap.n_words", *(c.alias(n) for n, c in both.items()))).drop("_more")
    matches = F.array_sort("overlap.matches")
    return docs.withColumn("overlap", F.struct("overlap.n_words", covered_words(matches).alias("n_hit"), F.array_distinct("overlap.items").alias("items"), matches.alias("matches")))


def covered_words(matches: Column) -> Column:
    """The number of words inside any of the ``matches``, which are sorted by their start."""
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(sum_: Column, match: Column) -> Column:
        end = match["start"] + match["length"]
        new = F.greatest(end - F.greatest(sum_["end"], match["start"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(sum_["end"], end).alias("end"), (sum_["words"] + new).alias("words"))

    return F.aggregate(matches, nothing, add, lambda s: s["words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those that repeat a window of any item. ``options`` are those of ``find_overlaps``."""
    return find_overlaps(docs, items, **options).filter("overlap.n_hit = 0").drop("overlap")
