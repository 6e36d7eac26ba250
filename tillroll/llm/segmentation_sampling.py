"""Sampled SentencePiece encodings without replacement, and their decoding.

A text's lattice has an arc for every vocabulary piece at every place. Each
path through it is a segmentation, with a probability from the pieces' weights.
Adding independent Gumbel noise to the log-probability of every path and taking
the k largest sums draws k distinct segmentations without replacement. An A*
search finds them without listing the paths: the largest sum among the paths
below a lattice node follows a known law, so the search keeps one such bound
for all paths that leave a found segmentation at a given step, and always opens
the highest bound.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# No piece holds a space after another character, so a lattice never crosses the border of two stretches.
STRETCHES = re.compile(" *[^ ]+| +")
# All bound the memory of a Python worker: about 0.5 GB with these.
CHARACTERS_AT_ONCE = 1 << 18
MAX_NODES = 3 << 19
DECODED_AT_ONCE = 128  # rows
BYTES_WEIGHT = -23.0  # log-weight of a character spelled in bytes, less than any piece's
SAMPLES = "array<struct<ids:array<int>,log_probability:double,log_inclusion:double>>"


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def uniform(seeds: np.ndarray, draw: int) -> np.ndarray:
    """The ``draw``-th random number, over 0 and under 1, of each seed."""
    x = seeds + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def uniform_seeds(seeds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A seed of its own for each of several numbered things under one seed."""
    return seeds ^ (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)


def highest(masses, top, chance):
    """The highest noisy log-probability among paths with these log masses, known to be under ``top``."""
    return masses - np.log(np.exp(masses - top) - np.log(chance))


@dataclass
class Path:
    """A segmentation found for one text. Arrays have one entry for each of its arcs."""

    arcs: np.ndarray
    places: np.ndarray  # the stretch that the arc is in
    sums: np.ndarray  # log-probability up to and with the arc
    bounds: np.ndarray  # highest noisy log-probability of the paths that leave here

    best: int = -1  # the arc with the highest bound

    def __post_init__(self):
        self.best = int(self.bounds.argmax()) if len(self.bounds) else -1

    def bound(self) -> float:
        return self.bounds[self.best] if self.best >= 0 else -math.inf


NOTHING = np.empty(0, np.int64)


@dataclass
class Search:
    """The search for one text's samples: what is found, and where the next path starts."""

    starts: np.ndarray  # first node of each stretch
    seed: np.uint64
    top: float  # noisy log-probability of the next path
    tail: np.ndarray  # nodes to go on from, in the stretches from tail_place on; -1 for a stretch already passed
    tail_place: int = 0
    so_far: float = 0.0  # log-probability of the beginning
    beginning: list[np.ndarray] = field(default_factory=lambda: [NOTHING] * 3)  # arcs, places and sums before the tail
    paths: list[Path] = field(default_factory=list)
    tried: dict[tuple[int, int], list[int]] = field(default_factory=dict)


class PieceLattice:
    """The lattices of the stretches of text seen lately, as arrays of nodes and arcs.

    ``temperature`` above 1 flattens the piece weights. A merge-based
    vocabulary only ranks its pieces; by Zipf's law, a piece's weight then is
    the inverse of its rank.
    """

    def __init__(self, model: bytes, temperature: float = 1.0):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        usable = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        scores = np.array([vocabulary.get_score(i) for i in usable])
        ranked = (scores == np.rint(scores)).all()
        self.weights = dict(zip(usable, (-np.log(1 - scores) if ranked else scores) / temperature))
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Every beginning of a piece by its hash, with the piece's id and weight if it is a whole one.
        beginnings: dict[int, int] = {}
        for i in usable:
            at = 0
            for character in vocabulary.id_to_piece(i):
                at = self._extend(at, ord(character))
                beginnings.setdefault(at, -1)
            beginnings[at] = i
        by_key = {self._key(h): piece for h, piece in beginnings.items()}
        # A key larger than all hashes of text ends the list.
        self.beginnings = np.array([*sorted(by_key), (1 << 64) - 1], np.uint64)
        self.piece_of = np.array([by_key.get(k, -1) for k in self.beginnings.tolist()], np.int32)
        # Where the keys with the same first 20 bits begin in the list: mostly the place of the key itself.
        self.bucket = np.searchsorted(self.beginnings, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self.weight_of = np.array([self.weights.get(i, 0.0) for i in self.piece_of.tolist()])
        self.first = np.empty(1 << 12, np.int32)  # arc of each node; its arcs lie together
        # Of each arc: its node plus the probability of it and the arcs before it; log-probability; piece; next node or -1.
        self.reach, self.log_p = np.empty(1 << 12), np.empty(1 << 12)
        self.piece, self.next = np.empty(1 << 12, np.int32), np.empty(1 << 12, np.int32)
        self._clear()

    @staticmethod
    def _extend(at, character):
        """The hash of a beginning with one more character, for whole numbers and arrays."""
        if isinstance(at, int):
            return (at * 0x9E3779B97F4A7C15 + character + 1) % (1 << 64)
        return at * np.uint64(0x9E3779B97F4A7C15) + character + np.uint64(1)

    @staticmethod
    def _key(hashes):
        """The hashes of beginnings spread evenly, for whole numbers and arrays."""
        return hashes * 0xD1342543DE82EF95 % (1 << 64) if isinstance(hashes, int) else hashes * np.uint64(0xD1342543DE82EF95)

    def _find_beginnings(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each beginning would be in the list, and whether it is there."""
        keys = self._key(hashes)
        slot = self.bucket[keys >> np.uint64(44)]
        at_slot = self.beginnings[slot]
        before = np.flatnonzero(at_slot < keys)
        while len(before):
            slot[before] += 1
            at_slot[before] = self.beginnings[slot[before]]
            before = before[at_slot[before] < keys[before]]
        return slot, at_slot == keys

    def _clear(self) -> None:
        self.starts: dict[str, int] = {}
        self.node_count = self.arc_count = 0

    def _append(self, name: str, used: int, values: np.ndarray) -> None:
        array = getattr(self, name)
        if used + len(values) > len(array):
            array = np.concatenate([array[:used], np.empty(used + 2 * len(values), array.dtype)])
            setattr(self, name, array)
        array[used : used + len(values)] = values

    def _find_arcs(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the text: where each starts, its length, id and log-weight. ``left``: characters to the stretch's end."""
        found, at, hashes, length = [], np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0
        while len(at):
            hashes = self._extend(hashes, codes[at + length])
            length += 1
            slot, known = self._find_beginnings(hashes)
            whole = known & (self.piece_of[slot] >= 0)
            found.append((at[whole], np.full(whole.sum(), length), self.piece_of[slot[whole]], self.weight_of[slot[whole]]))
            if length == 1:
                bare = at[~whole]
                # A character without a piece becomes its bytes: one byte's id, or the character below zero.
                spelled = [self.byte_ids[c] if c < 128 else -c for c in codes[bare].tolist()]
                found.append((bare, np.ones(len(bare), int), np.array(spelled, np.int32), np.full(len(bare), BYTES_WEIGHT)))
            on = known & (left[at] > length)
            at, hashes = at[on], hashes[on]
        return tuple(map(np.concatenate, zip(*found)))

    def _add(self, stretches: list[str]) -> None:
        """Append the lattices of new stretches. Each character is a node."""
        lengths = np.array([len(s) for s in stretches])
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(stretches).replace(" ", SPACE).encode("utf-32-le"), "<u4").astype(np.uint64)
        left = np.repeat(ends, lengths) - np.arange(len(codes))
        start, length, piece, weight = self._find_arcs(codes, left)
        # Nodes are numbered by their distance to the stretch's end, so that arcs lead to smaller numbers.
        order = np.argsort(left[start] * len(codes) + start, kind="stable")
        start, length, piece, weight = start[order], length[order], piece[order], weight[order]
        first = np.flatnonzero(np.r_[True, start[1:] != start[:-1]])
        sizes = np.diff(np.r_[first, len(start)])
        number = np.empty(len(codes), np.int64)
        number[start[first]] = np.arange(len(codes))
        last = left[start] == length
        onto = np.where(last, -1, number[np.where(last, 0, start + length)])
        mass = np.zeros(len(codes) + 1)  # of all ways from the node to the end; the last entry stands for the end
        levels = np.r_[0, np.flatnonzero(np.diff(left[start[first]])) + 1, len(codes)]
        for low, high in zip(levels[:-1], levels[1:]):
            arcs = slice(first[low], first[high] if high < len(codes) else None)
            weight[arcs] += mass[onto[arcs]]
            top = np.maximum.reduceat(weight[arcs], first[low:high] - first[low])
            parts = np.exp(weight[arcs] - np.repeat(top, sizes[low:high]))
            mass[low:high] = top + np.log(np.add.reduceat(parts, first[low:high] - first[low]))
        node = np.repeat(np.arange(len(codes)), sizes)
        log_p = weight - mass[node]
        log_p[first[sizes == 1]] = 0.0
        share = np.exp(log_p)
        sums = np.cumsum(share)
        reach = np.minimum(sums - np.repeat((sums - share)[first], sizes), 1.0)
        reach[first + sizes - 1] = 1.0
        self.starts.update(zip(stretches, (number[ends - lengths] + self.node_count).tolist()))
        self._append("first", self.node_count, first + self.arc_count)
        self._append("reach", self.arc_count, reach + node + self.node_count)
        self._append("log_p", self.arc_count, log_p)
        self._append("piece", self.arc_count, piece)
        self._append("next", self.arc_count, np.where(last, -1, onto + self.node_count))
        self.node_count += len(codes)
        self.arc_count += len(start)

    def _walk(self, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each start to the end of its stretch: the arcs, and the place in ``starts`` each belongs to."""
        place, at = np.flatnonzero(starts >= 0), starts[starts >= 0]
        arcs, places = [np.empty(0, np.int64)], [place[:0]]
        while len(at):
            goal = at + np.clip(uniform(seeds[place], len(arcs)), 1e-9, 1 - 1e-9)
            arc = self.first[at].astype(np.int64)
            short = np.flatnonzero(self.reach[arc] < goal)
            while len(short):
                arc[short] += 1
                short = short[self.reach[arc[short]] < goal[short]]
            arcs.append(arc), places.append(place)
            at = self.next[arc]
            on = at >= 0
            at, place = at[on], place[on]
        places = np.concatenate(places)
        order = np.argsort(places, kind="stable")
        return np.concatenate(arcs)[order], places[order]

    def _finish(self, searches: list[Search]) -> None:
        """Draw the rest of each search's next path, and bound the paths that leave it."""
        sizes = [len(s.tail) for s in searches]
        first = np.cumsum([0, *sizes])
        seeds = np.repeat(np.array([s.seed for s in searches]) + np.uint64(len(searches[0].paths) << 32), sizes)
        own = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
        arcs, places = self._walk(np.concatenate([s.tail for s in searches]), uniform_seeds(seeds, own))
        borders = np.searchsorted(places, first)
        steps = np.diff(borders)
        own_steps = np.arange(len(arcs)) - np.repeat(borders[:-1], steps)
        chance = uniform(uniform_seeds(seeds[places], own_steps), -1)
        log_p = self.log_p[arcs]
        sums = np.cumsum(log_p)
        before = np.array([s.so_far for s in searches])
        sums += np.repeat(before - np.append(0.0, sums)[borders[:-1]], steps)
        bounds = highest(sums - log_p + np.log(-np.expm1(log_p)), np.repeat([s.top for s in searches], steps), chance)
        for s, start, end in zip(searches, borders[:-1], borders[1:]):
            new = arcs[start:end], own[places[start:end]] + s.tail_place, sums[start:end]
            unbound = np.full(len(s.beginning[0]), -np.inf)  # what leaves the beginning is bounded at the path it comes from
            s.paths.append(Path(*map(np.append, s.beginning, new), np.append(unbound, bounds[start:end])))
            s.top = max(p.bound() for p in s.paths)

    def _branch(self, s: Search, which: float, chance: float) -> None:
        """Start the next path: leave the one with the highest bound there, over an arc not taken yet."""
        number, path = max(enumerate(s.paths), key=lambda p: p[1].bound())
        step = path.best
        taken = s.tried.setdefault((number, step), [int(path.arcs[step])])
        node = math.ceil(self.reach[taken[0]]) - 1
        end = self.first[node + 1] if node + 1 < self.node_count else self.arc_count
        open_arcs = [arc for arc in range(self.first[node], end) if arc not in taken]
        shares = [math.exp(self.log_p[arc]) for arc in open_arcs]
        left, chosen = which * sum(shares), 0
        while chosen < len(shares) - 1 and left > shares[chosen]:
            left -= shares[chosen]
            chosen += 1
        arc, place = open_arcs[chosen], path.places[step]
        taken.append(arc)
        before = path.sums[step - 1] if step else 0.0
        path.bounds[step] = highest(before + np.log(sum(shares[:chosen] + shares[chosen + 1 :])), s.top, chance)
        path.best = int(path.bounds.argmax())
        s.so_far = before + self.log_p[arc]
        s.beginning = [np.append(a[:step], b) for a, b in ((path.arcs, arc), (path.places, place), (path.sums, s.so_far))]
        s.tail, s.tail_place = np.append(self.next[arc], s.starts[place + 1 :]).astype(np.int64), place

    def sample(self, texts: list[str], keys: list[int], count: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``count`` distinct segmentations: piece ids, log-probability, log of the inclusion probability."""
        split = [STRETCHES.findall(" " + t) if t else [] for t in texts]
        if self.node_count > MAX_NODES:
            self._clear()
        if new := set(chain.from_iterable(split)).difference(self.starts):
            self._add(list(new))
        searches = []
        for stretches, seed, chance in zip(split, keys := np.array(keys, np.uint64), uniform(keys, 0)):
            starts = np.fromiter(map(self.starts.__getitem__, stretches), np.int64, len(stretches))
            searches.append(Search(starts, seed, -math.log(-math.log(chance)), starts))
        going = searches
        with np.errstate(divide="ignore", over="ignore"):
            for drawn in range(1, count + 1):
                self._finish(going)
                going = [s for s in going if s.top > -np.inf]
                if drawn == count or not going:
                    break
                seeds = np.array([s.seed for s in going])
                for s, *chances in zip(going, uniform(seeds, -2 * drawn), uniform(seeds, -2 * drawn - 1)):
                    self._branch(s, *chances)
        return [[self._result(p, s.top) for p in s.paths] for s in searches]

    def _result(self, path: Path, left_out: float) -> tuple[np.ndarray, float, float]:
        """``left_out``: the highest noisy log-probability not drawn. A path is drawn if its own is higher."""
        ids, log_p = self.piece[path.arcs], float(path.sums[-1]) if len(path.sums) else 0.0
        spelled = np.flatnonzero(ids < 0)
        if len(spelled):
            in_bytes = [[self.byte_ids[b] for b in chr(-i).encode()] for i in ids[spelled].tolist()]
            ids = np.insert(np.delete(ids, spelled), np.repeat(spelled - np.arange(len(spelled)), list(map(len, in_bytes))), np.concatenate(in_bytes))
        above = log_p - left_out
        return ids, log_p, above if above < -30 else math.log(-math.expm1(-math.exp(min(above, 50.0))))


def sample_segmentations(docs: DataFrame, id_col: str, text_col: str, samples: int = 2, model_file: str | None = None, temperature: float = 1.0, seed: int = 0, verify: bool = False) -> DataFrame:
    """``id_col`` with ``samples``: distinct segmentations of the text, the highest perturbed probability first.

    Each sample has piece ``ids``, its ``log_probability`` and
    ``log_inclusion``, the log of the chance that sampling includes it given
    the noise of the others. For a text with fewer segmentations than asked
    for, all are returned with log_inclusion 0. Null and empty texts have the
    single empty segmentation. Draws depend on ``seed`` and the row's id only,
    so repeated rows and reruns give the same samples, with the same numbers up
    to rounding; a null id has a seed of its own. Other columns are ignored. The
    model must keep texts as they are (no Unicode normalization), and begin them
    with a space. With ``verify`` every sample is decoded again, and ``decoded``
    tells for each whether that gave the text.
    """
    with open(model_file or default_model(), "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, spellings = PieceLattice(model, temperature), PieceSpellings(model)
        for batch in batches:
            # Texts are taken together up to a number of characters; a longer one is taken alone.
            sums = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_numpy()) // CHARACTERS_AT_ONCE
            borders = [0, *(np.flatnonzero(np.diff(sums)) + 1).tolist(), len(sums)]
            for start, end in zip(borders[:-1], borders[1:]):
                if end > start:
                    yield encode_together(lattice, spellings, batch.slice(start, end - start))

    def encode_together(lattice: PieceLattice, spellings: PieceSpellings, rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in rows.column(2).to_pylist()]
        drawn = lattice.sample(texts, [(key ^ seed) % (1 << 64) for key in rows.column(1).to_pylist()], samples)
        found = [sample for of_text in drawn for sample in of_text]
        offsets = lambda lists: pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
        ids = pa.ListArray.from_arrays(offsets([ids for ids, _, _ in found]), pa.array(np.concatenate([np.empty(0, np.int32), *(ids for ids, _, _ in found)])))
        numbers = [pa.array([sample[i] for sample in found], pa.float64()) for i in (1, 2)]
        flat = pa.StructArray.from_arrays([ids, *numbers], ["ids", "log_probability", "log_inclusion"])
        columns = {"id": rows.column(0), "samples": pa.ListArray.from_arrays(offsets(drawn), flat)}
        if verify:
            wanted = pa.array([t.encode() for t, of_text in zip(texts, drawn) for _ in of_text], pa.large_binary())
            columns["decoded"] = pa.ListArray.from_arrays(offsets(drawn), pc.equal(spellings.spell(ids), wanted))
        return pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))
    schema = f"id {dict(docs.dtypes)[id_col]}, samples {SAMPLES}" + (", decoded array<boolean>" if verify else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


class PieceSpellings:
    """What the pieces of a model spell."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)

        def spelled(i: int) -> bytes:
            if vocabulary.is_byte(i):
                return bytes([int(vocabulary.id_to_piece(i)[3:5], 16)])
            return b"" if vocabulary.is_control(i) or vocabulary.is_unknown(i) else vocabulary.id_to_piece(i).replace(SPACE, " ").encode()

        spellings = [spelled(i) for i in range(vocabulary.get_piece_size())]
        self.sizes = np.array(list(map(len, spellings)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(spellings), np.uint8)

    def spell(self, rows: pa.ListArray) -> pa.LargeBinaryArray:
        """The bytes of each row of ids, without the space that a text begins with; all rows are copied at once."""
        pieces, row_ends = rows.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
        places = np.append(0, np.cumsum(self.sizes[pieces]))
        text = self.letters[np.repeat(self.starts[pieces] - places[:-1], self.sizes[pieces]) + np.arange(places[-1])]
        borders = places[np.append(0, row_ends)]
        first = borders[:-1][np.diff(borders) > 0]
        spaces = first[text[first] == ord(" ")]
        borders = borders - np.searchsorted(spaces, borders)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(np.delete(text, spaces))])


def decode_pieces(ids: Column, model_file: str | None = None) -> Column:
    """The text that an array of piece ids spells; null for null. Exact for texts without U+2581, the sign for a space."""
    with open(model_file or default_model(), "rb") as f:
        model = f.read()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spellings = PieceSpellings(model)
        for rows in batches:
            parts = [rows.slice(start, DECODED_AT_ONCE) for start in range(0, len(rows), DECODED_AT_ONCE)]
            yield pa.array([t.decode(errors="replace") if valid else None for part in parts for t, valid in zip(spellings.spell(part).to_pylist(), part.is_valid().to_pylist())], pa.string())

    return decode(ids)
