"""Which tokens of one tokenizer stand for the same text as those of another.

A text's tokens cover its bytes, which gives one sparse token-by-byte matrix
per tokenizer. The product of one with the other's transpose, row by row, links
tokens that share bytes. Where tokens of both end together, the text is cut
into groups: the smallest stretches that both tokenizers spell with whole
tokens. All tokens of a group are linked through it.

No token of either vocabulary holds a space after another character, so what
lies between such spaces is spelled alike in every text. Each of these words is
aligned once, and texts are put together from their words.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary cuts a text before merging bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word starts with the space before it, and goes on over line ends and other white space.
WORDS = re.compile(r"\s*\S+(?:(?! )\s+\S*)*|\s+")
REACHES_INTO_SPACE = re.compile(r"\S ")
# Both bound the memory of a Python worker.
CHARACTERS_AT_ONCE = 1 << 20
MOST_WORDS = 1 << 19
PIECE_SPACE = "▁"


@dataclass
class CsrMatrix:
    """A sparse matrix by rows: row i holds ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, columns: int) -> CsrMatrix:
        order = np.argsort(self.columns, kind="stable")
        starts = np.searchsorted(self.columns[order], np.arange(columns + 1))
        return CsrMatrix(starts, self.row_numbers()[order], self.values[order])

    def times(self, other: CsrMatrix, columns: int) -> CsrMatrix:
        """The product by Gustavson's method: each row adds up the other's rows that its entries name."""
        sizes = np.diff(other.starts)[self.columns]
        entry = np.repeat(np.arange(len(self.columns)), sizes)
        taken = other.starts[self.columns][entry] + np.arange(len(entry)) - (np.cumsum(sizes) - sizes)[entry]
        cell = self.row_numbers()[entry] * columns + other.columns[taken]
        values = self.values[entry] * other.values[taken]
        order = np.argsort(cell, kind="stable")
        first = np.flatnonzero(np.diff(cell[order], prepend=-1))
        cells = cell[order][first]
        sums = np.add.reduceat(values[order], first) if len(first) else values
        return CsrMatrix(np.searchsorted(cells, np.arange(len(self.starts)) * columns), cells % columns, sums)


def byte_incidence(ends: np.ndarray) -> CsrMatrix:
    """Tokens by bytes, for tokens that cover a text and end at these places."""
    size = int(ends[-1]) if len(ends) else 0
    return CsrMatrix(np.append(0, ends), np.arange(size), np.ones(size, np.int64))


def byte_vocabulary(file: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary file, without its special tokens."""
    # Bytes that aren't printable stand as the characters from 256 on, in their order.
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    with open(file, encoding="utf-8") as f:
        tokenizer = json.load(f)
    special = {t["id"] for t in tokenizer["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if i not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The text that each piece stands for."""

    def spelled(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(PIECE_SPACE, " ").encode()

    return [spelled(i) for i in range(pieces.get_piece_size())]


class AlignedWords:
    """The words of the texts seen lately, each aligned once.

    Per word (rows of ``sums``): A tokens, B tokens, groups, links, best links
    and summed counts. A word that can't be spelled has none. The last two, and
    the lists of ``groups``, need the ``pair_counts`` of all texts.
    """

    def __init__(self, vocabulary: dict[bytes, int], model: bytes, pair_counts: tuple[np.ndarray, np.ndarray] | None = None):
        self.byte_tokens = tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.a_size[i] = len(token)
        self.b_bytes = piece_bytes(self.pieces)
        self.b_size = np.array(list(map(len, self.b_bytes)), np.int64)
        if any(REACHES_INTO_SPACE.search(t.decode(errors="replace")) for t in chain(vocabulary, self.b_bytes)):
            raise ValueError("a token holds a space after another character")
        self.pairs, self.counts = pair_counts or (np.empty(0, np.int64), np.empty(0, np.int64))
        self.highest = np.zeros(len(self.b_bytes), np.int64)
        np.maximum.at(self.highest, self.pairs % len(self.b_bytes), self.counts)
        self._clear()

    def _clear(self) -> None:
        self.number = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.sums = np.zeros((0, 6), np.int64)
        self.link_of, self.link_pair = [], []  # words and pairs of links, in parts

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts, and where each text's words start among them."""
        words = [WORDS.findall(" " + t) if t else [] for t in texts]
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64)
        if new := len(self.number) - known:
            self._add(list(islice(reversed(self.number), new))[::-1])
        return numbers, np.cumsum([0, *map(len, words)])

    def _add(self, words: list[str]) -> None:
        first = len(self.groups)
        self.groups += [""] * len(words)
        self.sums = np.concatenate([self.sums, np.zeros((len(words), 6), np.int64)])
        # A word that ends a text in white space would join the next one's, and the sign for a space isn't spelled as itself.
        alone = [i for i, w in enumerate(words) if w[-1].isspace() or PIECE_SPACE in w]
        together = sorted(set(range(len(words))) - set(alone))
        for part in [together, *([i] for i in alone)]:
            if part:
                self._align(np.array(part) + first, [words[i] for i in part])

    def _align(self, numbers: np.ndarray, words: list[str]) -> None:
        """Align words that spell a text of their own when put together."""
        # The pieces add a space before the text, so it starts with a word of its own that is then left out.
        text = "".join([" .", *words])
        a, b = np.array(self.byte_tokens.encode_ordinary(text)), np.array(self.pieces.encode(text[1:]))
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != text.encode():
            if len(words) > 1:
                half = len(words) // 2
                self._align(numbers[:half], words[:half]), self._align(numbers[half:], words[half:])
            return
        a_end, b_end = np.cumsum(self.a_size[a]) - 2, np.cumsum(self.b_size[b]) - 2
        a, b, a_end, b_end = a[a_end > 0], b[b_end > 0], a_end[a_end > 0], b_end[b_end > 0]
        word_end = np.cumsum([len(w.encode()) for w in words])
        shared = byte_incidence(a_end).times(byte_incidence(b_end).transposed(int(b_end[-1])), len(b))
        left, right = shared.row_numbers(), shared.columns
        together = a_end[left] == b_end[right]
        left, right = left[together], right[together]
        # Each link of tokens that end together ends a group.
        word = np.searchsorted(word_end, a_end[left])
        pair = a[left] * len(self.b_bytes) + b[right]
        self.link_of.append(numbers[word]), self.link_pair.append(pair)
        per_word = lambda places, weights=None: np.bincount(places, weights, len(words)).astype(np.int64)
        columns = [per_word(np.searchsorted(word_end, a_end)), per_word(np.searchsorted(word_end, b_end)), per_word(word), per_word(word)]
        if len(self.pairs):
            found = self.counts[np.searchsorted(self.pairs, pair)]
            sums = np.zeros(len(words), np.int64)
            np.add.at(sums, word, found)
            columns += [per_word(word[found == self.highest[b[right]]]), sums]
            self._list_groups(numbers, a.tolist(), b.tolist(), left + 1, right + 1, word)
        self.sums[numbers, : len(columns)] = np.stack(columns, axis=1)

    def _list_groups(self, numbers: np.ndarray, a: list[int], b: list[int], a_cuts: np.ndarray, b_cuts: np.ndarray, word: np.ndarray) -> None:
        """Write down the groups of each word. They end at the cuts and are in the given words."""
        groups = [f"{a[i - 1]}|{b[j - 1]}" for i, j in zip(a_cuts.tolist(), b_cuts.tolist())]
        a_start, b_start = np.append(0, a_cuts[:-1]), np.append(0, b_cuts[:-1])
        for g in np.flatnonzero((a_cuts - a_start > 1) | (b_cuts - b_start > 1)).tolist():
            groups[g] = ",".join(map(str, a[a_start[g] : a_cuts[g]])) + "|" + ",".join(map(str, b[b_start[g] : b_cuts[g]]))
        borders = np.searchsorted(word, np.arange(len(numbers) + 1)).tolist()
        for number, start, end in zip(numbers.tolist(), borders, borders[1:]):
            self.groups[number] = ";".join(groups[start:end])

    def pair_counts(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs and their links, if each word occurs so many ``times``."""
        if not self.link_of:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        pairs, place = np.unique(np.concatenate(self.link_pair), return_inverse=True)
        links = np.zeros(len(pairs), np.int64)
        np.add.at(links, place, times[np.concatenate(self.link_of)])
        return pairs[links > 0], links[links > 0]

    def spelled(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each text has words, all of which both vocabularies spell."""
        odd = self.sums[numbers, 0] == 0
        return (np.diff(np.append(0, np.cumsum(odd))[starts]) == 0) & (np.diff(starts) > 0)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in lists of bounded length; a longer text is alone. With the place of each list's first text."""
    sums = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy()) // CHARACTERS_AT_ONCE
    borders = [0, *(np.flatnonzero(np.diff(sums)) + 1).tolist(), len(sums)]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield start, [t or "" for t in texts.slice(start, end - start).to_pylist()]


def _files(byte_file: str | None, piece_file: str | None) -> tuple[dict[bytes, int], bytes]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return byte_vocabulary(byte_file or os.path.join(folder, "byte_bpe_50k.json")), f.read()


def count_links(docs: DataFrame, text_col: str = "text", byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How many ``links`` in all texts hold each pair of token ids, ``a`` and ``b``, linked by ending together.

    Each task adds up its words first. Of two tokens that end together, one
    spells the end of the other, so there are no more pairs than endings of
    tokens, about 600,000 for vocabularies of 50,000 and 32,000 tokens.
    """
    vocabulary, model = _files(byte_file, piece_file)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = AlignedWords(vocabulary, model)
        times = np.zeros(0, np.int64)

        def result() -> pa.RecordBatch:
            pairs, links = words.pair_counts(times)
            columns = pairs // len(words.b_bytes), pairs % len(words.b_bytes), links
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "links"])

        for batch in batches:
            for _, texts in _slices(batch.column(0)):
                numbers, starts = words.look_up(texts)
                counted = numbers[np.repeat(words.spelled(numbers, starts), np.diff(starts))]
                times = np.append(times, np.zeros(len(words.groups) - len(times), np.int64)) + np.bincount(counted, minlength=len(words.groups))
                if len(words.groups) > MOST_WORDS:
                    yield result()
                    words._clear()
                    times = times[:0]
        yield result()

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(add_up, "a long, b long, links long")
    return parts.groupBy("a", "b").agg(F.sum("links").alias("links"))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Each text's alignment of its byte-level tokens (A) with its SentencePiece tokens (B).

    Columns: ``id_col``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``,
    the pairs of tokens that end together; ``n_best``, the links whose pair is
    the most frequent one of its B token in all texts, ties included;
    ``count_sum``, the frequencies of all links' pairs; and ``groups``, the ids
    in order, such as ``a1,a2|b1;a3|b2,b3``.

    Both read a space before the text. Strings of special tokens are plain
    text. Null and empty texts, and texts that the B vocabulary can't spell
    (those with U+2581, its sign for a space), have no tokens: all numbers are
    0 and ``groups`` is empty. Rows are handled one by one, so ids may repeat
    or be null. Other columns are ignored.
    """
    vocabulary, model = _files(byte_file, piece_file)
    counts = count_links(docs, text_col, byte_file, piece_file).toArrow()
    a, b, links = (counts.column(c).to_numpy() for c in ("a", "b", "links"))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    order = np.argsort(a * pieces + b)
    pair_counts = docs.sparkSession.sparkContext.broadcast(((a * pieces + b)[order], links[order]))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = AlignedWords(vocabulary, model, pair_counts.value)
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                numbers, starts = words.look_up(texts)
                spelled = words.spelled(numbers, starts)
                sums = np.diff(np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(words.sums[numbers], axis=0)])[starts], axis=0) * spelled[:, None]
                listed = numbers.tolist()
                groups = [";".join(map(words.groups.__getitem__, listed[i:j])) if ok else "" for ok, i, j in zip(spelled, starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *(pa.array(c) for c in sums.T), pa.array(groups, pa.string())], ["id", *names, "groups"])
                if len(words.groups) > MOST_WORDS:
                    words._clear()

    schema = f"id {dict(docs.dtypes)[id_col]}, {', '.join(f'{n} long' for n in names)}, groups string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, schema).withColumnRenamed("id", id_col)
