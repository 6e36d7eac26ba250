"""Search, benchmark overlap and token alignment against plain versions. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict
from math import floor, log

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import benchmark_overlap, ranked_search
from tillroll.llm.benchmark_overlap import drop_contaminated, find_overlaps
from tillroll.llm.ranked_search import best_texts
from tillroll.llm.token_alignment import align_tokens

SCHEMA = "doc_id long, text string, rank string, overlap int, groups int, item_id string"
WORDS = ["on", "in", "the", "Vale", "río", "漢字", "x1", "42", "harbour", "don't", "a-b"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, copies, odd texts and ids, and columns that share their names with results."""
    rng = random.Random(1)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 90))) for _ in range(120)]
    texts += texts[:5] * 3 + [None, "", " \n\t", "...", "one two \x0b three ", " ".join(rng.choice(WORDS) for _ in range(20_000))]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    return spark.createDataFrame([(i, t, "own", 7, 7, "own") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def items(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    passages = [" ".join(texts[i].split()[:14]) for i in range(20)]
    rows = [*enumerate([*passages, "harbour 42", "unheard of", "x1", "", None, "the the THE"]), (1, passages[1])]
    return spark.createDataFrame(rows, "item_id long, text string")


def plain_search(docs, items, top=20):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    total = sum(1 for _, c in counted if c)
    words = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    result = set()
    for item, text in set(items):
        scored = []
        for i, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * total // words
            score = sum(floor(1000 * log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        result |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)}
    return result


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_search_equals_scoring_every_text(spark, docs, items, monkeypatch, part_bytes):
    monkeypatch.setattr(ranked_search, "PART_BYTES", part_bytes)
    monkeypatch.setattr(ranked_search, "SCORES_AT_ONCE", 300)
    got = [tuple(r) for r in best_texts(docs, items).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_search([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()])


def test_search_of_empty_tables(docs, items):
    assert best_texts(docs.limit(0), items).count() == 0
    assert best_texts(docs, items.limit(0)).count() == 0


def plain_overlap(text, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, held = words(text), set(), set()
    for item, item_text in items:
        of_item = words(item_text)
        size = min(window, len(of_item))
        windows = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at : at + size]) in windows:
                held.add(item)
                hit |= set(range(at, at + size))
    return len(own), len(hit), tuple(sorted(held))


@pytest.mark.parametrize("part_bytes,shard_words", [(1 << 22, 1 << 22), (200, 500)])
def test_overlaps_equal_comparing_all_windows(docs, items, monkeypatch, part_bytes, shard_words):
    monkeypatch.setattr(benchmark_overlap, "PART_BYTES", part_bytes)
    monkeypatch.setattr(benchmark_overlap, "SHARD_WORDS", shard_words)
    rows = [tuple(r) for r in items.collect()]
    found = find_overlaps(docs, items).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.overlap.n_words, r.overlap.n_hit, tuple(sorted(r.overlap.items))) == plain_overlap(r.text, rows)
    clean = drop_contaminated(docs, items)
    assert clean.columns == [c for c in docs.columns if c != "overlap"]
    assert clean.count() == sum(r.overlap.n_hit == 0 for r in found) > 0


def test_longest_matches_name_their_places(spark):
    item = " ".join(f"w{i}" for i in range(30))
    text = " ".join(["start", *item.split()[3:20], "gap", *item.split()[10:22], "gap", *item.split()[:9]])
    docs, items = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([("a", item)], "item_id string, text string")
    (row,) = find_overlaps(docs, items).collect()
    assert [tuple(m) for m in row.overlap.matches] == [(1, 17, "a", 3), (19, 12, "a", 10)]
    assert (row.overlap.n_hit, row.overlap["items"]) == (29, ["a"])


def test_overlaps_of_empty_tables(docs, items):
    assert find_overlaps(docs.limit(0), items).count() == 0
    assert find_overlaps(docs, items.limit(0)).filter("overlap.n_hit > 0").count() == 0


def plain_alignments(texts):
    """Groups and links of each text by whole encodings and byte places."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    result = []
    for text in texts:
        groups, links, a_end, b_end = [], [], 0, 0
        piece_ids = pieces.encode(text or "")
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in piece_ids for p in [pieces.id_to_piece(i)]]
        if text and b"".join(spelled) == (" " + text).encode():
            encoded = byte_level.encode(" " + text, add_special_tokens=False)
            # Printable stand-ins: one character for each byte of a token.
            left = [(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]
            right = [(i, len(t)) for i, t in zip(piece_ids, spelled)]
            a, b = [], []
            while left or right:
                if a_end <= b_end:
                    a.append(left[0][0])
                    a_end += left.pop(0)[1]
                else:
                    b.append(right[0][0])
                    b_end += right.pop(0)[1]
                if a_end == b_end:
                    groups.append((a, b)), links.append((a[-1], b[-1]))
                    a, b = [], []
        result.append((groups, links))
    return result


def test_alignments_equal_whole_encodings(spark):
    rng = random.Random(3)
    letters = "aeinrst  \n\t.,!'0127éñßあ漢  \x1c\x85🙂"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += ["The harbour town's market  hall\n\n  opened 2024.  ", "<|endoftext|> and </s> are words", "a ▁ b", None, "", " ", "\n", "end ", "x" * 5000, "ab" * 3000 + " end"]
    texts += texts[-10:-7]
    got = {r.doc_id: r for r in align_tokens(spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, groups int").repartition(3)).collect()}
    want = plain_alignments(texts)
    counts = Counter(pair for _, links in want for pair in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (groups, links) in enumerate(want):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        numbers = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links)
        best = sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == (*numbers, *best, listed), texts[i]
    assert not want[302][0] and len(want[301][0]) > 5


def test_alignments_of_empty_and_odd_tables(docs):
    assert align_tokens(docs.limit(0)).count() == 0
    found = align_tokens(docs)
    assert found.count() == docs.count() and found.filter(F.col("doc_id").isNull()).first().n_a > 0
