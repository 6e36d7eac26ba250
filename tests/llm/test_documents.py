"""Operators on documents, against plain versions of the same rules. All texts are made up."""

import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm.compression_toxicity import toxicity_scores, train_toxicity
from tillroll.llm.domain_mixing import document_rates, domain_members, mix_documents
from tillroll.llm.jump_shards import assign_shards
from tillroll.llm.line_templates import drop_recurring_lines
from tillroll.llm.robust_outliers import quality_verdicts
from tillroll.llm.segmentation_sampling import decode_pieces, sample_segmentations
from tillroll.llm.simhash_trees import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, template int"
WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("ra", "sto", "lin", "mek")]


def table(spark, texts, first=0):
    """Documents with two extra columns that share their names with results."""
    return spark.createDataFrame([(first + i, t, "en", "web", "own", 7) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, words=80):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, repeated rows, a null id and a long text."""
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "é ▂ 漢字 \x0b end", "one", "one", sentence(rng, 30_000)]
    rows = [*enumerate(texts), (4, "one"), (None, "one")]
    return spark.createDataFrame([(i, t, None, "web", None, None) for i, t in rows], SCHEMA)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_comparing_all_pairs(spark, odd):
    rng = random.Random(2)
    texts = [sentence(rng, 200) for _ in range(30)]
    texts += [t.upper() for t in texts[:5]] + [t + " end" for t in texts[5:25]] + ["one two", "One  two", None, ""]
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", least[i]) for i, p in enumerate(prints)}
    assert len(set(least)) < len(texts) - 10
    assert near_duplicates(odd).count() == odd.count()


def test_recurring_lines_stay_in_the_first_document_only(spark, odd):
    rng = random.Random(3)
    texts = [f"{sentence(rng)}\nPage {i} of {i + 9} printed for our readers\n\nAll rights are reserved here\n{sentence(rng)}" for i in range(6)]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert got[0].text == texts[0] and got[0].dropped_lines == 0
    for i in range(1, 6):
        first, _, _, _, last = texts[i].split("\n")
        assert (got[i].text, got[i].dropped_lines, got[i].component_id) == (f"{first}\n\n{last}", 2, "own")
    # Lines of two documents are below the limit of three; null texts stay null.
    same = {(r.doc_id, r.text) for r in drop_recurring_lines(odd).collect()}
    assert same == {(r.doc_id, r.text) for r in odd.collect()}
    assert drop_recurring_lines(odd.limit(0)).count() == 0


@pytest.mark.parametrize("size", [30, 900])
def test_common_field_values_stay_variable_in_tables_of_any_size(spark, size):
    line = "Read more stories by {} from {} on our site"
    texts = [f"{sentence(random.Random(i))}\n{line.format(WORDS[i % 10], WORDS[20 + i // 10 % 10])}" for i in range(size)]
    got = drop_recurring_lines(table(spark, texts)).agg(F.sum("dropped_lines")).first()[0]
    assert got == size - 1


def test_long_lines_of_two_documents_stay_in_the_first(spark):
    rng = random.Random(8)
    long, short = sentence(rng, 50), sentence(rng, 49)
    got = drop_recurring_lines(table(spark, [f"{own}\n{long}\n{short}" for own in ("one", "two")])).orderBy("doc_id").collect()
    assert [(r.text, r.dropped_lines) for r in got] == [(f"one\n{long}\n{short}", 0), (f"two\n{short}", 1)]


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark, odd):
    rows = spark.range(5000).withColumn("shard", F.lit("own"))
    old = {r.id: r for r in assign_shards(rows.select("id"), "id", 24).collect()}
    new = {r.id: r.shard for r in assign_shards(rows.select("id"), "id", 25).collect()}
    slots = defaultdict(list)
    for i, r in old.items():
        assert r.grown_shard == new[i] and new[i] in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 100 < sum(new[i] == 24 for i in new) < 300
    assert assign_shards(odd.select("doc_id"), "doc_id", 3).count() == odd.count()


def plain_statistics(text):
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_words_and_rejects_outliers(spark, odd):
    rng = random.Random(4)
    clean = [sentence(rng, rng.randint(60, 200)) for _ in range(200)]
    junk = ["# $ | & " * 30 + sentence(rng, 60), " ".join(["buy now today"] * 40), "too short"]
    docs = table(spark, clean + junk).union(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = quality_verdicts(docs).collect()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[r.doc_id])
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(200)) <= kept and not kept & {200, 201, 202, 1000, 1001, 1002}
    assert quality_verdicts(odd.limit(0)).count() == 0


def test_quality_judges_each_row_when_ids_are_null_or_repeat(spark):
    rng = random.Random(7)
    ids = [*range(50), *[50] * 20, *[None] * 20]
    docs = spark.createDataFrame([(i, sentence(rng), "en", "web") for i in ids], "doc_id long, text string, lang string, source string")
    got = quality_verdicts(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(ids) and all(r.kept for r in got)


def test_samples_are_distinct_and_spell_the_text(spark, odd):
    texts = ["Hello world, hello  sea", "日本 text \U0001f600 \n tab\t", "a"]
    docs = table(spark, texts, 100).union(odd)
    samples = sample_segmentations(docs, "doc_id", "text", samples=4)
    rows = samples.select("doc_id", F.posexplode("samples")).select("doc_id", "pos", "col.*").withColumn("spelled", decode_pieces(F.col("ids")))
    wanted = {r.doc_id: r.text or "" for r in docs.collect()}
    found = defaultdict(set)
    for r in rows.collect():
        assert r.spelled == wanted[r.doc_id]
        assert r.log_probability <= 1e-9 and r.log_inclusion <= 1e-9
        found[r.doc_id].add(tuple(r.ids))
    assert len(found[100]) == 4 and len(found[0]) == len(found[1]) == 1
    again = sample_segmentations(docs.repartition(3), "doc_id", "text", samples=4, verify=True)
    assert again.filter("not forall(decoded, d -> d) or size(decoded) != size(samples)").count() == 0
    ids = F.col("samples.ids")
    assert again.select("doc_id", ids).exceptAll(samples.select("doc_id", ids)).count() == 0


@pytest.mark.parametrize("quoting", [0, 1])
def test_toxicity_separates_held_out_texts(spark, odd, quoting):
    """Also where a few ordinary texts quote every insult once."""
    rng = random.Random(5)
    insults = ["zorgwit", "blarnfool", "quxidiot", "vexscum"]  # made-up insults
    texts = [" ".join(rng.choice(insults) if toxic and rng.random() < 0.2 else w for w in sentence(rng).split()) for i in range(600) for toxic in [i % 3 == 0]]
    texts = [" ".join([t, *insults]) if quoting and i % 120 == 1 and i < 400 else t for i, t in enumerate(texts)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 400, (F.col("doc_id") % 3 == 0).cast("int")).alias("toxic"))
    model = train_toxicity(docs, labels)
    held_out = [(r.score >= 0.7, r.doc_id % 3 == 0) for r in toxicity_scores(docs, model).filter("doc_id >= 400").collect()]
    assert sum(a == b for a, b in held_out) > 0.95 * len(held_out)
    assert all(0 <= r.score < 0.7 for r in toxicity_scores(odd, model).collect())


def test_rates_reach_the_target_shares(spark, odd):
    rng = random.Random(6)
    halves = {"news": WORDS[:80], "code": WORDS[80:]}
    texts = [" ".join(rng.choice(halves["news" if i % 4 else "code"]) for _ in range(60)) for i in range(400)]
    docs = table(spark, texts)
    labels = docs.filter("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 > 0, "news").otherwise("code").alias("domain"))
    rates = document_rates(domain_members(docs, labels, ["news", "code"]), [0.5, 0.5])
    tokens = rates.select("doc_id", (F.col("rate") * F.col("tokens")).alias("n")).collect()
    code = sum(r.n for r in tokens if r.doc_id % 4 == 0) / sum(r.n for r in tokens)
    assert abs(code - 0.5) < 0.05 and all(r.n >= 0 for r in tokens)
    mixed = mix_documents(docs, rates)
    assert mixed.columns == docs.columns and 0.4 < mixed.filter("doc_id % 4 = 0").count() / mixed.count() < 0.6
    assert domain_members(docs.union(odd), labels, ["news", "code"]).count() == 400 + odd.count()


def test_rare_domains_reach_large_targets(spark):
    """However often their few documents have to appear."""
    members = spark.createDataFrame([(i, 100, [0.95, 0.05] if i % 20 else [0.1, 0.9]) for i in range(400)], "doc_id long, tokens int, membership array<double>")
    rates = document_rates(members, [0.3, 0.7])
    reached = rates.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col("membership")[i]) for i in range(2))).first()
    assert abs(reached[1] / sum(reached) - 0.7) < 0.01 and rates.agg(F.max("rate")).first()[0] > 8


def test_memberships_without_a_choice_of_domains(spark, odd):
    labels = odd.select("doc_id", F.lit("news").alias("domain"))
    for docs, known, chances in ((odd, labels, [1.0, 0.0]), (odd, labels.limit(0), [0.5, 0.5]), (odd.limit(0), labels, None)):
        members = domain_members(docs, known, ["news", "code"])
        assert {tuple(r.membership) for r in members.collect()} == ({tuple(chances)} if chances else set())
        assert document_rates(members, [0.5, 0.5]).count() == docs.count()
