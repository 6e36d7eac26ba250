"""The corpus pipeline on small tables with odd ids, and on empty ones. All texts are made up."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("ra", "sto", "lin", "mek")]


def text(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, a copy, a short text, and rows with a null or a shared id."""
    rows = [*((i, text(i)) for i in range(60)), (60, text(0)), (61, "too short"), (None, text(70)), (62, text(71)), (62, text(71))]
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")


def test_filtering_stages_name_documents_by_id(spark, docs):
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))
    good = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert ids(good) == [*range(61), 62, 62, None] and good.columns == docs.columns
    single = corpus_pipeline.keep_one_of_each_group(spark, good, "")
    assert ids(single) == [*range(60), 62, 62, None] and single.columns == docs.columns


@pytest.mark.parametrize("rows", [1000, 0])
def test_all_stages_run(spark, docs, tmp_path, rows):
    docs.limit(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.filter("doc_id < 40").selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) as quality", "0 as toxic").limit(rows)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "samples"]
    assert (encoded.count() > 0) == (rows > 0)
