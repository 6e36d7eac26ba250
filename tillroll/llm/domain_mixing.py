"""Mixing documents to target token shares per domain, with soft membership.

A classifier fitted on labelled documents gives every document a chance of
belonging to each domain. Each document then gets a rate, the number of times it
is to appear, such that the expected tokens of every domain match their target.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labels import pick_labels, with_texts
from tillroll.session import staged

WORD_BUCKETS = 1 << 16
# Upper bound of the labelled documents that the classifier is fitted on.
LABELLED_ROWS = 20_000
FIT_ROUNDS = 40
ROUNDS = 25
TOLERANCE = 1e-4


def _word_vectors(docs: DataFrame) -> DataFrame:
    """Hashed word counts of ``text``, scaled to length one, and its number of ``tokens``."""
    words = docs.withColumn("words", F.array_remove(F.split(F.coalesce("text", F.lit("")), "\\s+"), ""))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS).transform(words)
    return Normalizer(inputCol="counts", outputCol="features").transform(counted).withColumn("tokens", F.size("words")).drop("words", "counts", "text")


def domain_members(docs: DataFrame, labels: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``tokens`` and ``membership``, the chance of each of the ``domains`` in their order.

    ``labels`` gives the ``domain`` of some documents. Other domains and null
    texts are passed over, and a hash of the id picks at most ``LABELLED_ROWS``
    of them. If texts of only one domain are labelled, every document belongs to
    that one; without any labelled text, to all domains alike. The result is
    stored, as its users read it several times and every text costs a
    classification.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    picked = pick_labels(labels.select(id_col, number.cast("double").alias("domain")).filter("domain >= 0"), id_col, LABELLED_ROWS)
    sample = with_texts(picked, docs, id_col, text_col).select("text", "domain")
    labelled = staged(_word_vectors(sample), "labelled-words")
    vectors = _word_vectors(docs.select(F.col(id_col), F.col(text_col).alias("text")))
    known = [int(r[0]) for r in labelled.select("domain").distinct().collect()]
    if len(known) < 2:
        chances = F.array(*(F.lit(1.0 if i in known else 0.0 if known else 1 / len(domains)) for i in range(len(domains))))
        return staged(vectors.select(id_col, "tokens", chances.alias("membership")), "domain-members")
    model = LogisticRegression(labelCol="domain", family="multinomial", regParam=1e-4, maxIter=FIT_ROUNDS).fit(labelled)
    vectors = model.transform(vectors)
    # A domain behind the last labelled one has no chance of its own in the model.
    padded = F.transform(F.sequence(F.lit(0), F.lit(len(domains) - 1)), lambda i: F.coalesce(F.get(vector_to_array(vectors["probability"]), i), F.lit(0.0)))
    return staged(vectors.select(id_col, "tokens", padded.alias("membership")), "domain-members")


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the gradient ``steps`` so far, each followed by the projection onto 0 and above."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*(F.array(*map(F.lit, s.tolist())) for s in steps))

    def move(rate: Column, step: Column) -> Column:
        slope = sum((F.col("membership")[i] * step[i] for i in range(len(steps[0]))), F.lit(0.0))
        return F.greatest(rate - slope, F.lit(0.0))

    return F.aggregate(taken, F.lit(1.0), move)


def document_rates(members: DataFrame, target_shares: list[float], total_tokens: float | None = None) -> DataFrame:
    """``members`` with ``rate``, the nonnegative number of times each document is to appear.

    The rates solve a least-squares problem by projected gradient: the expected
    tokens per domain are to match ``target_shares`` of ``total_tokens`` (by
    default as many as there are). Only one number per domain travels to the
    driver in a round; a document's rate follows from its membership and the
    steps so far. A domain without any tokens can't reach its target, and the
    others then get as close as the shared documents allow.
    """
    size = len(target_shares)
    weight = lambda i: F.col("membership")[i] * F.col("tokens")
    products = members.agg(*(F.sum(weight(i) * F.col("membership")[j]) for i in range(size) for j in range(size)), F.sum("tokens")).first()
    if not products[-1]:
        return members.withColumn("rate", F.lit(1.0))
    shared = np.array(products[:-1], float).reshape(size, size)
    targets = np.array(target_shares) * (total_tokens or products[-1])
    # Scaling by the domains' shared tokens makes a step of length one the best for every domain.
    scale = np.linalg.inv(shared + 1e-6 * products[-1] * np.eye(size))
    steps: list[np.ndarray] = []
    for _ in range(ROUNDS):
        reached = np.array(members.select((_rate(steps)).alias("rate"), "membership", "tokens").agg(*(F.sum(F.col("rate") * weight(i)) for i in range(size))).first(), float)
        if np.abs(reached - targets).max() <= TOLERANCE * targets.sum():
            break
        steps.append(scale @ (reached - targets))
    return members.withColumn("rate", _rate(steps))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies with ``rate`` as its mean: the fraction decides by a hash of ``key``."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mix_documents(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as its rate says; rows without a rate stay once."""
    drawn = rates.select(F.col(id_col).alias("_id"), copies(F.col("rate"), F.col(id_col)).alias("_copies")).dropDuplicates(["_id"])
    joined = docs.join(drawn, docs[id_col] == F.col("_id"), "left").filter(F.coalesce("_copies", F.lit(1)) > 0)
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1))))).select(*(docs[c] for c in docs.columns))
