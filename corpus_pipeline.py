"""From raw documents to encoded training data, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it back for the next one.

Documents are told apart by their id. If rows share an id, a stage that drops one
of them drops all. Rows without an id can't be named, so the quality and
near-duplicate stages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.domain_mixing import document_rates, domain_members, mix_documents
from tillroll.llm.line_templates import drop_recurring_lines
from tillroll.llm.queries import TARGET_SHARES, domains_of_labels
from tillroll.llm.robust_outliers import quality_verdicts
from tillroll.llm.segmentation_sampling import sample_segmentations
from tillroll.llm.simhash_trees import near_duplicates
from tillroll.session import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far from others of their language and source."""
    rejected = quality_verdicts(docs).filter("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat the template of an earlier document's line."""
    shorter = drop_recurring_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    others = near_duplicates(docs, shingle_words=3, max_bits=3).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that tokens come near their target shares."""
    labels = domains_of_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    members = domain_members(docs, labels, list(TARGET_SHARES))
    return mix_documents(docs, document_rates(members, list(TARGET_SHARES.values())))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two distinct sampled encodings of each document."""
    return sample_segmentations(docs, "doc_id", "text", samples=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("domain mixture", mix_to_targets),
    ("sampled encodings", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table of documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, folder), f"corpus-{number}")
    return docs
