"""Each operator over its whole table, from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.benchmark_overlap import find_overlaps
from tillroll.llm.compression_toxicity import toxicity_scores, train_toxicity
from tillroll.llm.domain_mixing import copies, document_rates, domain_members
from tillroll.llm.jump_shards import assign_shards
from tillroll.llm.lattice_neighbours import similar_vectors
from tillroll.llm.line_templates import drop_recurring_lines
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.ranked_search import best_texts
from tillroll.llm.robust_outliers import quality_verdicts
from tillroll.llm.segmentation_sampling import sample_segmentations
from tillroll.llm.simhash_trees import near_duplicates
from tillroll.llm.token_alignment import align_tokens

# Token shares wanted in the training mixture, by what the labelled documents are like.
TARGET_SHARES = {"good": 0.98, "poor": 0.01, "toxic": 0.01}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def domains_of_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, or else good or poor by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled encodings of every document, and whether each of them decodes to its text."""
    return sample_segmentations(_table(spark, folder, "documents"), "doc_id", "text", samples=2, verify=True)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones.

    A remainder of the id's checksum holds the other third out, to measure the accuracy.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(documents, _table(spark, folder, "labels").filter(~held_out))
    scores = toxicity_scores(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier document's template."""
    return drop_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to appear for the target token shares, and its chances per domain."""
    documents = _table(spark, folder, "documents")
    members = domain_members(documents, domains_of_labels(_table(spark, folder, "labels")), list(TARGET_SHARES))
    return document_rates(members, list(TARGET_SHARES.values())).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24, its place there, and its shard if there were one more."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _table(spark, folder, "documents").select("doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", 24).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word statistics and whether it is kept."""
    return quality_verdicts(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near-duplicates of its label, and its group of them."""
    return similar_vectors(_table(spark, folder, "embeddings"), threshold=0.98).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return best_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside passages of ten words that a benchmark item holds too."""
    found = find_overlaps(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("overlap.items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated")
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    aligned = align_tokens(_table(spark, folder, "documents"))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
