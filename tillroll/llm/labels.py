"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_labels(labels: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` of the labels, chosen by a hash of their id; the same ones in every run."""
    return labels.filter(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(rows)


def with_texts(picked: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``picked`` labels with the ``text`` of their documents, without null texts.

    The labels are few enough to be broadcast, so the documents aren't shuffled.
    """
    texts = docs.select(id_col, F.col(text_col).alias("text")).filter("text is not null")
    return texts.join(F.broadcast(picked), id_col)
