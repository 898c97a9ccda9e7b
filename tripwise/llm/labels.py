"""Joins of documents with labels of some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % divisor


def one_label_each(labels: DataFrame, column: str, training: Column) -> DataFrame:
    """(doc_id, label) of the ``training`` rows: one row per id, the higher of conflicting labels."""
    return (labels.where(training & F.col(column).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(column)).cast("int").alias("label")))


def sample_of_labels(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labels, drawn by a hash of their id."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
