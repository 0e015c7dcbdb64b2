"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_of(doc_id: Column, parts: int) -> Column:
    """A stable split number from 0 to ``parts`` - 1 per document: CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % parts


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, as columns ``order``, ``target``, ``text``.

    ``labels`` holds ``doc_id`` and a 0/1 column named ``label``; other values and null ids
    are left out, and an id labelled both ways counts as 1. Documents are picked by a hash of
    their id, so the sample is the same on every run. The chosen ids are few by construction,
    which is why they may be broadcast; document texts are not shuffled.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("target"))
        .withColumn("order", F.xxhash64("doc_id"))
        .orderBy("order")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(known), "doc_id").select("order", "target", "text")
