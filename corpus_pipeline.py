"""Prepare a training corpus: five stages from raw documents to a weighted mix.

Each stage takes (spark, documents, source folder) and returns the documents it keeps, with
their columns unchanged; the last one adds how many words each document contributes. Stages
are written as Parquet to the shared folder and read back, so each starts from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerkit.llm import decontamination, mixing, personal_data, simhash, toxicity
from wagerkit.llm.staging import staged
from wagerkit.sources import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects."""
    labels = toxicity.training_labels(read_source(spark, sf_dir, "labels"))
    return toxicity.keep_civil(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by the name of its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, some more than once, so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in order to the ``documents`` table below ``sf_dir``."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
