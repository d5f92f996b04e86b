"""Prepare a corpus for training in five steps.

Documents in no known language go, then copies, near copies and documents
that hold benchmark items; what is left is mixed so that its sources reach
their target weights. Each step works on what the step before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewline.llm import decontamination, exact_dedup, jaccard, language, mixing
from brewline.llm.frames import stored
from brewline.session import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language or filed under a wrong one."""
    return language.drop_unidentified(docs, language.fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of several documents that differ in white space only."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return jaccard.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for; ``copy`` numbers the repeats."""
    return mixing.mix(docs)


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
