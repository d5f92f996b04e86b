"""Named corpus queries: each takes (spark, data_dir) and returns one row per document of ``documents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.llm import decontamination, exact_dedup, infill, jaccard, language, mixing, passages, quality, simhash, suffixes, toxicity
from brewline.llm.linear import labelled_texts
from brewline.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and whether it is contaminated."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document when sources weigh 3, 1, 2 in turn."""
    return mixing.plan_mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text apart from white space, and the one of each that stays."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents"))


def _fold(folds: int) -> Column:
    """A document's fold, which depends on its id only."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four folds in five of those with a language."""
    docs = _table(spark, data_dir, "documents")
    found = language.predict_languages(docs, language.fit_languages(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from three folds in four of the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    found = quality.score_quality(docs, quality.fit_quality(labelled_texts(docs, labels)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected toxicity grade of each document, learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return toxicity.score_severity(docs, toxicity.fit_severity(labelled_texts(docs, labels)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles, directly or through others."""
    return jaccard.find_similar(_table(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words or more, and what stays."""
    kept = passages.remove_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in strings of 400 bytes or more that occur elsewhere too, and what stays."""
    kept = suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits, directly or through others."""
    return simhash.find_near_copies(_table(spark, data_dir, "documents"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training, with digests of the example and of the text rebuilt from it."""
    made = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256"))
