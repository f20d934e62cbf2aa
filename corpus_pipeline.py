"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage works on all that the one before it kept.  A stage takes the session,
the documents and the folder of source tables; all but the last return the
documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import decontamination, languages, packing, quality_model, simhash, token_ids
from wardcast.llm.queries import vocabulary
from wardcast.session import keep_table
from wardcast.sources.tables import table_path


def _keep_where(docs: DataFrame, found: Column, condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds, where ``found`` is what was computed for each."""
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where(condition).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5.  It learns from all labels in ``root``."""
    labels = spark.read.parquet(table_path(root, "labels")).where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    statistics = docs.select("doc_id", quality_model.text_statistics("text").alias("statistics"))  # these are joined, not the texts
    model = quality_model.fit(keep_table(statistics.join(labels, "doc_id").select("label", "statistics"), "statistics"))
    return _keep_where(docs, quality_model.quality_score(quality_model.text_statistics("text"), model), "found >= 0.5")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language, and those of which no language has at least half of the letters.

    Languages are learned from the documents that name theirs.  If none does, there
    is nothing to tell languages apart by, and all documents stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    return _keep_where(docs, languages.label_languages("text", languages.train(docs)), "found.lang <> 'und' and found.score >= 0.5")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=3, radius=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of ten or more words that benchmark texts have too, and count the characters again."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    cleaned = decontamination.remove_leaks(docs, benchmark, width=10)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of the cleaned texts, each text followed by an end token, into training sequences.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return packing.pack(docs, tokens=F.col("text"), encode=token_ids.encoder(vocabulary()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
