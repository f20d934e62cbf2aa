"""Each operator over its whole table, with production parameters, as a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import bottom_sketch, decontamination, hard_negatives, languages, packing, quality_model, quality_rules, simhash, token_count, token_ids, url_filter, warc, whitening
from wardcast.session import keep_table, scratch_folder
from wardcast.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, radius=2)


def vocabulary(tokenizer_dir: str | None = None) -> str:
    """Path of the 32,000-piece vocabulary, in the folder that ``TOKENIZER_DIR`` names by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a 4,096-token context."""
    return token_count.count_tokens(_table(spark, root, "documents"), vocabulary(tokenizer_dir), max_tokens=4096)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL: national and language sections by rule, the rest by vocabulary."""
    return url_filter.judge_urls(_table(spark, root, "pages"), allow=("com/", "www.example.com/en/"), block=("example.com/en/", "net/es/", "net/fr/"), soft_hits=2)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC, then read all records back through their indexes."""
    folder = scratch_folder(spark, "warc")
    return warc.read_archives(warc.archive_pages(_table(spark, root, "pages"), folder))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in a benchmark text, ten or more in a row, with a digest of the items."""
    found = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, and whether it reads like ordinary text of some language."""
    return quality_rules.judge_quality(_table(spark, root, "documents")).drop("lang", "characters", "common")


def _remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` equal shares of the documents one is in, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, root, "documents").withColumn("held_out", _remainder("doc_id", 3) == 1)
    model = languages.train(docs.where("not held_out"))
    labelled = docs.select("doc_id", "held_out", languages.label_languages("text", model).alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), quality_model.text_statistics("text").alias("statistics"))
    docs = keep_table(docs, "statistics")
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(docs.where("not held_out").join(labels, "doc_id"))
    return docs.select("doc_id", "held_out", quality_model.quality_score("statistics", model).alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokens of all documents, with an end token each, into sequences of 4,096 to 32,768 tokens."""
    return packing.pack(_table(spark, root, "documents"), tokens=F.col("text"), encode=token_ids.encoder(vocabulary(tokenizer_dir)))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by sets of word pairs that are 80 % alike; the first of each group is kept."""
    found = bottom_sketch.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=2, similarity=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, from entries rounded down to 64ths."""
    vector = F.when(whitening.complete("embedding"), whitening.fixed_point("embedding", 64, 1_000_000))
    return whitening.whiten(_table(spark, root, "embeddings").select("vec_id", vector.alias("vector")), "vec_id", "vector", components=32)


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.  Every seventh has the label after its own, as if it were mislabelled."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.when(whitening.complete("embedding"), whitening.fixed_point("embedding", 256))
    rows = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("vector"))
    return hard_negatives.mine(rows, rows.where("id % 50 = 0"), positives=5, negatives=3, window=(50, 95))
