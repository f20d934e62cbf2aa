"""The stages of the corpus pipeline on small tables; their texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardcast.llm import packing, token_ids
from wardcast.llm.queries import vocabulary

ENGLISH = "the cat and a dog went to see what was in that old house by the sea when it rained".split()
SPANISH = "el perro y la gata fueron a ver lo que estaba en esa casa vieja del mar cuando llovía".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    choice = random.Random(5)
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for i in range(120):
        words = choice.choices((ENGLISH, SPANISH)[i % 2], k=80)
        text = " ".join(words) + "." if i % 3 else "$$ ## " * 60
        rows.append((i, text, ("en", "es")[i % 2], text[:3], "kept", len(text)))
    leak = " ".join(f"question{i}" for i in range(12))
    halves = [" ".join(choice.choices(SPANISH, k=90)) for _ in range(2)]
    rows += [(200, f"{halves[0]} {leak} {halves[1]}.", "es", "x", "kept", 1), (201, rows[1][1], "es", "x", "kept", 1), (202, None, "en", "x", "kept", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _label string, found string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def text_of(pieces) -> str:
    return token_ids.load(vocabulary()).decode(np.concatenate(list(pieces)).tolist())


def test_all_stages_keep_ordinary_documents_whole(spark, tables):
    packed = corpus_pipeline.run(spark, tables).toPandas()
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    joined = packed.sort_values("piece").groupby("doc_id")["tokens"].apply(text_of)
    assert set(joined.index) - {200} == {i for i in range(120) if i % 3}
    assert all(joined[i] == texts[i] for i in joined.index if i != 200)
    assert 200 in joined.index and "question" not in joined[200]


def test_documents_stay_when_none_names_its_language(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, tables)
    assert kept.count() == docs.count()


def test_columns_named_like_results_come_through(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("_label", "found").collect()} <= {tuple(r) for r in docs.select("_label", "found").collect()}


def test_an_empty_table_packs_to_nothing(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.count() == 0


def test_pieces_of_a_very_long_document_join_to_it(spark):
    text = np.random.default_rng(1).integers(97, 122, 5_000_000).astype(np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, text), (2, None), (3, "é")], "doc_id int, text string")
    packed = packing.pack(docs, tokens=F.transform(F.split("text", ""), F.ascii)).toPandas()
    joined = packed.sort_values("piece").groupby("doc_id")["tokens"].apply(lambda x: "".join(map(chr, np.concatenate(list(x)))))
    assert joined.to_dict() == {1: text, 2: "", 3: "é"}
