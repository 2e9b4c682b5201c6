"""Operators on tables that lack something: labels, languages, training texts, or all rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantflow.llm import class_ngrams, language_id, quality
from plantflow.llm.common import hash_remainder, read_documents, tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_number_signs_are_no_letters(spark):
    rows = [("the weather is fine today", "en"), ("das Wetter ist heute gut", "de")] * 5
    pieces = language_id.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train_language_model(spark.createDataFrame(rows, "text STRING, lang STRING"), pieces)
    docs = spark.createDataFrame([(1, "½ ² Ⅳ"), (2, "½ heute"), (3, "12 _")], "doc_id BIGINT, text STRING")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert found == {1: "und", 2: "de", 3: "und"}


def test_only_texts_in_learned_languages_fit(spark, sf001):
    """Sentences in other languages and random letters go, too short texts and all held-out documents stay."""
    model = language_id.fitted_on_table(spark, sf001)
    foreign = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "xqzvkj wqpzx kkjhgfq zzxcvb qwrtpsd fghjklz vbnmxz qqwzxk",  # made up for the test
    ]
    rows = spark.createDataFrame(list(enumerate([*foreign, "ok", None, "", "12"])), "doc_id BIGINT, text STRING")
    fits = {r["doc_id"]: r["fits"] for r in language_id.identify_languages(rows, model).collect()}
    assert [fits[i] for i in range(7)] == [False, False, False, True, False, False, False]
    held_out = read_documents(spark, sf001).filter(hash_remainder("doc_id", 5) == 0)
    assert language_id.identify_languages(held_out, model).filter("fits <> (lang_pred <> 'und')").count() == 0


def test_scores_are_finite_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id BIGINT, text STRING").withColumn("training", F.lit(False))
    rows = class_ngrams.score_texts(docs, "training").collect()
    assert len(rows) == 2 and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in rows)


def test_chosen_texts_are_those_of_the_whole_table(spark):
    """Labels with a clashing text column; texts repeat."""
    docs = spark.createDataFrame([(i, f"text number {i % 150}", 1) for i in range(400)], "doc_id BIGINT, text STRING, quality INT")
    labels = spark.createDataFrame([(i, i % 3 % 2, "other") for i in range(0, 400, 2)] + [(1, None, "x")], "doc_id BIGINT, quality INT, text STRING")
    chosen, totals = quality.labelled_texts(docs, labels, 20)
    joined = docs.drop("quality").join(labels.drop("text"), "doc_id").filter("quality IS NOT NULL")
    assert totals == {r["quality"]: r["count"] for r in joined.groupBy("quality").count().collect()}
    for label in (0, 1):
        expected = joined.filter(F.col("quality") == label).orderBy(F.xxhash64("text")).limit(20)
        assert sorted(r[0] for r in chosen.filter(F.col("quality") == label).select("text").collect()) == sorted(r["text"] for r in expected.collect())
    whole, some = quality.train_quality(joined, 20), quality.train_quality(chosen, 20, totals)
    assert all((whole.weights[name] == some.weights[name]).all() for name in whole.weights)


@pytest.mark.parametrize("rows", [[], [(1, "one text", None), (2, "one text", None), (3, "another", None), (None, None, None)]])
def test_pipeline_packs_an_unlabelled_or_empty_table(spark, scratch_dir, rows):
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id BIGINT, text STRING").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(str(r["doc_id"]) for r in packed.collect()) == (["2", "3", "None"] if rows else [])
