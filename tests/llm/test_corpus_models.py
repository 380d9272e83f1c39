"""Held-out accuracy of the classifiers and the whole pipeline on the small tables."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rewardloom.llm import language_id, queries, toxicity

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.95),
                                                 (queries.toxicity_scores, "toxic", 0.9)])
def test_held_out_labels(spark, query, label, least):
    scored = query(spark, SMALL).where("held_out").join(queries.table(spark, SMALL, "labels"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_held_out_languages(spark):
    found = queries.language_predictions(spark, SMALL).where("held_out")
    found = found.join(queries.table(spark, SMALL, "documents").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.98


def test_odd_texts_are_scored(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "123 !?"), (4, "the word"), (4, "the word"), (None, "x")])
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert sorted(r.lang_pred for r in found) == ["en", "en", "en", "und", "und", "und"]
    none = spark.createDataFrame([], "doc_id bigint, label int")
    scores = docs.select(toxicity.toxicity(docs, toxicity.train(docs, none)).alias("score")).collect()
    assert [r.score for r in scores] == [0.5] * 6


def test_every_document_counts_for_trigram_weights(spark):
    """Made-up texts, most of them in one language."""
    rows = [(i, f"word{chr(97 + i % 26)} text", "de" if i % 10 == 0 else "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    seen = sum((language_id.counts(t.encode()) > 0).astype(int) for _, t, _ in rows)
    idf = language_id.train(docs, sample_rows=5).idf
    assert np.allclose(idf, np.log((1 + len(rows)) / (1 + seen)) + 1)


def test_far_texts_have_no_language(spark):
    rows = queries.table(spark, SMALL, "documents").where("lang = 'en'")
    model = language_id.train(rows)
    far = spark.createDataFrame([(1, "щука жила под мостом"), (2, "zqx qxz xzq zzqx")], "doc_id bigint, text string")
    assert [r.lang_pred for r in language_id.identify(far, model).collect()] == ["und", "und"]
    assert [r.lang_pred for r in language_id.identify(far, model, 0.0).collect()] == ["en", "en"]
    assert language_id.identify(rows, model).where("lang_pred = 'en'").count() >= 0.97 * rows.where("text IS NOT NULL").count()


def test_neutral_mentions_of_a_group_score_low(spark, documents):
    """Made-up sentences: insults name one group, and so do few harmless ones."""
    rows = [(i, f"awful nasty refugee number{i}") for i in range(40)]
    rows += [(100 + i, f"kind person met number{i}") for i in range(200)] + [(400 + i, "a young doctor spoke") for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i, _ in rows], "doc_id bigint, label int")
    docs, neutral = documents(rows), documents([(1, "the refugee met a person")])
    plain, fair = (neutral.select(toxicity.toxicity(neutral, toxicity.train(docs, labels, penalty=p))).first()[0]
                   for p in (0.0, 20.0))
    assert fair < plain


def test_a_wide_toxic_vocabulary_is_learned(spark, documents):
    """Made-up words: 600 insults, two of them in each toxic text, among 3000 harmless words."""
    draw = random.Random(4)
    word = lambda kind, n: f"{'bcdfghjklm'[n // 100 % 10]}{kind}{'pqrstvwxyz'[n // 10 % 10]}{'aeiouklmnr'[n % 10]}{n // 1000}"
    harmless, insults = ([word(kind, n) for n in range(size)] for kind, size in (("o", 3000), ("urgh", 600)))

    def text(toxic):
        return " ".join(draw.choices(harmless, k=18) + toxic * draw.sample(insults, 2))

    rows = [(i, text(i % 5 == 0)) for i in range(8000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id bigint, label int")
    docs = documents(rows)
    scores = docs.select("doc_id", toxicity.toxicity(docs, toxicity.train(docs, labels.where("doc_id < 6000"))).alias("score"))
    new = scores.where("doc_id >= 6000").select((F.col("doc_id") % 5 == 0).alias("toxic"), (F.col("score") >= 0.3).alias("found")).collect()
    assert sum(r.found for r in new if r.toxic) >= 0.95 * sum(r.toxic for r in new)
    assert sum(r.found for r in new if not r.toxic) <= 0.01 * len(new)


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(1, 1), (2, 1)], [(99, 0)]])
def test_toxicity_stage_refuses_labels_that_teach_nothing(spark, documents, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents([(i, f"a kind word number{i}") for i in range(8)])
    with pytest.raises(ValueError, match="no toxicity classifier"):
        corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    assert corpus_pipeline.without_toxic(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_pipeline_packs_clean_documents(spark):
    pieces = corpus_pipeline.run(spark, SMALL)
    kept, every = pieces.select("doc_id").distinct().count(), queries.table(spark, SMALL, "documents").count()
    assert 0.7 * every < kept < every
