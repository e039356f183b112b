"""Learned operators on held-out rows, and jobs over empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtbook.llm import queries
from courtbook.llm.language import fit_language_classifier, language
from courtbook.llm.toxicity import ToxicityGrammar


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = queries.document_languages(spark, folder).where("held_out").join(queries.read(spark, folder, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_english_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (queries.toxicity_scores(spark, folder).where("held_out").join(queries.read(spark, folder, "labels"), "doc_id")
            .join(queries.read(spark, folder, "documents").where("lang = 'en'"), "doc_id").select("toxic", "predicted").collect())
    assert sum(row["toxic"] == row["predicted"] for row in rows) > 0.97 * len(rows)


def test_grammar_weighs_clauses_by_their_words():
    grammar = ToxicityGrammar({"idiot$": 4.0}, -5.0)
    weight = grammar.clause_weight
    assert weight("you idiot") > weight("an idiot") > weight("he never was an idiot") > weight("idiotic") == 0
    assert weight("you kill") > weight("kill the process") == 0


@pytest.mark.parametrize("text,expected", [(None, "und"), ("12 !?", "und"), ("the cat and the dog", "en")])
def test_texts_without_letters_are_undetermined(spark, text, expected):
    labelled = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"), ("x", None)], "text string, lang string")
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(language(F.col("text"), fit_language_classifier(labelled))["lang_pred"]).first()[0] == expected


def test_texts_in_no_known_language_go_and_others_stay(spark, data_root):
    documents = queries.read(spark, f"{data_root}/sf0.1", "documents").select(*corpus_pipeline.COLUMNS)
    pick = random.Random(6)
    gibberish = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(300)) for _ in range(20)]  # made up
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    foreign = spark.createDataFrame([(-k, text, None, "", len(text)) for k, text in enumerate([polish, *gibberish], 1)], documents.schema)
    kept = corpus_pipeline.drop_undetermined(spark, documents.union(foreign), "").select("doc_id").collect()
    assert sum(row["doc_id"] < 0 for row in kept) <= 1
    assert sum(row["doc_id"] >= 0 for row in kept) >= 0.99 * documents.count()


def test_stages_accept_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, str(tmp_path)).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0.6 < rows.select("doc_id").distinct().count() / queries.read(spark, f"{data_root}/sf0.001", "documents").count() <= 1
