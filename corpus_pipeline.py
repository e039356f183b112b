"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtbook.llm.language import UNDETERMINED, fit_language_classifier, language, least_score
from courtbook.llm.near_duplicates import near_duplicate_groups
from courtbook.llm.packing import packed_documents
from courtbook.llm.queries import fold, read, vocabulary
from courtbook.llm.repeats import remove_repeats
from courtbook.llm.toxicity import fit_toxicity_grammar, toxicity
from courtbook.session import limit_text_batches, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Passages of so many words are cut if they repeat, and the fewest bytes that they can take.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1


def drop_toxic(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a grammar learned from the labels."""
    limit_text_batches(spark)
    grammar = fit_toxicity_grammar(documents, read(spark, sf_dir, "labels"))
    return documents.where(toxicity(F.col("text"), grammar) < 0.5).select(*COLUMNS)


def drop_undetermined(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a known language, which goes into ``lang`` where it was null.

    The classifier learns from two of three folds. Documents that score less than nearly all labelled
    ones of the third are in no language that it knows.
    """
    limit_text_batches(spark)
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    classifier = fit_language_classifier(documents.where(~held_out))
    least = least_score(documents.where(held_out), classifier)
    found = documents.withColumn("found", language(F.col("text"), classifier))
    kept = found.where((F.coalesce("found.lang_pred", F.lit("")) != UNDETERMINED) & (F.coalesce("found.score", F.lit(1.0)) >= least))
    return kept.withColumn("lang", F.coalesce("lang", "found.lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles.

    Of repeated rows, equal in id and text, one stays.
    """
    limit_text_batches(spark)
    documents = documents.select(*COLUMNS)
    groups = near_duplicate_groups(documents)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("id")).distinct()
    kept = documents.join(first, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return kept.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of more than fifty words that several of them share."""
    limit_text_batches(spark)
    cut = remove_repeats(documents, PASSAGE_BYTES, ("doc_id", "lang", "source"), PASSAGE_WORDS)
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in pieces, each with its place in a sequence of 2048."""
    limit_text_batches(spark)
    return packed_documents(documents, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written before the next stage reads it."""
    documents = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir), name)
    return documents
