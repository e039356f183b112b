"""Ready-to-run corpus jobs: each reads the tables of a folder and returns its full result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtbook.llm import fingerprints, language, licenses, nearest, packing, repeats, tokens, toxicity, unigram, urls
from courtbook.llm.near_duplicates import near_duplicate_groups
from courtbook.session import materialize


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id in decimal, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    documents = read(spark, sf_dir, "documents")
    grammar = toxicity.fit_toxicity_grammar(documents, read(spark, sf_dir, "labels").where(fold(5) != 0))
    scores = documents.select("doc_id", toxicity.toxicity(F.col("text"), grammar).alias("score"))
    return scores.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    documents = read(spark, sf_dir, "documents")
    classifier = language.fit_language_classifier(documents.where(fold(3) != 1))
    found = documents.select("doc_id", language.language(F.col("text"), classifier).alias("found"))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "found.*")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))
    pieces = materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return unigram.count_tokens(read(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare tokenisers by."""
    path = vocabulary("word_bpe_49k.json")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = [str(x) for x in range(len(tokens.word_bpe(path).strings))]
        for ids in tokens.encoded(batches, path):
            packed = [memoryview(x).cast("I").tolist() for x in ids["ids"].to_pylist()]
            texts = [text for part in tokens.decoded(iter([ids]), path) for text in part["text"].to_pylist()]
            sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
            yield pa.record_batch([ids["doc_id"], pa.array(map(len, packed), pa.int64()),
                                   pa.array([sha(" ".join(map(numbers.__getitem__, x))) for x in packed]),
                                   pa.array(map(sha, texts), pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read(spark, sf_dir, "documents").select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


#: Sites and sections that are known to be wanted or not.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, by rule or by its path template."""
    return urls.judge_urls(read(spark, sf_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product to each vector whose id is divisible by 50."""
    vectors = nearest.usable_vectors(read(spark, sf_dir, "embeddings"))
    return nearest.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edit of it and of the next one, and how alike they are.

    The edit puts the beginning of the next document in place of the last third. ``n_near`` counts
    the other documents whose fingerprints are as near as those of texts that share 80 % of their
    five-word shingles.
    """
    def compare(rows: pa.RecordBatch, following: list[str]) -> pa.RecordBatch:
        texts = rows["text"].to_pylist()
        edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for text, after in zip(texts, following)]
        own, other, after = (fingerprints.simhash(pa.array(x, pa.string())) for x in (texts, edited, following))
        hexadecimal = lambda prints: pa.array([x.tobytes().hex() for x in prints], pa.string())
        return pa.record_batch(
            [rows["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
             hexadecimal(own), hexadecimal(other), pa.array(fingerprints.likeness(own, other)), pa.array(fingerprints.likeness(own, after))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    prints = materialize(fingerprints.map_with_next(read(spark, sf_dir, "documents"), compare, schema), "fingerprints")
    return prints.join(fingerprints.near_counts(prints), "fingerprint").select(*prints.columns, "n_near")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, directly or through others."""
    return near_duplicate_groups(read(spark, sf_dir, "documents"), length=3, percent=90)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur twice."""
    rows = repeats.remove_repeats(read(spark, sf_dir, "documents"), 400)
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names or quotes, and where its short notices stand."""
    rows = licenses.license_scan(read(spark, sf_dir, "documents"))
    short = F.filter("found", lambda match: match["template"] < len(licenses.NOTICES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return rows.withColumn("short", short).select(
        "doc_id", "n_words", F.size("short").cast("long").alias("n_base"), F.array_min("short.start").alias("first_word"),
        F.array_max("short.start").alias("last_word"), labels(F.col("short")).alias("base_labels"), labels(F.col("found")).alias("labels"), "score")


def run_digests(found: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, its longest one, and digests of all runs and of the other words."""
    longest = F.get(F.array_sort(F.transform("runs", lambda run: F.struct(
        F.negative(run["length"]).alias("minus"), run["start"].alias("start"), run["period"].alias("period")))), 0)
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    length = F.negative("longest.minus")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
