"""Group spelling variants of words: sorted rotations bring words together that differ in one character.

A word with a mark at its end is rotated so that one character comes last, and that character is left
out. Words that differ in this character alone share what remains, and so does the shorter word that
lacks it, as one of its own whole rotations. A group therefore has at most one word per character of
the alphabet, whatever the number of words.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window, functions as F

from courtbook.session import materialize, release

END = "$"


def word_counts(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` of all runs of Latin letters (A to Z lower-cased) that are long and frequent enough."""
    found = F.split("text", "[^A-Za-zÀ-ÿ]+")
    words = documents.select(F.explode(found).alias("word")).where(F.length("word") >= least_length)
    words = words.groupBy("word").count()  # most repeats end here, before letters are changed
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lower.alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)


#: What a rotation stands for: a whole word, or a word without a character. Leaving out any of several
#: equal neighbours gives the same shorter word; only the first of them counts as a way to it.
WHOLE, SKIPS, SKIPS_FIRST = 0, 1, 2


def _rotations(words: DataFrame) -> DataFrame:
    """``rest, place, kind`` of the rotations of each word, whole ones and without their last character."""
    rows = words.select("word", "place", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i"))
    before, char = F.expr("substring(word, 1, i - 1)"), F.expr("substring(word, i, 1)")
    is_first = (F.col("i") == 1) | (char != F.expr("substring(word, i - 1, 1)"))
    whole = F.struct(F.concat(F.expr("substring(word, i)"), F.lit(END), before).alias("rest"), F.lit(WHOLE).alias("kind"))
    skipping = F.struct(F.concat(F.expr("substring(word, i + 1)"), F.lit(END), before).alias("rest"),
                        F.when(is_first, SKIPS_FIRST).otherwise(SKIPS).alias("kind"))
    both = F.when(F.col("i") <= F.length("word"), F.array(whole, skipping)).otherwise(F.array(whole))
    return rows.select("place", F.explode(both).alias("r")).select("r.rest", "place", F.col("r.kind").cast("byte").alias("kind"))


def near_words(words: DataFrame) -> DataFrame:
    """``place, n_near, best``: how many words differ in one character, and the smallest place among them."""
    group, skips, first = Window.partitionBy("rest"), F.col("kind") != WHOLE, F.col("kind") == SKIPS_FIRST
    sorted_ = group.orderBy(F.col("kind") == WHOLE, "place")
    rows = _rotations(words).withColumns({
        "skips": F.count_if(skips).over(group), "firsts": F.count_if(first).over(group),
        "best_first": F.min(F.when(first, F.col("place"))).over(group), "shorter": F.min(F.when(~skips, F.col("place"))).over(group),
        "best": F.first("place").over(sorted_), "next": F.lead(F.when(skips, F.col("place"))).over(sorted_)})
    replaced = F.when(F.col("best") == F.col("place"), F.col("next")).otherwise(F.col("best"))
    shorter = F.when(first, F.col("shorter"))
    near = F.when(skips, F.col("skips") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("firsts"))
    best = F.when(skips, F.least(replaced, shorter)).otherwise(F.col("best_first"))
    rows = rows.select("place", near.alias("near"), best.alias("best")).where("near > 0")
    return rows.groupBy("place").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word in ``word, n``: its most frequent near word, if twice as frequent.

    ``root`` is where following the forms ends. Ties go to the word that comes first in code-point order.
    Words are numbered in this order of preference, so that a number stands for a word until the end.
    """
    words = materialize(words.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()), "words")
    named = lambda name: words.select(F.col("place").alias(f"{name}_place"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    near = near_words(words).withColumnRenamed("best", "form_place").join(named("form"), "form_place")
    forms = words.join(near, "place", "left")
    is_form = F.col("form_n") >= 2 * F.col("n")
    forms = materialize(forms.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n", "form_place")]), "forms")
    # Each step doubles the number of forms followed, and forms get twice as frequent each time.
    roots = materialize(forms.where("form is not null").select("place", F.col("form_place").alias("root_place")), "roots")
    while True:
        beyond = roots.select(F.col("place").alias("root_place"), F.col("root_place").alias("next"))
        further = materialize(roots.join(beyond, "root_place", "left").select(
            "place", F.coalesce("next", "root_place").alias("root_place"), F.col("next").isNotNull().alias("moved")), "roots")
        release(roots)
        roots = further
        if further.where("moved").isEmpty():
            break
    roots = roots.drop("moved").join(named("root"), "root_place")
    return forms.join(roots, "place", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
