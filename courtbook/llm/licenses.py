"""Find license notices and license texts in documents by an exact set-similarity join.

Templates and blocks of text are sets of words, ordered from the rarest word in the corpus to the
most frequent one. A block can only hold a share of a template if the first words of both meet, so
blocks are joined with the templates on these alone, and filters on length and position drop most of
what meets. Only Spark's own functions run here. A text's words must fit in a task's memory.
"""

from __future__ import annotations

import string
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from courtbook.session import materialize


class Template(NamedTuple):
    """Words that show a license: as one phrase if ``phrase``, else most of them near each other."""

    label: str
    text: str
    phrase: bool = True


#: Short notices that name a license.
NOTICES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

#: Other notices, and the opening words of license texts.
TEMPLATES = (
    *NOTICES,
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl-3", "gnu lesser general public license version 3"),
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files to deal in the software without restriction", phrase=False),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
             "following conditions are met", phrase=False),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             phrase=False),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at apache org",
             phrase=False),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
             "license as published by the free software foundation", phrase=False),
    Template("unlicense", "this is free and unencumbered software released into the public domain", phrase=False),
)


def words(text: Column) -> Column:
    """Runs of letters and digits; only A to Z are lower-cased, and all beyond ASCII is a letter."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _strings(values) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def license_scan(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Every document with the licenses found in it.

    A block is as many words as twice the longest template, and starts every so many words. It holds a
    template if it has the share ``threshold`` of its words; a phrase must then also stand there as a
    whole. Returns ``doc_id, n_words, score`` (the largest share found, else 0) and ``found``, an array
    of ``label, template, start``, where ``start`` is the phrase's place in words and null for others.
    A null or empty text has no words. Repeated rows each get the same result.
    """
    sets = [set(t.text.split()) for t in templates]
    known = sorted(set().union(*sets))
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    seen = materialize(documents.select(*key, words(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", _strings(known)).alias("known")), "words")

    # The order of words by the number of documents that hold them, and each template's first words in it.
    counts = {row[0]: row[1] for row in seen.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    order = sorted(known, key=lambda word: (counts.get(word, 0), word))
    rank = {word: i for i, word in enumerate(order)}
    sorted_sets = [sorted(rank[word] for word in words_) for words_ in sets]
    needed = [ceil(threshold * len(ranks)) for ranks in sorted_sets]
    first = [(ranks[i], i, number, len(ranks), least) for number, (ranks, least) in enumerate(zip(sorted_sets, needed))
             for i in range(len(ranks) - least + 1)]
    first_words = _strings(order[i] for i in sorted({row[0] for row in first}))
    first = documents.sparkSession.createDataFrame(first, "rank int, at int, template int, size int, needed int")

    step = max(len(t.text.split()) for t in templates)
    rows = documents.select(*key, words(F.col("text")).alias("words")).where(F.arrays_overlap("words", first_words))
    blocks = F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(step)), lambda start: F.slice("words", start, F.lit(2 * step)))
    rows = rows.select("doc_id", "text_hash", F.posexplode(blocks).alias("block", "words"))
    rows = rows.where(F.arrays_overlap("words", first_words))
    ranks = F.transform(F.array_intersect("words", _strings(known)), lambda word: F.array_position(_strings(order), word).cast("int") - 1)
    rows = rows.withColumn("ranks", F.array_sort(ranks))
    met = rows.select("*", F.size("ranks").alias("n"), F.posexplode("ranks").alias("place", "rank")).join(F.broadcast(first), "rank")
    met = met.where((F.col("n") >= F.col("needed")) & (1 + F.least(F.col("size") - F.col("at"), F.col("n") - F.col("place")) - 1 >= F.col("needed")))

    template = lambda values: F.get(F.array(*values), F.col("template"))
    wanted = template([F.array(*map(F.lit, ranks)) for ranks in sorted_sets])
    met = met.where(~F.arrays_overlap(F.slice("ranks", F.lit(1), F.col("place")), wanted))  # only where they meet first
    share = F.size(F.array_intersect("ranks", wanted)) / F.col("size")
    phrase = template([_strings(t.text.split() if t.phrase else []) for t in templates])
    starts = F.filter(F.sequence(F.lit(1), F.least(F.lit(step), F.size("words"))), lambda i: F.slice("words", i, F.size("phrase")) == F.col("phrase"))
    held = met.withColumns({"share": share, "phrase": phrase}).where(F.col("share") >= threshold)
    held = held.withColumn("starts", F.when(F.size("phrase") == 0, F.array(F.lit(None).cast("int"))).otherwise(starts))
    held = held.select("doc_id", "text_hash", "template", "share", F.explode("starts").alias("start"),
                       (F.col("block").cast("long") * step - 1).alias("before"))
    found = F.struct(template([F.lit(t.label) for t in templates]).alias("label"), "template", (F.col("before") + F.col("start")).alias("start"))
    found = held.groupBy("doc_id", "text_hash").agg(F.max("share").alias("score"), F.sort_array(F.collect_set(found)).alias("found"))
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
    nothing = F.array().cast(found.schema["found"].dataType)
    return seen.alias("a").join(found.alias("b"), same, "left").select(
        "a.doc_id", "n_words", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("found", nothing).alias("found"))
