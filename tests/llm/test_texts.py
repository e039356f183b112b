"""License scans, periodic runs and spelling variants against plain Python versions, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from courtbook.llm import licenses, runs, spelling
from courtbook.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, label string, found long"
ODD = [(1, None, "a", 1), (2, "", None, 2), (None, "x", "b", None), (3, " \n", "c", 4)]


def _rows(spark, texts):
    return spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(texts, start=10)] + ODD, SCHEMA)


def _phrase_starts(text, phrase):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    n = len(phrase.split())
    return [i for i in range(len(words) - n + 1) if words[i:i + n] == phrase.split()]


def test_licenses_stand_where_a_search_finds_them(spark):
    rng = random.Random(3)
    filler = "the cc by mit version license under apache 2 nc été a of Software".split()
    notices = ["Under the MIT License!", "Apache License, Version 2.0", "CC BY-NC 4.0", "apache license version two", "under the mit-license"]
    texts = [" ".join(rng.choice(notices if rng.random() < 0.1 else filler) for _ in range(rng.choice([3, 40, 300]))) for _ in range(60)]
    documents = _rows(spark, texts + texts[:2])
    got = licenses.license_scan(documents).collect()
    assert len(got) == len(texts) + 2 + len(ODD)
    by_id = {r.doc_id: r for r in got}
    for row in documents.collect():
        expected = {(i, start) for i, t in enumerate(licenses.NOTICES) for start in _phrase_starts(row.text, t.text)}
        assert {(m.template, m.start) for m in by_id[row.doc_id].found if m.template < len(licenses.NOTICES)} == expected


def test_license_texts_may_lack_some_words(spark):
    whole = next(t.text for t in licenses.TEMPLATES if t.label == "bsd").split()
    long = "word " * 500
    texts = [long + " ".join(whole) + " " + long, long + " ".join(whole[1:]), " ".join(whole[:6]) + " " + long]
    got = {r.doc_id: ([m.label for m in r.found], r.score) for r in licenses.license_scan(_rows(spark, texts)).collect()}
    assert got[10] == (["bsd"], 1.0) and got[11][0] == ["bsd"] and 0.9 <= got[11][1] < 1 and got[12] == ([], 0.0)
    assert got[1] == got[2] == ([], 0.0)


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(runs.LEAST_LENGTH, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return [(start, end - start, period) for (start, end), period in sorted(found.items())]


def _periodic(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 90))]
    start, period = rng.randrange(len(words)), rng.randint(1, 12)
    return [w if i < start else words[start + (i - start) % period] if start + period <= len(words) else w for i, w in enumerate(words)]


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(5)
    sequences = [_periodic(rng) for _ in range(400)]
    for words in sequences:
        if len(words) > 1:
            assert runs.stretch_runs(np.array(words)) == _all_runs(words)
    texts = [rng.choice([" ", "\n"]).join(f"w{x}" for x in words) for words in sequences[:80]] + ["from " * 50_000]
    got = {r.doc_id: r for r in runs.periodic_runs(_rows(spark, texts)).collect()}
    for i, text in enumerate(texts[:80], start=10):
        words = text.split()
        expected = _all_runs(words)
        repeated = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(run) for run in got[i].runs] == sorted(expected, key=lambda run: (run[0], run[2]))
        assert got[i].collapsed == " ".join(word for k, word in enumerate(words) if k not in repeated)
    assert [tuple(run) for run in got[90].runs] == [(0, 50_000, 1)] and got[90].collapsed == "from"
    assert got[1].runs == [] and got[1].collapsed == "" and runs.periodic_runs(_rows(spark, []).limit(0)).isEmpty()


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcdéß"])
def test_spelling_variants_equal_all_comparisons(spark, letters):
    rng = random.Random(7)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 7))) for _ in range(150)]
    text = [rng.choice(words[:rng.randint(1, len(words))]) for _ in range(4000)]
    counts = {w: n for w, n in Counter(text).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _one_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    documents = _rows(spark, [" ".join(text[:2000]), "1".join(text[2000:]).upper().replace("É", "é").replace("SS", "ß")])
    got = {tuple(r) for r in spelling.spelling_variants(spelling.word_counts(documents)).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling.spelling_variants(spelling.word_counts(documents.limit(0))).isEmpty()


def test_many_equal_rows_and_one_that_shares_a_passage(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(150))
    documents = spark.createDataFrame([(1, passage + "x" * 3)] * 4700 + [(2, "y" + passage)], "doc_id long, text string")
    got = {(r.doc_id, bytes(r.kept)) for r in remove_repeats(documents, 100).collect()}
    assert got == {(1, b""), (2, b"y")}
