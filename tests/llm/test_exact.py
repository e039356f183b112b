"""Operators with one right result, against plain versions over small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from courtbook.llm import fingerprints, nearest, packing, repeats, tokens, unigram, urls
from courtbook.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, ids string"


def made_up_texts(seed: int = 7) -> list[tuple]:
    """Made-up documents: copies, edits, shared passages, repeated rows, nulls, and one long text."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 5)))
    base = [" ".join(word() for _ in range(pick.randint(0, 60))) for _ in range(25)]
    texts = base + base[:5]
    for text in base:
        parts = text.split()
        if len(parts) > 3:
            parts[pick.randrange(len(parts))] = word()
            texts += [" ".join(parts), base[3] + " " + text]
    texts += ["", " \t", None, "a", "A", "b b b b b b b b b b b b", " ".join(base) * 20]
    rows = [(k, text, None, "x") for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, base[1], "en", "x"), (3, base[2], "en", "x")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def key(row):
    return tuple((x is not None, x) for x in row)


def test_ids_and_decoded_text_equal_the_librarys(vocabulary):
    library, own = Tokenizer.from_file(vocabulary), tokens.word_bpe(vocabulary)
    pick = random.Random(1)
    parts = ["a", "B", "Σ", "İ", "e\u0301", "\u0301", " ", "\n", "\x1c", "\x85", "\xa0", "\u200b", "'s", "'T", "!", "\0", "1", "²", "中", "ß", "ing",
             "<|endoftext|>", "<|", "한", "😀", "the"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_packing_merges_words_as_the_library_does(vocabulary):
    """New words go to the library's model alone, and mixed text made up for the test gets the ids of the whole library."""
    library = Tokenizer.from_file(vocabulary)
    texts = ["", "a\0b \0", "<|endoftext|>x it's", "\u0130stanbul \u03a3", "e\u0301 \u0301a", "\u4e2d\u6587 12", "\x1c a\x1cb \x85", "\U0001f600 Na\u00efve!"]
    rows = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    found = [np.frombuffer(ids, "<u4").tolist() for _, ids in packing.encoded(iter([rows]), vocabulary)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert packing.LibraryBpe(vocabulary).merge(b"sequences") == library.encode("sequences", add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(documents, vocabulary):
    rows = packing.packed_documents(documents, vocabulary, 64).collect()
    sequences, whole = defaultdict(list), Counter()
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        whole[row["doc_id"]] += row["length"]
        assert len(row["ids"]) == 4 * row["length"]
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    encoder = tokens.word_bpe(vocabulary)
    expected = Counter()
    for doc_id, text, *_ in made_up_texts():
        expected[doc_id] += len(encoder.encode(text or "")) // 4 + 1
    assert whole == expected
    assert len(sequences) <= 1.1 * sum(whole.values()) / 64 + 1


@pytest.mark.parametrize("length,percent", [(3, 90), (2, 60)])
def test_near_duplicate_groups_equal_all_comparisons(documents, length, percent):
    rows = made_up_texts()
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + length]) for k in range(len(words) - length + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if x == group[a] else x for x in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = [(row[0], len(own), smallest[g]) for row, own, g in zip(rows, sets, group)]
    assert sorted(map(tuple, near_duplicate_groups(documents, length, percent).collect()), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("length,rivals", [(24, 500), (24, 1), (9, 500)])
def test_removed_bytes_equal_a_count_of_all_windows(documents, monkeypatch, length, rivals):
    monkeypatch.setattr(repeats, "RIVALS", rivals)
    rows = [(doc_id, (text or "").encode()) for doc_id, text, *_ in made_up_texts()]
    counts = Counter(text[k:k + length] for _, text in rows for k in range(len(text) - length + 1))
    expected = []
    for doc_id, text in rows:
        gone = {k + i for k in range(len(text) - length + 1) if counts[text[k:k + length]] > 1 for i in range(length)}
        expected.append((doc_id, len(text), sum(k - 1 not in gone for k in gone), bytes(x for k, x in enumerate(text) if k not in gone)))
    found = [(row["doc_id"], row["n_bytes"], len(row["removed"]), bytes(row["kept"])) for row in repeats.remove_repeats(documents, length).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_repeated_passages_are_measured_in_words(spark):
    pick = random.Random(8)
    words = lambda n, size: " ".join("".join(pick.choices("abcdefghijklmnop", k=size)) for _ in range(n))
    short, least, few, one, two = words(55, 2), words(51, 1), words(40, 9), words(30, 6), words(30, 6)
    own = [words(20, 7) for _ in range(12)]
    texts = [f"{own[0]} {short} {own[1]}", f"{own[2]} {short} {own[3]}", f"{own[4]} {few} {own[5]}", f"{own[6]} {few} {own[7]}",
             f"{own[8]} {one} {two}", f"{one} {own[9]}", f"{two} {own[10]}", f"{least}", f"{least} {own[11]}"]
    table = spark.createDataFrame([(k, text, "en", "", len(text)) for k, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    letters = lambda *parts: "".join(parts).replace(" ", "")  # the spaces around a passage go with it
    kept = {row["doc_id"]: letters(row["text"]) for row in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    assert kept == {0: letters(own[0], own[1]), 1: letters(own[2], own[3]), 7: "", 8: letters(own[11]),
                    **{k: letters(texts[k]) for k in range(2, 7)}}


def test_nearest_vectors_equal_all_products(spark):
    pick = np.random.default_rng(5)
    rows = [(k, [float(x) for x in pick.integers(-3, 4, 6) / 8], None) for k in range(120)]
    odd = [(200, None, 1), (201, [1.0, None], 1), (202, [float("nan")] * 6, 1), (203, [], 1), (204, [1.0, 2.0], 1), (205, [1e30] * 6, 1)]
    vectors = nearest.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int").repartition(3))
    found = nearest.top_inner_products(vectors, vectors.where("vec_id % 10 = 0")).collect()
    whole = {k: [int(x * 256) for x in vector] for k, vector, _ in [*rows, odd[5]]}
    expected = []
    for query in range(0, 120, 10):
        scores = sorted((-min(2 ** 63 - 1, max(-2 ** 63, sum(a * b for a, b in zip(whole[query], own)))), k) for k, own in whole.items() if k != query)
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_unigram_counts_take_the_likeliest_pieces():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -3.3, "ba": -4.0, "▁ab": -9.0, "bab": -5.2}
    counts = unigram.UnigramCounts(scores)

    def best(text):
        if not text:
            return 0.0, 0
        options = []
        for k in range(1, len(text) + 1):
            score, pieces = best(text[k:])
            if text[:k] in scores:
                options.append((score + scores[text[:k]], pieces + 1))
        score, pieces = best(text[1:])
        options.append((score + counts.unknown, pieces + len(text[0].encode())))
        return max(options, key=lambda x: x[0])

    words = {"a", "ab", "abab", "babab", "aé", "b", "bbabba"}
    counts.add(words)
    assert dict(counts) == {word: best("▁" + word)[1] for word in words}


def test_fingerprints_follow_the_text_and_its_next_document(spark, documents):
    rows = fingerprints.map_with_next(
        documents, lambda part, after: part.select(["doc_id", "text"]).append_column("after", pa.array(after)),
        "doc_id long, text string, after string").collect()
    ordered = sorted(((doc_id, text or "") for doc_id, text, *_ in made_up_texts()), key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
    expected = [(*row, after[1]) for row, after in zip(ordered, ordered[1:] + ordered[:1])]
    assert sorted(map(tuple, rows), key=key) == sorted(expected, key=key)

    prints = spark.createDataFrame([("0" * 32,), ("0" * 32,), ("0" * 31 + "7",), ("f" + "0" * 31,), ("8" + "0" * 15 + "1" + "0" * 15,)], "fingerprint string")
    near = {row["fingerprint"]: row["n_near"] for row in fingerprints.near_counts(prints, 3).collect()}
    assert near == {"0" * 32: 3, "0" * 31 + "7": 2, "f" + "0" * 31: 0, "8" + "0" * 15 + "1" + "0" * 15: 2}


@pytest.mark.parametrize("radius,rows", [(0, 10), (3, 10), (19, 10), (19, 10 ** 7), (40, 10)])
def test_near_fingerprints_equal_all_comparisons(spark, monkeypatch, radius, rows):
    plan = fingerprints.block_plan(radius, rows)
    monkeypatch.setattr(fingerprints, "block_plan", lambda *_: plan)
    pick = random.Random(3)
    prints = [pick.getrandbits(128) for _ in range(8)]
    prints += [x ^ sum(1 << k for k in pick.sample(range(128), pick.randint(0, 45))) for x in prints for _ in range(20)]
    table = spark.createDataFrame([(f"{x:032x}",) for x in prints], "fingerprint string")
    found = {row["fingerprint"]: row["n_near"] for row in fingerprints.near_counts(table, radius).collect()}
    assert found == {f"{x:032x}": sum((x ^ y).bit_count() <= radius for y in prints) - 1 for x in prints}


def test_edited_texts_stay_within_the_default_radius(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    near = 0
    for _ in range(50):
        text = [word() for _ in range(450)]
        edited = [word() if k % 45 == 20 else x for k, x in enumerate(text)]  # shares 80 % of its five-word shingles
        prints = fingerprints.simhash(pa.array([" ".join(text), " ".join(edited)]))
        near += np.bitwise_count(prints[0] ^ prints[1]).sum() <= fingerprints.radius_of(0.8)
    assert near >= 45


def test_rules_and_templates_judge_urls(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "com/de/": "block", "com/fr/": "allow"}
    pages = [(1, "http://M.A.org/x/1?q"), (2, "s://a.org/y"), (3, "x://ba.org/x/"), (4, None), (5, "a.com/de/"), (6, "http://b.com"),
             *((k, f"http://b.com/{'de' if k % 2 else 'fr'}/{k}") for k in range(10, 50)), (60, "http://c.net/de/5"), (61, "http://c.net/fr/5")]
    rows = {row["page_id"]: row for row in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert [rows[k]["rule"] for k in (1, 2, 3, 4, 5, 6, 11, 60)] == ["a.org/x/", "org/", "org/", None, None, None, "com/de/", None]
    assert (rows[1]["host"], rows[1]["path"], rows[4]["host"], rows[5]["path"]) == ("m.a.org", "/x/1", "", "")
    assert [rows[k]["verdict"] for k in (1, 2, 11, 12, 60, 61)] == ["block", "allow", "block", "allow", "block", "allow"]


def test_similar_branches_get_one_verdict(spark):
    branches = [("de", "", 57, 100), ("de", "/", 9, 20), ("fr", "", 0, 60), ("fr", "/", 0, 9)]
    pages = [(f"http://{'bad' if k < blocked else 'good'}.com/{name}/{k}{end}",) for name, end, blocked, n in branches for k in range(n)]
    pages += [(f"http://c.net/{name}/5{end}",) for name, end, *_ in branches] + [("http://c.net/de/5/new/",)]
    table = spark.createDataFrame(pages, "url string").selectExpr("monotonically_increasing_id() as page_id", "url")
    found = {row["path"]: row for row in urls.judge_urls(table, {"bad.com/": "block", "good.com/": "allow"}).where("rule is null").collect()}
    assert {path: row["verdict"] for path, row in found.items()} == {
        "/de/5": "block", "/de/5/": "block", "/fr/5": "allow", "/fr/5/": "allow", "/de/5/new/": "block"}
    assert found["/de/5"]["blocked_share"] == found["/de/5/"]["blocked_share"] == pytest.approx(66 / 120)
