"""Toxicity scores from a weighted finite-state grammar over clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from courtbook.llm.columns import return_free_memory, text_slices
from courtbook.session import materialize, release

#: Seed words of the transducers, in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trottel", "abschaum", "crétin", "ordure", "imbécil", "escoria")
THREATS = ("kill", "hurt", "punch", "destroy", "umbringen", "verprügeln", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "they", "he", "she", "du", "ihr", "dich", "tu", "vous", "toi", "tú", "usted", "ustedes")
NEGATIONS = ("not", "never", "isn't", "aren't", "nicht", "kein", "keine", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "écrit", "déclaré", "dijo", "escribió")
CLASSES = {word: kind for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words}

#: A clause begins plain. Each class of words leads to a state, whose factor weighs what follows in
#: the clause; once a clause reports or denies, a target no longer sharpens it.
TRANSITIONS = {("plain", "target"): "aimed", ("plain", "negation"): "denied", ("aimed", "negation"): "denied",
               ("plain", "report"): "reported", ("aimed", "report"): "reported", ("denied", "report"): "reported"}
FACTORS = {"plain": 1.0, "aimed": 1.25, "denied": 0.8, "reported": 0.8}

SEED_WEIGHT = 6.0
STEM_LENGTHS = (6, 5, 4)
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


def terms(word: str) -> list[str]:
    """What a word is known by: itself, marked as whole, and its stems from long to short."""
    return [f"{word}$", *(word[:n] for n in STEM_LENGTHS if len(word) > n)]


@dataclass
class ToxicityGrammar:
    """Insulting terms with weights in log-odds, and the log-odds of a text without any."""

    insults: dict[str, float]
    bias: float

    def finder(self) -> ahocorasick.Automaton:
        """An automaton that finds the beginnings of insults and threats in a text."""
        finder = ahocorasick.Automaton()
        for word in {*(term.rstrip("$") for term in self.insults), *THREATS}:
            finder.add_word(word, len(word))
        finder.make_automaton()
        return finder

    def clause_weight(self, clause: str) -> float:
        """Walk the words of a clause: insults count by their weight, threats only when aimed."""
        state, total = "plain", 0.0
        for word in _WORD.findall(clause):
            if (weight := next((self.insults[x] for x in terms(word) if x in self.insults), None)) is not None:
                total += FACTORS[state] * weight
            elif word in THREATS:
                total += SEED_WEIGHT * (state == "aimed")
            else:
                state = TRANSITIONS.get((state, CLASSES.get(word)), state)
        return total

    def score(self, text: str, finder: ahocorasick.Automaton) -> float:
        """The probability that a text is toxic; only clauses with a possible insult or threat are walked."""
        text = text.lower()
        total, done = 0.0, -1
        for last, length in finder.iter(text) if len(finder) else ():
            first = last - length + 1
            if first < done or first and text[first - 1].isalpha():
                continue
            start = 1 + max(text.rfind(mark, 0, first) for mark in ".!?;:\n")
            end = _CLAUSE_END.search(text, first)
            done = end.start() if end else len(text)
            total += self.clause_weight(text[start:done])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + total))))


def fit_toxicity_grammar(documents: DataFrame, labels: DataFrame, sample: int = 20_000, evidence: float = 12.0) -> ToxicityGrammar:
    """Learn the insulting terms from at most ``sample`` labelled documents, taken in hash order.

    ``labels`` has ``doc_id, toxic``; rows without a label teach nothing. A term enters when the
    texts that hold it are toxic far more often than others: ``evidence`` is the least log-likelihood
    ratio against the common rate. Without labels of both kinds only the seed words count.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = materialize(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
                        .select("text", (F.col("toxic") == 1).alias("toxic")), "labelled")
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    insults = {f"{word}$": SEED_WEIGHT for word in INSULTS}
    bias = -3.0
    if toxic and clean:
        rate = toxic / (toxic + clean)
        least = math.ceil(evidence / -math.log(rate))
        found = _term_counts(texts.where("toxic"), None).where(F.col("n") >= least).collect()
        in_toxic = {row["term"]: row["n"] for row in found}
        in_clean = {row["term"]: row["n"] for row in _term_counts(texts.where("not toxic"), frozenset(in_toxic)).collect()}
        for term, a in in_toxic.items():
            b = in_clean.get(term, 0)
            share = a / (a + b)
            ratio = a * math.log(share / rate) + (b and b * math.log((1 - share) / (1 - rate)))
            if share >= 0.75 and ratio >= evidence:
                insults[term] = math.log((a + 0.5) / (b + 0.5)) - math.log(toxic / clean)
        silent = ToxicityGrammar(insults, 0.0)
        missed = texts.where(toxicity(F.col("text"), silent) == 0.5).groupBy("toxic").count().collect()
        missed = {row["toxic"]: row["count"] for row in missed}
        bias = math.log((missed.get(True, 0) + 1) / (missed.get(False, 0) + 10))
    release(texts)
    return ToxicityGrammar(insults, bias)


def _term_counts(texts: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many texts each term occurs, of all terms or of the wanted ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in text_slices(batches):
            for text in part["text"].to_pylist():
                own = {term for word in set(_WORD.findall((text or "").lower())) for term in terms(word)}
                counts.update(own if wanted is None else own & wanted)
            if len(counts) > 500_000:
                yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])
                counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def toxicity(text: Column, grammar: ToxicityGrammar) -> Column:
    """The probability that a whole text is toxic; a null text counts as empty, which has no insult."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = grammar.finder()
        for texts in batches:
            few = (texts[k:k + 256].to_pylist() for k in range(0, len(texts), 256))
            yield pa.array((grammar.score(text or "", finder) for part in few for text in part), pa.float64())
        finder = texts = few = None
        return_free_memory()

    return score(text)
