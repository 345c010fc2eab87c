"""Toxic documents, found by a weighted grammar over clauses with insults and threats."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.text import hashed_sample, map_texts, text_of

# Words that give a clause its meaning in English, German, French and Spanish.
# Threats are verbs with the endings that they take.
THREATS = {
    "kill hurt murder destroy": ("", "s", "ed", "ing"),
    "stab": ("", "s", "bed", "bing"),
    "töte vernichte": ("", "n", "st", "t", "te", "ten"),
    "umbring umzubring": ("en", "t", "e"),
    "tu": ("er", "e", "es", "ent", "ez", "é", "erai", "era"),
    "détrui": ("re", "s", "t", "sent", "rai", "ra"),
    "mat": ("ar", "o", "as", "an", "ó", "aré", "ará", "aron"),
    "destru": ("ir", "yo", "ye", "yes", "yen", "yó", "iré", "irá"),
}
TARGETS = "you your yourself he she they him her them du dich ihr euch sie tu te vous il elle tú te vosotros él ella".split()
NEGATIONS = "not no never nobody nicht kein keine nie ne pas jamais non nunca jamás".split()
REPORTS = "said says called wrote quoted according sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

# A clause's meaning is a set of bits. The transducers below read its words in
# turn; each passes on what it has seen so far in the clause.
INSULT, THREAT, TARGET, NEGATED, REPORTED = 1, 2, 4, 8, 16
# A negation reaches this many words.
NEGATION_WORDS = 3
# Weights before any text is seen, by bit, and the weight of a text with no match.
PRIOR_WEIGHTS = {INSULT: 4.0, THREAT: 2.0, TARGET: 1.0, NEGATED: -2.0, REPORTED: -2.0}
PRIOR_BIAS = -2.0
# How firmly the fit holds on to the weights above, in texts.
PRIOR_TEXTS = 2.0

CLAUSE_END = re.compile(r"[.!?;:,|\n]+(?=\s|$)|\n")
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_"
# Insults are learnt as whole words and as beginnings of words of these lengths, which covers inflected forms.
STEMS = (4, 5, 6)
# A form is an insult if nearly all texts with it are toxic and ENOUGH_TEXTS toxic texts have it. Where toxic texts
# are few, a hundredth of them is enough, but LEAST_TEXTS at least. Fewer could all be toxic by chance.
INSULT_PRECISION = 0.98
INSULT_SHARE = 0.01
LEAST_TEXTS = 4
ENOUGH_TEXTS = 10


def _forms(word: str) -> list[str]:
    """A word and its stems; stems are written with a final dash."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def _words(text: str) -> set[str]:
    return {w.strip(EDGES) for w in set(text.lower().split())} - {""}


class ClauseGrammar:
    """Finds clauses with an insult or a threat and says how each is meant.

    Four small transducers run over the words of a clause: one marks insults and
    threats, one the person spoken of, one negation, which ends after a few
    words, and one reported speech, which lasts to the clause's end. Composed,
    they turn a clause into one symbol, the set of its bits.
    """

    def __init__(self, insults: set[str], remembered_words: int = 500_000):
        self.insults, self.remembered_words = insults, remembered_words
        threats = [verb + ending for verbs, endings in THREATS.items() for verb in verbs.split() for ending in endings]
        kinds = ((threats, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATED), (REPORTS, REPORTED))
        self.fixed = {word: bit for words, bit in kinds for word in words}
        self.symbols: dict[str, int] = {}

    def symbol(self, raw: str) -> int:
        """The bit of a word as it stands in a text, lower-cased; 0 for most."""
        bit = self.symbols.get(raw)
        if bit is None:
            if len(self.symbols) > self.remembered_words:
                self.symbols = {}
            word = raw.strip(EDGES)
            bit = self.fixed.get(word, 0) or (INSULT if self.insults.intersection(_forms(word)) else 0)
            self.symbols[raw] = bit
        return bit

    def clause(self, words: list[str]) -> int:
        """The bits of a clause, or 0 if it holds neither an insult nor a threat."""
        matched = meant = negated = 0
        for word in words:
            bit = self.symbol(word)
            if bit == NEGATED:
                negated = NEGATION_WORDS + 1
            elif bit in (INSULT, THREAT):
                matched |= bit | (NEGATED if negated else 0)
            else:
                meant |= bit
            negated = max(0, negated - 1)
        return matched | meant if matched else 0

    def clauses(self, text: str) -> set[int]:
        """The different symbols of a text's matching clauses."""
        text = text.lower()
        if not any(self.symbol(w) in (INSULT, THREAT) for w in set(text.split())):
            return set()
        return {self.clause(clause.split()) for clause in CLAUSE_END.split(text)} - {0}


def learn_insults(labelled: DataFrame) -> set[str]:
    """Words and stems that mark toxic texts, from rows (text, toxic)."""
    names = ["form", "toxic", "texts"]

    def count(batches):
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({form for word in _words(text) for form in _forms(word)})
            for toxic, forms in counts.items():
                columns = [list(forms), [toxic] * len(forms), list(forms.values())]
                types = [pa.string(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    toxic = labelled.where("toxic = 1").count()
    found = labelled.select(text_of().alias("text"), "toxic").mapInArrow(count, "form string, toxic int, texts long")
    by_label = found.groupBy("form").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("good"),
    )
    often = F.col("bad") >= max(LEAST_TEXTS, min(ENOUGH_TEXTS, INSULT_SHARE * toxic))
    surely = F.col("bad") >= INSULT_PRECISION * (F.col("bad") + F.col("good"))
    # The labelled texts are a sample of bounded size, and so is the number of forms that several of them share.
    return {row.form for row in by_label.where(often & surely).select("form").toLocalIterator()}


def features(symbols: np.ndarray) -> np.ndarray:
    """One column for each bit of a clause symbol, and a first one that is always 1."""
    return np.stack([np.ones(len(symbols)), *((symbols & bit > 0).astype(float) for bit in PRIOR_WEIGHTS)], axis=1)


def fit_weights(counted: list[tuple[int, int, int]]) -> np.ndarray:
    """Logistic weights of the bits from (symbol, toxic, texts), held near the prior weights where texts are few."""
    prior = np.array([PRIOR_BIAS, *PRIOR_WEIGHTS.values()])
    weights = prior.copy()
    if not counted:
        return weights
    symbols, toxic, n = (np.array(c) for c in zip(*counted))
    x = features(symbols)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (toxic - p)) - PRIOR_TEXTS * (weights - prior)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + PRIOR_TEXTS * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, training: Column, sample_texts: int = 50_000
) -> DataFrame:
    """doc_id and a toxicity score from 0 to 1 for every whole text.

    A text is scored by its worst clause; texts without an insult or a threat
    share one low score, missing and empty texts included. Insults and the
    weight of each bit are learnt from about `sample_texts` of the labelled
    documents (doc_id, toxic) for which `training` holds, a condition on doc_id.
    Several labels of one document count as toxic if one of them does; missing
    ones are ignored.
    """
    known = labels.where(F.col("toxic").isNotNull() & training).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(hashed_sample(known, sample_texts))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    insults = learn_insults(labelled)

    def start_matching():
        grammar = ClauseGrammar(insults)
        return lambda batch: ((sorted(grammar.clauses(utf8.decode())),) for utf8 in batch)

    seen = map_texts(labelled, start_matching, "clauses array<int>", keep=["toxic"])
    worst = F.coalesce(F.array_max(F.transform("clauses", _prior_order)), F.lit(0)) % 32
    counted = seen.groupBy(worst.cast("int").alias("symbol"), "toxic").count()
    weights = fit_weights([tuple(row) for row in counted.collect()])

    def start_scoring():
        grammar = ClauseGrammar(insults)
        scores = 1 / (1 + np.exp(-features(np.arange(32)) @ weights))

        def convert(batch):
            for utf8 in batch:
                yield (float(max(scores[s] for s in grammar.clauses(utf8.decode()) or {0})),)

        return convert

    return map_texts(docs, start_scoring, "score double")


def _prior_order(symbol: Column) -> Column:
    """The symbol with its prior weight in front, so that the largest number is the worst clause."""
    total = F.lit(100)
    for bit, weight in PRIOR_WEIGHTS.items():
        total = total + F.when(symbol.bitwiseAND(F.lit(bit)) > 0, F.lit(math.floor(weight))).otherwise(0)
    return total * 32 + symbol
