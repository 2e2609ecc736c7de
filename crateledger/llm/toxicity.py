"""Toxic documents, found by a weighted grammar over clauses.

Five small transducers read the words of a clause: insults and threats carry
weight, a target (someone spoken to or about) adds to it, a negation just
before takes from it, and so does reported speech. A threat is a speaker
who says what they will do to the person addressed. Insults and their weights
are learned from labelled documents: words, and word beginnings for languages
that inflect or compound, that are far more frequent in toxic ones. The other
word classes are short lists for English, French, German and Spanish.
A document's score comes from the sum over its clauses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateledger.llm.labels import TRAINING_ROWS, held_out, training_texts

THREATS = frozenset("kill hurt destroy strangle tuer frapper töten schlagen matar golpear".split())
TARGETS = frozenset("you your he she they him her them tu vous toi du dich ihr euch sie tú usted ustedes vosotros".split())
SPEAKERS = frozenset("i i'll i'm i'd we we'll we're je nous ich wir yo voy vamos".split())
# The person addressed: after the verb, and in languages that place them so, before it.
ADDRESSED = frozenset("you your te toi vous dich euch ti usted ustedes os".split())
ADDRESSED_BEFORE = frozenset("te vous dich euch os".split())
OTHERS = frozenset("he she they it who il elle ils elles er es él ella ellos ellas".split())
NEGATIONS = frozenset("not never no isn't aren't don't pas jamais ne nicht nie kein keine nunca jamás".split())
REPORTS = frozenset("said says wrote called quoted dit écrit sagte schrieb nannte dijo escribió llamó".split())

# Beginnings of words that are tried as insults, besides whole words.
STEM_LETTERS = 4
# The insult list's size, and the least evidence for a word in it: twice the
# log-likelihood ratio against one rate in both classes.
MOST_INSULTS = 5_000
EVIDENCE = 16.0
# A threat's weight before any is seen in labelled documents, and how many of them outweigh it.
THREAT_WEIGHT = 6.0
THREAT_EVIDENCE = 5
# Most words from the speaker to the verb, and from the verb to the person addressed.
SPEAKER_REACH = 5
ADDRESSED_REACH = 3
# Log-odds of a document without a match. One well-attested insult outweighs it.
BIAS = -5.5
NEGATION_REACH = 2

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[\w'’-]+")
LISTED = re.compile("|".join(sorted(THREATS)))


def learn_insults(training: DataFrame) -> dict[str, float]:
    """Weights of words and, ending in ``*``, beginnings of words.

    ``training`` has ``text`` and ``label``. The list is at most
    ``MOST_INSULTS`` long; it is empty when a class has no documents.
    """
    by_label = {row["label"]: row["count"] for row in training.groupBy("label").count().collect()}
    toxic, clean = by_label.get(1.0, 0), by_label.get(0.0, 0)
    if not toxic or not clean:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)[\w'’-]+"), F.lit(0)))
    stems = F.array_distinct(F.transform(
        F.filter(words, lambda w: F.length(w) > STEM_LETTERS), lambda w: F.concat(w.substr(1, STEM_LETTERS), F.lit("*"))))
    counts = training.select("label", F.explode(F.concat(words, stems)).alias("term")).groupBy("term").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).where("t >= 3")
    rate = (F.col("t") + F.col("c")) / (toxic + clean)

    def part(seen, size):
        return F.when(seen > 0, seen * F.ln(seen / (rate * size))).otherwise(0.0)

    weight = F.ln((F.col("t") + 0.5) / (toxic + 1)) - F.ln((F.col("c") + 0.5) / (clean + 1))
    evidence = 2 * (part(F.col("t"), toxic) + part(F.col("c"), clean))
    # Rare in clean documents, not only less frequent.
    chosen = counts.select("term", weight.alias("weight"), evidence.alias("evidence")).where(
        (F.col("weight") > 3) & (F.col("evidence") >= EVIDENCE)).orderBy(F.desc("evidence"), "term").limit(MOST_INSULTS)
    return {row["term"]: row["weight"] for row in chosen.collect()}


def is_threat(words: list[str]) -> bool:
    """Whether a speaker, a verb of violence and the person addressed belong together."""
    speaker = verb = addressed = None
    for i, word in enumerate(words):
        word = word.replace("’", "'")
        if word in OTHERS or word in NEGATIONS or word.endswith("n't"):
            speaker = verb = addressed = None
        elif word in SPEAKERS:
            speaker, verb = i, None
        elif word in THREATS:
            if speaker is not None and i - speaker <= SPEAKER_REACH:
                if addressed is not None and i - addressed <= ADDRESSED_REACH:
                    return True
                verb = i
        elif word in ADDRESSED:
            if verb is not None and i - verb <= ADDRESSED_REACH:
                return True
            if word in ADDRESSED_BEFORE:
                addressed = i
    return False


def learn_threat_weight(training: DataFrame) -> float:
    """Log-odds of a threat in toxic documents, drawn to ``THREAT_WEIGHT`` when few are seen."""

    @F.pandas_udf("boolean")
    def threatens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: any(is_threat(WORD.findall(c)) for c in CLAUSE.split(t.lower()) if LISTED.search(c))).astype(bool)

    seen = {row["label"]: (row["n"], row["k"]) for row in training.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(threatens("text").cast("int")).alias("k")).collect()}
    (toxic, t), (clean, c) = seen.get(1.0, (0, 0)), seen.get(0.0, (0, 0))
    if not toxic or not clean or not t + c:
        return THREAT_WEIGHT
    learned = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
    return max(0.0, (THREAT_EVIDENCE * THREAT_WEIGHT + (t + c) * learned) / (THREAT_EVIDENCE + t + c))


class ClauseGrammar:
    """The composed transducers; ``score`` gives a text's log-odds of being toxic."""

    def __init__(self, insults: dict[str, float], threat_weight: float = THREAT_WEIGHT):
        import ahocorasick

        self.threat_weight = threat_weight
        self.words = {w: x for w, x in insults.items() if not w.endswith("*")}
        self.stems = {w[:-1]: x for w, x in insults.items() if w.endswith("*")}
        # Finds the clauses worth reading: those with an insult or a threat.
        self.finder = ahocorasick.Automaton()
        for start in {*self.words, *self.stems, *THREATS}:
            self.finder.add_word(start, len(start))
        self.finder.make_automaton()

    def weight(self, word: str) -> float:
        return max(self.words.get(word, 0.0), self.stems.get(word[:STEM_LETTERS], 0.0) if len(word) > STEM_LETTERS else 0.0)

    def clause(self, words: list[str]) -> float:
        """Weight of one clause, read from left to right."""
        total, denied, reported, aimed = 0.0, 0, 1.0, False
        for word in words:
            weight = self.weight(word)
            if weight:
                total += weight * reported * (0.5 if denied else 1.0)
            elif word in NEGATIONS:
                denied = NEGATION_REACH + 1
            elif word in REPORTS:
                reported = 0.7
            elif word in TARGETS:
                aimed = True
            denied = max(0, denied - 1)
        if not THREATS.isdisjoint(words) and is_threat(words):
            total += self.threat_weight * reported
        return total * (1.2 if aimed else 1.0)

    def score(self, text: str) -> float:
        text, total, read_to = text.lower(), BIAS, 0
        for end, length in self.finder.iter(text) if len(self.finder) else ():
            start = end - length + 1
            if start < read_to or start and (text[start - 1].isalnum() or text[start - 1] == "_"):
                continue
            left = max(read_to, *(text.rfind(mark, read_to, start) + 1 for mark in ".!?;:\n"))
            stop = CLAUSE.search(text, end)
            read_to = stop.start() if stop else len(text)
            total += self.clause(WORD.findall(text, left, read_to))
        return total


@lru_cache(maxsize=2)
def _grammar(insults: tuple, threat_weight: float) -> ClauseGrammar:
    return ClauseGrammar(dict(insults), threat_weight)


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; 0.5 or more means toxic.

    ``labels`` has ``doc_id`` and ``toxic``. Null and empty texts score near 0.
    Without labels of both classes only threats are found. An input column
    ``toxicity`` is replaced.
    """
    training = training_texts(docs, labels, "toxic", rows)
    insults = tuple(sorted(learn_insults(training).items()))
    threat_weight = learn_threat_weight(training)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = _grammar(insults, threat_weight)
        for texts in batches:
            yield pd.Series([1 / (1 + math.exp(-min(grammar.score(t), 500.0))) if t else 1 / (1 + math.exp(-BIAS))
                             for t in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity("text"))


def predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
