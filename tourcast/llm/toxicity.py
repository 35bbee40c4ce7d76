"""Toxicity scores from a learned lexicon, misspellings included, and the words around each hit.

The lexicon is learned from labelled documents: words that toxic texts use far more often than
others, counted once per preceding word so that copies of a text don't weigh more.  A trie of
the lexicon is intersected with a Levenshtein automaton that follows a word and the trie
together, so a word is read once whatever the size of the lexicon.  Hits inside quotation marks or
after reporting words are summed apart from the rest; a logistic regression weighs both sums.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value, worker_memo
from tourcast.llm.texts import Memo, in_share, map_texts
from tourcast.session import remove_staged, stage

ship_by_value(__name__)

TRAINING_DOCUMENTS = 10_000  # labelled documents to learn from, at most about so many
LEXICON = 5_000              # terms, at most
MIN_SURPRISE = 5.5           # standard deviations by which a term must exceed its usual share in toxic texts
FUZZY_LENGTH = 5             # shorter words must match exactly
REMEMBERED = 40_000          # words, twice, whose weights a worker keeps, and steps of the automaton
WINDOW = 8                   # words before a hit that can make it a quotation
QUOTES = "\"“”„«»"
REPORTING = frozenset("said says called calls wrote writes quote quoted quotes word words term terms insult "
                      "sagte schrieb nannte zitat wort dit écrit appelé mot citation dijo escribió llamó palabra".split())
EDGES = ".,;:!?()[]{}<>#*$%&|'`-_/\\" + QUOTES


class Lexicon:
    """Terms with weights, met exactly or with one edit."""

    def __init__(self, weights: dict[str, float], usual: frozenset[str] = frozenset()):
        self.weights, self.usual = weights, usual
        self.children, self.ends = [{}], [None]
        for term in weights:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][c]
            self.ends[node] = term
        self.start = self._closed({0: 0})
        self.steps: dict[tuple, frozenset] = {}

    def _closed(self, edits: dict[int, int]) -> frozenset:
        """With the nodes reached by leaving out one character of the term."""
        for node, e in list(edits.items()):
            if e == 0:
                for child in self.children[node].values():
                    edits.setdefault(child, 1)
        return frozenset(edits.items())

    def _step(self, state: frozenset, c: str) -> frozenset:
        found: dict[int, int] = {}
        for node, e in state:
            child = self.children[node].get(c)
            if child is not None:
                found[child] = min(e, found.get(child, 1))
            if e == 0:
                for other in (node, *self.children[node].values()):
                    found.setdefault(other, 1)
        return self._closed(found)

    def nearest(self, word: str) -> str | None:
        """The term equal to ``word``, or the heaviest one an edit away."""
        if word in self.weights:
            return word
        state = self.start
        for c in word:
            following = self.steps.get((state, c))
            if following is None:
                if len(self.steps) > REMEMBERED:
                    self.steps.clear()
                following = self.steps[state, c] = self._step(state, c)
            state = following
            if not state:
                return None
        terms = [t for node, _ in state if (t := self.ends[node]) and len(t) >= FUZZY_LENGTH]
        return max(terms, key=lambda t: (self.weights[t], t), default=None) if len(word) >= FUZZY_LENGTH - 1 else None

    def weight(self, word: str) -> float:
        word = word.strip(EDGES).lower()
        if word in self.usual or not (term := self.nearest(word)):
            return 0.0
        return self.weights[term] * (1 if term == word else 0.5)


def features(text: str, weight_of: dict) -> list[float]:
    """Weights of direct and of quoted hits, and direct weight per 100 words, on a log scale."""
    words = text.split()
    weights = list(map(weight_of.__getitem__, words))
    direct = quoted = 0.0
    if any(weights):
        open_quote, at = False, 0
        for i, w in enumerate(weights):
            if not w:
                continue
            for word in words[at:i]:
                open_quote ^= sum(word.count(q) for q in QUOTES) % 2 == 1
            at = i
            reported = any(x.strip(EDGES).lower() in REPORTING for x in words[max(0, i - WINDOW):i])
            if open_quote or words[i][0] in QUOTES or reported:
                quoted += w
            else:
                direct += w
    return [math.log1p(direct), math.log1p(quoted), math.log1p(100 * direct / max(len(words), 1))]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with intercept, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _terms(labelled: DataFrame) -> DataFrame:
    """``term, toxic, clean``: in how many contexts texts of each kind use a term."""
    def rows(kinds, texts):
        seen = set()
        for kind, text in zip(kinds.to_pylist(), texts):
            words = [w.strip(EDGES).lower() for w in text.split()]
            seen.update((w, hash_of(before), kind) for before, w in zip(["", *words], words) if w)
        return list(zip(*seen)) or [[], [], []]

    def hash_of(word):
        return int.from_bytes(word.encode("utf-8", "surrogatepass")[-7:], "little")

    contexts = map_texts(labelled, "toxic", "text", rows, "term string, before long, toxic int")
    return (contexts.groupBy("term", "before").agg(F.max("toxic").alias("toxic"))
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and regression weights from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    About ``TRAINING_DOCUMENTS`` labelled documents are used, chosen by a hash of their id.
    Without labels of both kinds the lexicon is empty and every score is the share of toxic ones.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = TRAINING_DOCUMENTS / max(labels.count(), 1)
    chosen = labels.where(in_share(F.col("doc_id"), F.lit(share)))
    sample = stage(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled")
    labelled = spark.read.parquet(sample)
    staged_terms = stage(_terms(labelled), "terms")
    terms = spark.read.parquet(staged_terms)
    total = terms.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = total[0] or 0, total[1] or 0
    weights: dict[str, float] = {}
    if toxic and clean:
        share, n = toxic / (toxic + clean), F.col("toxic") + F.col("clean")
        surprise = (F.col("toxic") - share * n) / F.sqrt(share * (1 - share) * n)
        odds = F.log((F.col("toxic") + 0.5) * F.lit(clean / toxic) / (F.col("clean") + 0.5))
        best = (terms.where((surprise >= MIN_SURPRISE) & (odds >= 1.5)).select("term", odds.alias("odds"))
                .orderBy(F.desc("odds"), "term").limit(LEXICON))
        weights = {r.term: r.odds for r in best.collect()}
    lexicon = Lexicon(weights)

    def near(keys, _):
        return [[t for t in keys.to_pylist() if t not in lexicon.weights and lexicon.nearest(t)]]

    known = terms.where("clean >= 2").select("term", F.lit("").alias("text"))
    usual = frozenset(r.term for r in map_texts(known, "term", "text", near, "term string").collect()) if weights else frozenset()
    lexicon = Lexicon(weights, usual)

    def measure(kinds, texts):
        weight_of = Memo(lexicon.weight)
        return [kinds, [features(t, weight_of) for t in texts]]

    rows = map_texts(labelled, "toxic", "text", measure, "toxic int, x array<double>").collect()
    remove_staged(spark, sample, staged_terms)
    if not rows:
        return lexicon, np.zeros(4)
    return lexicon, _logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows]))


def score(docs: DataFrame, model: tuple[Lexicon, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) for every row; null texts count as empty."""
    spark, (lexicon, weights) = docs.sparkSession, model
    shared = spark.sparkContext.broadcast((lexicon.weights, lexicon.usual))  # of bounded size
    name = f"toxic_weights_{uuid.uuid4().hex}"

    def rows(keys, texts):
        weight_of = worker_memo(name, lambda: Memo(Lexicon(*shared.value).weight, half=REMEMBERED))
        x = np.array([features(t, weight_of) for t in texts]).reshape(-1, 3)
        return [keys, 1 / (1 + np.exp(-np.clip(x @ weights[:3] + weights[3], -30, 30)))]

    kind = dict(docs.dtypes)[key]
    return map_texts(docs, key, text, rows, f"`{key}` {kind}, score double")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.crc32(key.cast("string")) % parts == part
