"""Language identification in two steps: the language family, then the language within it.

Each step lets linear support vector machines vote, one for every two classes.  They read
frequencies of hashed character n-grams inside words.  A linear model's margin is a sum over
words, so each Python worker keeps the sums of the words it met lately.
"""

from __future__ import annotations

import uuid
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value, worker_memo
from tourcast.llm.texts import Memo, in_share, map_texts

ship_by_value(__name__)

SAMPLE = 2_000       # documents to learn from, about evenly from all languages
BUCKETS = 1_021      # of n-grams; a prime spreads them
PENALTY = 1_000.0    # weight of training errors
LONGEST = 100        # characters of a word whose n-grams are remembered; longer ones are counted each time
PIECE = 100_000      # bytes of a long word counted at once
UNKNOWN = "und"
# Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz tk ky",
    "indic": "hi ur bn pa gu mr ne si",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family(lang: str) -> str:
    return FAMILY_OF.get(lang.lower().split("-")[0], lang)


def marked_letters(word: str) -> bytes:
    """A word's letters in lower case as UTF-8, ends marked; nothing without a letter."""
    letters = word.lower()
    if not letters.isalpha():
        letters = "".join(filter(str.isalpha, letters))
    return f"<{letters}>".encode("utf-8", "surrogatepass") if letters else b""


def ngram_buckets(word: str) -> list[int]:
    """Buckets of the 1- to 3-grams of ``marked_letters``."""
    x = marked_letters(word)
    return [*x, *((257 * a + b) % BUCKETS for a, b in zip(x, x[1:])),
            *((66_049 * a + 257 * b + c) % BUCKETS for a, b, c in zip(x, x[1:], x[2:]))]


def ngram_counts(word: str) -> np.ndarray:
    """How many of the n-grams of ``ngram_buckets`` fall into each bucket, for words of any length."""
    x, counts = np.frombuffer(marked_letters(word), np.uint8), np.zeros(BUCKETS, np.int64)
    for at in range(0, len(x), PIECE):
        a = x[at:at + PIECE + 2].astype(np.int64)  # two bytes more, for the n-grams that begin in this piece
        b, c = a[1:PIECE + 1], a[2:]
        counts += np.bincount(a[:PIECE], minlength=BUCKETS)
        counts += np.bincount((257 * a[:len(b)] + b) % BUCKETS, minlength=BUCKETS)
        counts += np.bincount((66_049 * a[:len(c)] + 257 * b[:len(c)] + c) % BUCKETS, minlength=BUCKETS)
    return counts


class WordSums(dict):
    """Row numbers of words in a table of their summed weights; starts anew when full."""

    def __init__(self, weights: np.ndarray, size: int = 400_000):
        super().__init__()
        self.weights = weights
        self.columns, self.table = weights.T.tolist(), np.zeros((size, weights.shape[1] + 1), np.float32)

    def __missing__(self, word: str) -> int:
        buckets = ngram_buckets(word)
        row = self[word] = len(self)
        self.table[row] = [*(sum(map(c.__getitem__, buckets)) for c in self.columns), len(buckets)]
        return row

    def total(self, text: str) -> np.ndarray:
        """Summed weights of a text's n-grams, and their number."""
        words, total = text.split(), np.zeros(self.table.shape[1])
        if long := [w for w in words if len(w) > LONGEST]:
            words = [w for w in words if len(w) <= LONGEST]
            for counts in map(ngram_counts, long):
                total += [*(counts @ self.weights), counts.sum()]
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            if len(self) + len(part) > len(self.table):
                self.clear()
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0, dtype=np.float64)
        return total


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights and bias of a squared-hinge support vector machine for labels -1 and 1, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) / penalty
    for _ in range(20):
        active = y * (x @ w) < 1
        near = x[active]
        new = np.linalg.solve(ridge + near.T @ near, near.T @ y[active])
        if np.abs(new - w).max() < 1e-3 * np.abs(new).max():
            break
        w = new
    return w


class Voters:
    """One machine for every two classes of a step."""

    def __init__(self, classes: list[str]):
        self.classes, self.pairs = classes, list(combinations(range(len(classes)), 2))

    def fit(self, x: np.ndarray, names: np.ndarray) -> np.ndarray:
        columns = []
        for a, b in self.pairs:
            chosen = (names == self.classes[a]) | (names == self.classes[b])
            columns.append(linear_svm(x[chosen], np.where(names[chosen] == self.classes[a], 1.0, -1.0)))
        return np.array(columns).reshape(len(columns), x.shape[1] + 1).T

    def choose(self, margins: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties to the larger margins, and its confidence."""
        votes, sums = [0] * len(self.classes), [0.0] * len(self.classes)
        for (a, b), m in zip(self.pairs, margins):
            votes[a if m > 0 else b] += 1
            sums[a] += m
            sums[b] -= m
        best = max(range(len(votes)), key=lambda i: (votes[i], sums[i]))
        weakest = min((m if a == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b)), default=30.0)
        return self.classes[best], 1 / (1 + np.exp(-np.clip(2 * weakest, -30, 30)))


def fit(docs: DataFrame) -> tuple[list[tuple[str | None, Voters, slice]], np.ndarray]:
    """A model from ``docs(doc_id, text, lang)``; rows without a language or text are left out.

    About ``SAMPLE`` documents are used, chosen by a hash of their id.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS + 1, 0))
    wanted = SAMPLE / len(sizes)
    shares = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, wanted / n)])
    sample = docs.where(in_share(F.col("doc_id"), shares[F.col("lang")]))

    def count(langs, texts):
        rows, of_word = [], Memo(ngram_buckets)
        for t in texts:
            words = t.split()
            buckets = [b for word in words if len(word) <= LONGEST for b in of_word[word]]
            counts = np.bincount(np.array(buckets, np.int64), minlength=BUCKETS)
            for word in words:
                if len(word) > LONGEST:
                    counts += ngram_counts(word)
            rows.append(counts.astype("<f4").tobytes())
        return [langs, rows]

    found = map_texts(sample, "lang", "text", count, "lang string, counts binary").toPandas()
    x = np.array([np.frombuffer(c, "<f4") for c in found["counts"]], dtype=np.float64).reshape(-1, BUCKETS)
    x /= np.maximum(x.sum(1, keepdims=True), 1)
    langs = found["lang"].to_numpy()
    families = np.array([family(lang) for lang in langs])
    steps, columns, at = [], [], 0
    for name in [None, *sorted(set(families.tolist()))]:
        classes = sorted(set((families if name is None else langs[families == name]).tolist()))
        inside = slice(None) if name is None else families == name
        voters = Voters(classes)
        weights = voters.fit(x[inside], (families if name is None else langs)[inside])
        steps.append((name, voters, slice(at, at + len(voters.pairs))))
        columns.append(weights)
        at += len(voters.pairs)
    return steps, np.hstack(columns)


def identify(docs: DataFrame, model: tuple, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score``: the language of every whole text and its confidence, 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0, as are all texts if the
    model saw no language.
    """
    steps, weights = model
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)  # of fixed size for a set of languages
    name = f"language_sums_{uuid.uuid4().hex}"

    def rows(keys, texts):
        sums = worker_memo(name, lambda: WordSums(shared.value[:-1]))
        bias, out = shared.value[-1], []
        for t in texts:
            *margins, n = sums.total(t)
            if not n or not steps:
                out.append((UNKNOWN, 0.0))
                continue
            margins = np.array(margins) / n + bias
            _, voters, part = steps[0]
            kind, first = voters.choose(margins[part])
            _, voters, part = next(s for s in steps[1:] if s[0] == kind)
            lang, second = voters.choose(margins[part])
            out.append((lang, float(first * second)))
        return [keys, *(list(zip(*out)) or [[], []])]

    kind = dict(docs.dtypes)[key]
    return map_texts(docs, key, text, rows, f"`{key}` {kind}, lang_pred string, score double")
