"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

Everything is built from Spark's own functions, so a document never leaves the JVM and no
row is shuffled.  A word is a run of characters other than space and ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases of page furniture; a line that holds one is not prose.
BOILERPLATE = ("enable javascript", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "all rights reserved", "lorem ipsum", "accept cookies", "skip to content", "sign in to continue")

WINDOW = 5            # words of a repeated passage
MIN_WORDS = 10        # fewer words: not a document
MAX_REPEATED = 20     # percent of words that may lie in repeated windows
MAX_SYMBOLS = 5       # percent of a line's other characters that may be symbols
MAX_SHOUTED = 20      # percent of a line's words that may be followed by "!!"
MIN_SEPARATORS = 2    # a navigation line has so many words that are only a separator, ...
SEPARATOR_SHARE = 15  # ... and they are at least this percent of its words
MAX_LOST = 50         # percent of a document's word characters that may go with failed lines


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts give an empty one."""
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[ \t-\r]+"))


def characters(text: Column, kinds: str) -> Column:
    """How many characters of ``text`` are one of ``kinds``."""
    return F.char_length(text) - F.char_length(F.translate(text, kinds, ""))


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more; ``words`` is an array.

    Windows are compared by 64-bit hash.  Texts without a repeated window, which are most,
    are settled by comparing two array sizes.
    """
    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.arrays_zip(hashes.alias("hash"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("at")))
        repeated = _let(placed, lambda p: F.filter(p, lambda x, i: (
            (x["hash"] == F.get(p, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(p, F.greatest(i - 1, F.lit(0)))["hash"])))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        covered = F.aggregate(
            starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda a, at: F.struct((a["words"] + at + WINDOW - F.greatest(a["end"], at)).alias("words"),
                                   (at + WINDOW).alias("end")))["words"]
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - WINDOW + 1),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))

    hashed = F.transform(words, lambda x: F.xxhash64(x))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(hashed, lambda h: _let(windows(h), count)))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose: not symbols, not shouting, not navigation, not furniture."""
    words = F.size(F.split(line, r"[ \t-\r]+"))
    symbols = characters(line, SYMBOLS)
    separators = F.regexp_count(line, F.lit(r"(?:^|[ \t-\r])(?:[|»›•·]|>+)(?=[ \t-\r]|$)"))
    noisy = ((100 * symbols > MAX_SYMBOLS * (F.char_length(line) - symbols))
             | (100 * F.regexp_count(line, F.lit("!!+")) > MAX_SHOUTED * words)
             | ((separators >= MIN_SEPARATORS) & (100 * separators >= SEPARATOR_SHARE * words)))
    furniture = _let(F.lower(line), lambda x: reduce(or_, [x.contains(phrase) for phrase in BOILERPLATE]))
    # Most lines hold none of these characters and need no counting.
    return ~(F.when(line.rlike(r"[#*$%&|<>»›•·]|!!"), noisy).otherwise(False) | furniture)


def judge_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts, the cleaned text and the verdict in a column ``quality``.

    ``quality`` is a struct: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text`` (the lines that
    passed, or the text as it is if all did).
    Null and empty texts have zero counts and are not kept.  Other columns pass through, and
    one called ``quality`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    long = lambda c: c.cast("long")

    def of_words(w: Column) -> Column:
        return F.struct(long(F.size(w)).alias("n_words"), long(F.char_length(F.array_join(w, ""))).alias("word_chars"),
                        long(repeated_words(w)).alias("n_repeat_words"))

    def of_lines(rows: Column) -> Column:
        return F.struct(long(F.size(rows) - F.size(F.array_distinct(rows))).alias("n_dup_lines"),
                        _let(F.filter(rows, line_passes), lambda good: F.when(F.size(good) == F.size(rows), body)
                             .otherwise(F.array_join(good, "\n"))).alias("clean_text"))

    # Columns of their own: as one struct they would be computed again for every field read.
    w, rows, symbols = F.col("_of_words"), F.col("_of_lines"), F.col("_n_symbols")
    counted = docs.withColumns({
        "_of_words": _let(words_of(F.col(text)), of_words), "_of_lines": _let(lines, of_lines),
        "_n_symbols": long(F.when(body.rlike(r"[#*$%&|<>]"), characters(body, SYMBOLS)).otherwise(0))})
    failed = (w["n_words"] < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEATED * w["n_words"])
    left = F.char_length(rows["clean_text"]) - characters(rows["clean_text"], SPACES)
    lost_little = 100 * (w["word_chars"] - left) <= MAX_LOST * w["word_chars"]
    return counted.withColumn("quality", F.struct(
        w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), symbols.alias("n_symbols"),
        rows["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & lost_little).alias("kept"), rows["clean_text"].alias("clean_text"),
    )).drop("_of_words", "_of_lines", "_n_symbols")
