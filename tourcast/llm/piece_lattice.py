"""Encodes texts into the pieces of a SentencePiece model, and back.

A text is cut into words that begin with their spaces, shown as ``▁``, and into punctuation.  All substrings of a word up to
the longest piece are looked up among the pieces; the matches are the edges of the word's lattice.
A fold over the edges keeps the best-scoring path to every position (Viterbi).  Texts are encoded
where they are read: the pieces go to every task, each worker keeps the ids of the words it met
lately, and no word is shuffled.

The result is the segmentation with the highest sum of scores, as unigram models define it.
For a model trained by byte-pair merging, the library merges greedily instead and can choose
other pieces for the same text; both decode to the text.  Characters without a piece become
their UTF-8 bytes.
"""

from __future__ import annotations

import re
import string
import uuid
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value, worker_memo
from tourcast.llm.texts import Memo, map_texts

ship_by_value(__name__)

SPACE = "▁"
UNKNOWN_SCORE = -1e9  # of a character spelt in bytes: only where no piece fits
NOWHERE = float("-inf")
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """``piece, id, score, bytes`` of a model file; ``bytes`` is the piece's text in hexadecimal.

    Control and unknown pieces are left out.  A vocabulary has a fixed, small size.
    """
    m = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = []
    for i in range(m.get_piece_size()):
        if m.is_control(i) or m.is_unknown(i):
            continue
        piece = m.id_to_piece(i)
        text = piece[3:5] if m.is_byte(i) else piece.replace(SPACE, " ").encode().hex().upper()
        rows.append((piece, i, float(m.get_score(i)), text, m.is_byte(i)))
    return spark.createDataFrame(rows, "piece string, id int, score double, bytes string, is_byte boolean")


def cuts_of(pieces: list[str]) -> re.Pattern:
    """Finds the parts of a text that no piece reaches beyond: words with the spaces before them, or less.

    Latin letters also end a part before the punctuation marks that no piece holds after such a letter, and
    a line end is a part of its own if no piece holds one together with other text.
    """
    pairs = {pair for piece in pieces for pair in pairwise(piece)}
    line = "" if any("\n" in pair for pair in pairs) else "\n"
    marks = set(string.punctuation) - {after for before, after in pairs if re.match(f"[{LATIN}]", before)}
    ends = re.escape("".join(sorted(marks))) + SPACE + line
    return re.compile(f"{SPACE}*+[^{SPACE}{LATIN}{line}]*+[{LATIN}]++(?=[{ends}]|\\Z)|{SPACE}*+[^{SPACE}{line}]++|{SPACE}++|\n")


class Lattice:
    """Best paths through the lattices of words, for ``pieces`` as ``(piece, id, score)`` and the ids of bytes."""

    def __init__(self, pieces: list[tuple[str, int, float]], of_byte: dict[int, int]):
        # Text that only begins a piece is held without a score, so a search ends where no longer piece can follow.
        self.pieces = {piece[:n]: () for piece, _, _ in pieces for n in range(1, len(piece))}
        self.pieces |= {piece: (score, [i]) for piece, i, score in pieces}
        self.of_byte = of_byte
        self.parts = cuts_of([piece for piece, _, _ in pieces]).findall
        self.known = Memo(self.best_path)

    def best_path(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of the pieces whose scores sum up highest; of equal paths the first found."""
        size, find = len(word), self.pieces.get
        scores = [0.0] + [NOWHERE] * size
        last: list[tuple[int, list[int]]] = [(0, [])] * (size + 1)
        for start, before in enumerate(scores):  # its later scores change on the way
            for end in range(start + 1, size + 1):
                edge = find(word[start:end])
                if edge:
                    reached = before + edge[0]
                    if reached > scores[end]:
                        scores[end], last[end] = reached, (start, edge[1])
                    continue
                if end == start + 1 and before + UNKNOWN_SCORE > scores[end]:
                    scores[end], last[end] = before + UNKNOWN_SCORE, (start, [self.of_byte[b] for b in word[start].encode()])
                if edge is None:
                    break
        path, at = [], size
        while at:
            at, ids = last[at]
            path.append(ids)
        return array("i", [i for ids in reversed(path) for i in ids]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text whose spaces are shown."""
        return b"".join(map(self.known.__getitem__, self.parts(text)))


def _share(pieces: DataFrame) -> Broadcast:
    """The pieces for all tasks: those of texts, and the ids of bytes."""
    rows = pieces.select("piece", "id", "score", "bytes", "is_byte").collect()
    return pieces.sparkSession.sparkContext.broadcast((
        [(r.piece, r.id, r.score) for r in rows if not r.is_byte], {int(r.bytes, 16): r.id for r in rows if r.is_byte}))


def _encode(rows: DataFrame, pieces: DataFrame, key: str, text: str, shown: Callable[[str], str]) -> DataFrame:
    shared = _share(pieces)
    name = f"lattice_{uuid.uuid4().hex}"

    def ids_of(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
        lattice = worker_memo(name, lambda: Lattice(*shared.value))
        found = [lattice.encode(shown(t)) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return [keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))]

    return map_texts(rows, key, text, ids_of, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids array<int>")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``word, ids`` for ``words(word)``."""
    return _encode(words, pieces, "word", "word", str)


def encode(docs: DataFrame, pieces: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids`` for every document; null and empty texts have no ids."""
    return _encode(docs, pieces, key, text, lambda t: SPACE + t.replace(" ", SPACE) if t else "")


def decode(encoded: DataFrame, pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, text`` from ``key, ids``."""
    parts = encoded.select(key, F.posexplode("ids").alias("at", "id")).join(F.broadcast(pieces.select("id", "bytes")), "id")
    found = parts.groupBy(key).agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "bytes")))["bytes"], "").alias("hex"))
    return encoded.select(key).join(found, key, "left").select(
        key, F.coalesce(F.substring(F.decode(F.unhex("hex"), "UTF-8"), 2, 2**31 - 1), F.lit("")).alias("text"))
