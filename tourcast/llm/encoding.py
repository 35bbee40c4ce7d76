"""Token ids of whole texts from a tokenizer file, with repeated chunks encoded once.

Encoders of this kind never join characters across certain places, such as the space before a
word.  Texts are cut there, each Python worker keeps the ids of the chunks it met lately, and new
chunks are encoded many at a time.
The result equals encoding the whole text, added tokens inside it included.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tourcast.functions.shipping import ship_by_value, worker_memo

ship_by_value(__name__)

WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Chunks of encoders that put the space before a word into its token, and of those that drop white space.
WITH_SPACE = f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
WITHOUT_SPACE = f"[^{WHITE}]+"
SEPARATORS = re.compile("[\x1c-\x1f]").search  # white space to Python's ``split`` only
UNUSUAL = re.compile("[\\0\\t\\x0b-\\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
BYTES_PER_ID = 4


# What stands between chunks that are encoded in one go: it is one token and never part of a chunk's.
BETWEEN = {WITH_SPACE: "\n", WITHOUT_SPACE: " \0 "}
AT_ONCE = 200              # new chunks encoded in one go
PORTION = 1 << 20          # characters of text taken at a time
REMEMBERED = 120_000_000   # bytes of chunks and ids in each of two generations, if nothing else is asked for


class Encoder:
    """Gives ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, chunks: str, remembered: int | None = None):
        self.remembered = remembered or REMEMBERED
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) + ")")
        self.pattern, self.between = re.compile(chunks).findall, BETWEEN[chunks]
        self.words_only = chunks == WITHOUT_SPACE
        self.mark = int.from_bytes(self._alone(self.between), "little")
        self.model, self.letters = self.tokenizer.model, self._letters()
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}
        self.size = 0

    def split(self, text: str) -> list[str]:
        """The chunks of a text.  Without unusual white space, plain string methods find the same ones faster."""
        if self.words_only:
            return self.pattern(text) if SEPARATORS(text) else text.split()
        if UNUSUAL(text) or any(pair in text for pair in ("  ", " \n", "\n ", "\n\n")):
            return self.pattern(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _letters(self) -> dict[int, str] | None:
        """What the model sees of each plain letter; None if words of such letters may be changed otherwise or split."""
        def seen(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = [chr(c) for c in range(256) if PLAIN(chr(c))]
        single = ["".join(seen(c)) for c in letters]
        if not self.words_only or seen("".join(letters)) != ["".join(single)] or any(map(PLAIN, self.marks)):
            return None
        return dict(zip(map(ord, letters), single))

    def _of_letters(self, word: str) -> bytes:
        """The ids of a word of plain letters, from the model itself: normalising and splitting take longer than the model."""
        return b"".join([t.id.to_bytes(BYTES_PER_ID, "little") for t in self.model.tokenize(word.translate(self.letters))])

    def _alone(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return b"".join(i.to_bytes(BYTES_PER_ID, "little") for i in ids)

    def _together(self, chunks: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([self.between.join(chunks)], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, "<u4")
        ends = np.flatnonzero(ids == self.mark) * BYTES_PER_ID
        if len(ends) != len(chunks) - 1:  # a chunk holds the mark itself
            return list(map(self._alone, chunks))
        raw, begin, found = ids.tobytes(), 0, []
        for end in [*ends.tolist(), len(raw)]:
            found.append(raw[begin:end])
            begin = end + BYTES_PER_ID
        return found

    def _keep(self, chunk: str, ids: bytes) -> None:
        self.known[chunk] = ids
        self.size += 150 + len(chunk) + len(ids)

    def _learn(self, chunks: Iterable[str]) -> None:
        """Adds the ids of ``chunks`` to those known: from the earlier generation, or encoded in groups."""
        new, alone, tails = {}, [], []
        for chunk in chunks:
            ids = self.earlier.get(chunk)
            if ids is not None:
                self._keep(chunk, ids)
                continue
            # A word's final punctuation is encoded apart, so the word is known without it, too.
            word = chunk[:-1].lstrip(" ") if chunk[-1] in ".,;:!?" else ""
            if word.isalpha() and word.lower().isalpha():
                tails.append(chunk)
                new |= {c: None for c in (chunk[:-1], chunk[-1]) if c not in self.known}
            elif chunk.isspace():
                alone.append(chunk)
            else:
                new[chunk] = None
        if self.letters:
            for chunk in list(filter(PLAIN, new)):
                self._keep(chunk, self._of_letters(chunk))
                del new[chunk]
        new = list(new)
        for i in range(0, len(new), AT_ONCE):
            group = new[i:i + AT_ONCE]
            found = self._together(group)
            self.known.update(zip(group, found))
            self.size += 150 * len(group) + sum(map(len, group)) + sum(map(len, found))
        for chunk in alone:
            self._keep(chunk, self._alone(chunk))
        for chunk in tails:
            self._keep(chunk, self.known[chunk[:-1]] + self.known[chunk[-1]])

    def _portion(self, texts: list[str]) -> Iterator[bytes]:
        chunks, ends = [], []
        for text in texts:
            if any(mark in text for mark in self.marks):
                for i, part in enumerate(self.added.split(text)):
                    chunks += [part] if i % 2 else self.split(part)
            else:
                chunks += self.split(text)
            ends.append(len(chunks))
        if self.size > self.remembered:
            self.known, self.earlier, self.size = {"": b""}, self.known, 0
        ids = list(map(self.known.get, chunks))
        missing = [i for i, found in enumerate(ids) if found is None]
        self._learn({chunks[i] for i in missing})
        for i in missing:
            ids[i] = self.known[chunks[i]]
        begin = 0
        for end in ends:
            yield b"".join(ids[begin:end])
            begin = end

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order; a few texts are taken at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= PORTION:
                yield from self._portion(held)
                held, size = [], 0
        yield from self._portion(held)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content for all tasks, so that only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def worker_encoder(tokenizer: Broadcast, chunks: str, remembered: int | None = None) -> Encoder:
    """This worker's encoder for a shared tokenizer."""
    return worker_memo(f"encoder_{hash((tokenizer.value, chunks))}", lambda: Encoder(tokenizer.value, chunks, remembered))
