"""Counts the tokens of whole texts without producing any.

Byte-pair merging with a heap over a linked list: the adjacent pair of lowest rank is popped
and merged until no pair has a rank.  The count is the number of first symbols less the merges.
The work for a chunk grows as n log n, so even a text without white space is counted whole.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value, worker_memo
from tourcast.llm.encoding import WITH_SPACE, share_tokenizer
from tourcast.llm.texts import Memo, map_texts

ship_by_value(__name__)

# How byte-level encoders split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter:
    """``count(text)`` for the merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        vocabulary = content["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        # (left, right) -> (rank, merged), with symbols as numbers
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.first = [vocabulary[c] for c in byte_symbols()]
        added = [t["content"] for t in content.get("added_tokens", [])]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.marks = added
        self.split = regex.compile(WITH_SPACE).findall
        self.counts = Memo(self._of_chunk, half=400_000)

    def _of_chunk(self, chunk: str) -> int:
        if len(chunk) > 1 and chunk[-1] in ".,;:!?" and chunk[:-1].strip(" ").isalpha():
            return self.counts[chunk[:-1]] + self.counts[chunk[-1]]
        return sum(self.merged(word.encode("utf-8", "surrogatepass")) for word in WORDS.findall(chunk))

    def merged(self, word: bytes) -> int:
        """Symbols left of one word when no pair can be merged any more."""
        merges, symbols = self.merges, [self.first[b] for b in word]
        size = left = len(symbols)
        following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], at, found[1], symbols[at], symbols[at + 1])
                for at in range(size - 1) if (found := merges.get((symbols[at], symbols[at + 1])))]
        heapify(heap)
        while heap:
            _, at, merged, a, b = heappop(heap)
            other = following[at]
            if symbols[at] != a or other >= size or symbols[other] != b:
                continue  # one side has been merged meanwhile
            symbols[at], symbols[other] = merged, -1
            left -= 1
            after = following[at] = following[other]
            if after < size:
                preceding[after] = at
                if found := merges.get((merged, symbols[after])):
                    heappush(heap, (found[0], at, found[1], merged, symbols[after]))
            before = preceding[at]
            if before >= 0 and (found := merges.get((symbols[before], merged))):
                heappush(heap, (found[0], before, found[1], symbols[before], merged))
        return left

    def count(self, text: str) -> int:
        parts, added = [text], 0
        if any(mark in text for mark in self.marks):
            parts = self.added.split(text)
            added = len(parts) - 1
        return added + sum(sum(map(self.counts.__getitem__, self.split(p))) for p in parts)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row: UTF-8 bytes and tokens of the whole text.

    Null texts count as empty and have none.  ``tokenizer`` is the path of a byte-level
    tokenizer file; its added tokens inside a text count as one each.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def rows(keys, texts):
        counter = worker_memo(f"counter_{hash(shared.value)}", lambda: TokenCounter(shared.value))
        return [keys, [len(t.encode("utf-8", "surrogatepass")) for t in texts], [counter.count(t) for t in texts]]

    kind = dict(docs.dtypes)[key]
    return map_texts(docs, key, text, rows, f"`{key}` {kind}, n_bytes long, n_tokens long")
