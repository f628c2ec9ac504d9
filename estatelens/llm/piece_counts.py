"""Number of word pieces of texts by a linear longest-match automaton.

Greedy longest match takes the longest vocabulary piece at each position. The
vocabulary is a trie. A node that isn't followed by the next character has a
failure link: the node that is reached after the longest pieces have been
taken off its string, with the number of pieces taken. So each character is
read once and no piece is built.
"""

from __future__ import annotations

import functools
import json
from collections import deque

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ends a word; a piece that may only end words ends with it.
END = "\n"
#: Different words whose counts a worker remembers.
REMEMBERED = 500_000


class PieceCounter:
    """Counts pieces of words; -1 where no pieces make up the word."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            whole.add(node)
        self.link, self.taken = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if node in whole:
                    self.link[node], self.taken[node] = 0, 1
                    continue
                at, taken = self.link[parent], self.taken[parent]
                while at >= 0 and c not in self.next[at]:
                    at, taken = self.link[at], taken + self.taken[at]
                if at >= 0:
                    self.link[node], self.taken[node] = self.next[at][c], taken
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        node = total = 0
        for c in word + END:
            while c not in self.next[node]:
                total += self.taken[node]
                node = self.link[node]
                if node < 0:
                    return -1
            node = self.next[node][c]
        while node:
            total += self.taken[node]
            node = self.link[node]
            if node < 0:
                return -1
        return total

    def __call__(self, words: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.count(word)
        return list(map(self.known.__getitem__, words))


@functools.cache
def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: its own
    where that prints, else the next free one from U+0100."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def counter(path: str) -> PieceCounter:
    """Counter for a tokenizer file whose vocabulary marks word ends with ``</w>``."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    return PieceCounter([p.removesuffix("</w>") + END if p.endswith("</w>") else p for p in vocabulary])


def count_pieces(text: Column, vocabulary: str) -> Column:
    """Struct of ``n_words``, ``n_pieces`` and ``n_unknown`` words of each text.

    Words stand between white space and count in lower case. A word that the
    vocabulary can't make up is one piece, as unknown words are. Nulls and
    empty texts have counts of zero.
    """
    def run(texts: pa.Array) -> pa.Array:
        count, rows = counter(vocabulary), []
        letters = byte_letters()
        for text in texts.to_pylist():
            low = (text or "").lower()
            if not low.isascii():
                low = low.encode("utf-8", "replace").decode("latin-1").translate(
                    {b: c for b, c in letters.items() if b > 0x7E})
            pieces = count(low.split())
            unknown = pieces.count(-1)
            rows.append((len(pieces), sum(pieces) + 2 * unknown, unknown))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_words", "n_pieces", "n_unknown"])

    return F.arrow_udf(run, "struct<n_words:bigint,n_pieces:bigint,n_unknown:bigint>")(text)
