"""License notices in texts, by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words, and a block matches a template
if it holds a given share of the template's words. Words are ordered by how
many texts hold them, rarest first, over the whole table. A matching block must
hold one of the first words of a template in this order (prefix filter), have
enough words (length filter) and, from the place of that first word on, still
be able to reach the overlap (positional filter). Only such pairs are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm import wordhash

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages of common license notices, by label.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at",
               "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
               "either express or implied"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
              "This work is licensed under the Creative Commons Attribution License. To view a copy of this license, visit creativecommons.org"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation",
            "This work is licensed under the GNU General Public License, version 3"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
             "the Free Software Foundation"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction",
            "Released under the MIT License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Share of a template's words that a block must hold.
CONTAINMENT = 0.8

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and each text's first word (and the end).

    Words are runs of letters and digits, in lower case; all bytes beyond ASCII
    count as letters. They never cross texts.
    """
    data = wordhash.lower(data)
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begins, ends = edge[:-1].copy(), edge[1:].copy()
    begins[1:] |= ~inside[:-1]
    ends[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & begins), np.flatnonzero(inside & ends) + 1
    return wordhash.span_hashes(wordhash.prefix_hashes(data), start, end), np.searchsorted(start, at)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


@dataclass
class Templates:
    """Templates as sets of words, by their numbers in the vocabulary."""

    vocabulary: np.ndarray         # hashes of all template words, sorted
    sets: list[np.ndarray]         # rarest word first once ordered
    labels: list[str]
    block: int                     # words in half a block

    @classmethod
    def of(cls, templates: dict[str, list[str]]) -> Templates:
        texts = [(label, _hashes(text)) for label in sorted(templates) for text in templates[label]]
        texts = [(label, h) for label, h in texts if len(h)]
        vocabulary = np.unique(np.concatenate([h for _, h in texts] or [np.zeros(0, np.uint64)]))
        sets = [np.searchsorted(vocabulary, np.unique(h)) for _, h in texts]
        return cls(vocabulary, sets, [label for label, _ in texts], max((len(h) for _, h in texts), default=1))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Vocabulary number of each word, -1 for others."""
        if not len(self.vocabulary):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1)

    def by_frequency(self, counts: np.ndarray) -> Templates:
        """The same templates with their words in the order of ``counts``."""
        rank = np.lexsort((np.arange(len(counts)), counts)).argsort()
        return Templates(self.vocabulary, [s[np.argsort(rank[s])] for s in self.sets], self.labels, self.block)


def word_frequencies(docs: DataFrame, text: str, templates: Templates) -> np.ndarray:
    """In how many texts each word of the vocabulary stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(templates.vocabulary), np.int64)
        for batch in batches:
            for _, data, at in wordhash.slices(batch[0]):
                words, first = _words(data, at)
                found = templates.find(words)
                hit = np.flatnonzero(found >= 0)
                owner = np.searchsorted(first, hit, "right")
                total += np.bincount(np.unique(owner * len(total) + found[hit]) % max(len(total), 1), minlength=len(total))
        yield pa.record_batch({"word": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(len(templates.vocabulary), np.int64)
    sums = docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    for r in sums.collect():  # one row for each word of the templates at most
        out[r["word"]] = r["n"]
    return out


def _matches(found: np.ndarray, first: np.ndarray, templates: Templates, share: float) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Texts with a matching block and their best share, for each template.

    ``found`` has the vocabulary number of every word. Block k of a text covers
    its words from k to k + 2 times half a block, so each run of words as long
    as a template lies in one block as a whole.
    """
    hit = np.flatnonzero(found >= 0)
    if not len(hit):
        return []
    owner = np.searchsorted(first, hit, "right") - 1
    half = (hit - first[owner]) // templates.block
    halves = -(-np.diff(first) // templates.block)
    base = np.concatenate(([0], np.cumsum(halves + 1)))  # a text of n halves has blocks -1 to n - 1
    block = base[owner] + half
    size = len(templates.vocabulary)
    pairs = np.unique(np.concatenate((block, block + 1)) * size + np.tile(found[hit], 2))
    of, word = pairs // size, pairs % size
    begin = np.flatnonzero(np.diff(of, prepend=-1))
    name, length = of[begin], np.diff(np.append(begin, len(of)))
    row = np.repeat(np.arange(len(begin)), length)
    by_word = np.argsort(word, kind="stable")
    cut = np.searchsorted(word[by_word], np.arange(size + 1))
    out = []
    for number, words in enumerate(templates.sets):
        need = ceil(share * len(words))
        place = np.full(len(begin), len(words))  # of the first template word in a block
        for k in range(len(words) - need, -1, -1):  # prefix filter
            place[row[by_word[cut[words[k]]:cut[words[k] + 1]]]] = k
        left = np.flatnonzero((len(words) - place >= need) & (length >= need))  # positional and length filter
        if not len(left):
            continue
        overlap = np.zeros(len(begin), np.int64)
        for w in words:
            overlap[row[by_word[cut[w]:cut[w + 1]]]] += 1
        good = left[overlap[left] >= need]
        out.append((np.searchsorted(base, name[good], "right") - 1, overlap[good] / len(words), number))
    return out


def scan_licenses(docs: DataFrame, text: str, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES,
                  share: float = CONTAINMENT) -> DataFrame:
    """License notices in every row of ``docs``, which comes back as the struct ``document``.

    A null text is empty; rows are judged each on its own, so ties and repeated
    rows don't matter, and no row is left out. ``places`` lists where a phrase
    starts, in words from 0 (phrase by phrase), ``phrase_labels`` and ``labels``
    are sorted, the latter with the labels of matching templates. ``score`` is
    the best share of a template in a block, or 1 with a phrase; 0 without either.
    """
    known = Templates.of(templates)
    ordered = known.by_frequency(word_frequencies(docs, text, known))
    wanted = [(_hashes(p), label) for p, label in phrases.items()]

    @F.pandas_udf("struct<n_words: bigint, places: array<bigint>, phrase_labels: array<string>, labels: array<string>, score: double>")
    def scan(column: pd.Series) -> pd.DataFrame:
        n = len(column)
        sizes, places, named, labels, score = np.zeros(n, np.int64), [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
        for row, data, at in wordhash.slices(pa.array(column, pa.large_string(), from_pandas=True)):
            words, first = _words(data, at)
            sizes[row:row + len(first) - 1] = np.diff(first)
            for phrase, label in wanted:
                start = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
                for k in range(1, len(phrase)):
                    start = start[words[start + k] == phrase[k]]
                owner = np.searchsorted(first, start, "right") - 1
                inside = start + len(phrase) <= first[owner + 1]
                for text_no, place in zip(owner[inside].tolist(), (start - first[owner])[inside].tolist()):
                    places[row + text_no].append(place)
                    named[row + text_no].add(label)
            for owner, overlap, number in _matches(ordered.find(words), first, ordered, share):
                np.maximum.at(score, row + owner, overlap)
                for text_no in np.unique(owner).tolist():
                    labels[row + text_no].add(ordered.labels[number])
        return pd.DataFrame({
            "n_words": sizes, "places": places, "phrase_labels": [sorted(x) for x in named],
            "labels": [sorted(a | b) for a, b in zip(named, labels)], "score": np.where([bool(x) for x in named], 1.0, score)})

    return docs.select(F.struct("*").alias("document"), scan(docs[text]).alias("found")).select("document", "found.*")
