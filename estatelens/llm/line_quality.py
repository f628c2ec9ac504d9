"""Line-first cleaning: judge each line, drop bad ones, then judge what is left.

A line fails when it is navigation (separators between its words), shouting
(a symbol or a repeated mark after most words), full of symbols, repetitive (words said
twice and more in a row), or mostly phrases of known notices. A text is rejected when more than a set share of
its word characters stood in failed lines.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.llm import wordhash as wh

#: Fewest words of a text, and the most percent of them in repeated windows.
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20
#: Largest share of word characters that failed lines may hold.
MAX_LOST = 0.5
#: Largest shares of a line's words: separators, words ending in a symbol or a repeated mark.
MAX_SEPARATORS, MAX_MARKED = 0.2, 0.5
#: Largest share of symbols among a line's characters other than spaces.
MAX_SYMBOLS = 0.3
#: Largest share of words that may equal the word before, in lines from so many words.
REPETITIVE_FROM, MAX_STUTTER = 8, 0.3
#: Least share of a line's words in phrases of notices that sites add to their texts, and those phrases.
NOTICE_SHARE = 0.5
NOTICES = re.compile(
    r"\b(all rights reserved|cookie policy|privacy policy|terms of (use|service)|sign up|log in|"
    r"subscribe|click here|read more|share this|enable javascript|lorem ipsum)\b", re.IGNORECASE)
#: Characters that are neither of words nor marks of a sentence, and those marks.
SYMBOLS = (r"#$%&*+/<=>@\\^_`|~\u00a2-\u00a9\u00ac-\u00b1\u00b4\u00b6\u00b8\u00d7\u00f7\u2020-\u2023\u2030-\u2038\u203b-\u205e"
           r"\u20a0-\u20cf\u2100-\u2bff\uff03-\uff06\uff0a\uff0b\uff0f\uff1c-\uff1e\uff20\U0001f000-\U0001faff")
MARKS = r"!-/:-@\[-`{-~\u00a1\u00ab\u00b7\u00bb\u00bf\u2010-\u2027\u2039\u203a\u3001-\u3003\uff01-\uff0f\uff1a-\uff20"
# One symbol after a digit is a unit, as in 5%.
_SYMBOLS = re.compile(rf"[{SYMBOLS}](?<!\d.)")
_MARKED = re.compile(rf"([{SYMBOLS}{MARKS}])(?!\S)(?:(?<=\1\1)|(?<=[{SYMBOLS}])(?<!\d.))")

TYPE = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,n_failed_lines:bigint,lost:double,kept:boolean>")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values in each [at[i], at[i + 1])."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def line_fails(line: str) -> bool:
    """The verdict on one line; an empty line passes."""
    words = line.split()
    if not words:
        return False
    separators = sum(w in ("|", "»", "›", "·", "•", ">") for w in words)
    marked = sum(1 for _ in _MARKED.finditer(line))
    if separators > MAX_SEPARATORS * len(words) or marked > MAX_MARKED * len(words):
        return True
    if len(_SYMBOLS.findall(line)) > MAX_SYMBOLS * sum(map(len, words)):
        return True
    stutter = sum(a == b for a, b in zip(words, words[1:]))
    if len(words) >= REPETITIVE_FROM and stutter > MAX_STUTTER * len(words):
        return True
    noticed = sum(len(m[0].split()) for m in NOTICES.finditer(line))
    return noticed > 0 and noticed >= NOTICE_SHARE * len(words)


def _measure(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of each text of a slice."""
    start, end, first = wh.words(data, at)
    prefix = wh.prefix_hashes(data)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    n_words = np.diff(first)

    hashes, begin = wh.windows(wh.span_hashes(prefix, start, end), first, WINDOW)
    text = np.searchsorted(first, begin, "right") - 1
    _, group, copies = np.unique(wh.mix(hashes + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = begin[copies[group] > 1]
    cover = np.bincount(again, minlength=len(start) + 1) - np.bincount(again + WINDOW, minlength=len(start) + 1)

    breaks = np.flatnonzero(data == 0x0A)
    edges = np.unique(np.concatenate([at[:-1], breaks + 1, at[-1:]]))
    line_start, line_end = edges[:-1], edges[1:]
    line_end = line_end - (data[line_end - 1] == 0x0A) if len(line_end) else line_end
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    owner = np.searchsorted(at, line_start, "right") - 1
    key = wh.mix(wh.span_hashes(prefix, line_start, line_end) + owner.astype(np.uint64))
    _, one = np.unique(key, return_index=True)
    repeat = np.ones(len(key), np.int64)
    repeat[one] = 0
    return {
        "n_words": n_words,
        "word_chars": _sums(characters[end] - characters[start], first),
        "n_symbols": _sums(_SYMBOL[data], at),
        "n_dup_lines": np.bincount(owner, repeat, len(at) - 1).astype(np.int64),
        "n_repeat_words": _sums(np.cumsum(cover)[:len(start)] > 0, first),
    }


def judge(texts: pa.Array, fails: Callable[[str], bool] = line_fails) -> pa.Array:
    """Counts and verdict of each text, as ``TYPE``; a null is an empty text.

    White space counts for nothing, in words and in what is lost.
    """
    parts = [_measure(data, at) for _, data, at in wh.slices(texts)]
    columns = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64)
               for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    failed, lost = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for i, text in enumerate(texts.to_pylist()):
        verdicts = [(fails(line), sum(map(len, line.split()))) for line in (text or "").split("\n")]
        failed[i] = sum(bad for bad, _ in verdicts)
        lost[i] = sum(n for bad, n in verdicts if bad) / max(1, sum(n for _, n in verdicts))
    n = columns["n_words"]
    columns["base_failed"] = (n < MIN_WORDS) | (100 * columns["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
    columns |= {"n_failed_lines": failed, "lost": lost, "kept": ~columns["base_failed"] & (lost <= MAX_LOST)}
    return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def line_quality(text: Column) -> Column:
    """Struct of counts and the verdict ``kept`` for each text.

    Nulls and texts without words have counts of zero and aren't kept. Equal
    texts get equal verdicts. Lines and windows never cross texts.
    """
    return F.arrow_udf(lambda texts: judge(texts), TYPE)(text)


def kept_texts(text: Column) -> Column:
    """Struct of the verdict ``kept`` and, where it is true, the ``text`` without its failed lines.

    Each line is judged once for both; a filter on the verdict doesn't repeat the work. Nulls and texts without words aren't kept.
    """
    def run(texts: pa.Array) -> pa.Array:
        fails = functools.cache(line_fails)
        kept = judge(texts, fails).field("kept")
        clean = [None if not good else "\n".join(x for x in t.split("\n") if not fails(x))
                 for t, good in zip(texts.to_pylist(), kept.to_pylist())]
        return pa.StructArray.from_arrays([kept, pa.array(clean, pa.string())], names=["kept", "text"])

    return F.arrow_udf(run, "struct<kept:boolean,text:string>").asNondeterministic()(text)
