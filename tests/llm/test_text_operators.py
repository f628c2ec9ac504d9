"""Operators that work on one text at a time, against plain Python versions."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from estatelens.llm.curve_packing import WordEncoder, encoder, hilbert_key
from estatelens.llm.line_quality import judge, line_fails
from estatelens.llm.main_text import main_text
from estatelens.llm.piece_counts import END, PieceCounter, counter
from estatelens.llm.queries import word_vocabulary

ODD = ["", None, "\n\n", "a\na\n a\na", "x " * 50, "é\n", "a b c d e a b c d e", "\na b", "word " * 3000, "a\tb\vc\x85d"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if found[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again))


def test_line_quality_counts():
    got = judge(pa.array(ODD, pa.string())).to_pylist()
    assert [tuple(x.values())[:5] for x in got] == [plain_counts(x) for x in ODD]
    assert len(judge(pa.array([], pa.string()))) == 0


# Lines with marks and symbols strewn in are made up for the test.
@pytest.mark.parametrize("line,fails", [
    ("The~~~ house=== by@@@ the## sea", True), ("The^ house~ by= the sea@", True), ("~~the ==house @@by ##the ^^sea", True),
    ("Wait... what?? No;; really,, yes--", True), ("Sales rose 5% and 7%, then 10% in 2024 (up from 3%).", False), ("5% 10% 20€", False),
    ("यह समुद्र के किनारे एक घर है।", False), ("\"Really?\" they said. 'Yes!' (No...)", False),
    ("Home | News | Sport | Contact", True), ("BUY!! NOW!! CHEAP!!", True), ("one one one two two two three three", True),
    ("All rights reserved.", True), ("A plain sentence about a house by the sea.", False), ("", False)])
def test_bad_lines(line, fails):
    assert line_fails(line) is fails


def test_main_text_leaves_out_the_rest_of_the_page():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header><h1>Site</h1></header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use <div>cookies</div></div><article><h1>Title</h1><p>Fish &amp;\n  chips<br>here</p><p>b<b>ol</b>d
      <aside>no</aside><ul><li>one</li></ul><section id="comments"><p>First!</p></section></article><footer>&copy;</footer></body></html>"""
    assert main_text(page) == "Title\n\nFish & chips here\n\nbold\n\none"
    assert [main_text(x) for x in (None, "", "plain text", "<", "<p class=\"x")] == ["", "", "plain text", "<", ""]


def test_main_text_without_a_marked_article():
    long = "A sentence that is long enough to be the text of an article, not a label or a link. " * 2
    page = f"<body><p>Short</p><nav>x</nav><nav>x</nav><nav>x</nav><p>{long}</p><p>End.</p></body>"
    assert main_text(page) == f"{long.strip()}\n\nEnd."


def test_main_text_follows_the_text_not_the_marks():
    long = "A sentence that is long enough to be the text of an article, not a label or a link."
    advert = '<div class="ad">Buy</div>'
    page = f"<body><div><div><h1>Title</h1></div></div><div><div><p>{long}</p></div></div>{advert}<div><p>End.</p></div></body>"
    assert main_text(page) == f"Title\n\n{long}\n\nEnd."
    teaser = "<article><h2>Another story</h2></article>"
    assert main_text(f"<body><div><p>{long}</p><p>{long}</p></div>{teaser}</body>") == f"{long}\n\n{long}"
    parts = (advert * 3).join(f"<p>{x}</p>" for x in (long, "Next to it.", "Far from it."))
    assert main_text(f"<body><p>Label</p><article>{parts}</article></body>") == f"{long}\n\nNext to it."


def greedy(word: str, pieces: set[str]) -> int:
    word, at, n = word + END, 0, 0
    while at < len(word):
        ends = [j for j in range(at + 1, len(word) + 1) if word[at:j] in pieces]
        if not ends:
            return -1
        at, n = ends[-1], n + 1
    return n


def test_piece_counts_are_those_of_greedy_matching():
    pieces = {"a", "ab", "abcd", "b", "bc", "cd" + END, "c", "d", "d" + END, "b" + END, "a" + END}
    words = ["", "a", "ab", "abc", "abcd", "abcabcd", "aaab", "abcdd", "xyz", "abx"]
    assert [PieceCounter(sorted(pieces)).count(w) for w in words[1:]] == [greedy(w, pieces) for w in words[1:]]
    path = word_vocabulary()
    with open(path, encoding="utf-8") as f:
        known = {p.removesuffix("</w>") + END if p.endswith("</w>") else p for p in json.load(f)["model"]["vocab"]}
    sample = ["house", "unbelievable", "thonanhelyti", "x9-k", "zzzzqqq", "..."]
    assert counter(path)(sample) == [greedy(w, known) for w in sample]


def test_ids_are_those_of_the_tokenizer():
    texts = ["Straße ΣΑΣ ÀB.,x a.. 'S don't İx <|endoftext|> 12,3. É. x y ŉ. ., ,", "", "House, house. HOUSE", "Áb\n\nb"]
    encode = encoder(word_vocabulary())
    expected = [x.ids for x in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, encode.dtype).tolist() for x in encode(texts)] == expected


def test_marked_and_accented_words_need_no_tokenizer_run(monkeypatch):
    """Also capitals whose small form depends on their place keep their ids."""
    encode = WordEncoder(word_vocabulary())
    texts = ["aς aΣ Σ", "été*** Été, naïve&&& word%%% *** &&& %%% ,"]
    expected = [x.ids for x in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    runs = []
    monkeypatch.setattr(encode, "_encode", lambda words, run=encode._encode: runs.extend(words) or run(words))
    assert [np.frombuffer(x, encode.dtype).tolist() for x in encode(texts)] == expected
    assert runs == ["aς", "aΣ", "Σ", "***", ",", "&&&", "%%%"]


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1
    assert os.path.basename(word_vocabulary("/x")) == "word_bpe_49k.json"


@pytest.mark.parametrize("start, end", [
    ("<form id=page>", "</form>"), ("<form>", ""), ('<div class="post widget">', "</div>"), ('<div class="has-sidebar"><form>', "</form></div>"),
    ('<div id="social"><div class="widget">', "</div></div>")])
@pytest.mark.parametrize("mark", ["article", "div"])
def test_article_inside_a_wrapper(start, end, mark):
    """A form around the page, or a class that sounds like a widget, hides no article."""
    text = ["A heading", *["One sentence after another tells what happened on the river that day. " * 3] * 3]
    article = f"<{mark}><h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:]) + f"</{mark}>"
    rest = '<div class="sidebar"><p>Other things to read on this site, one after another, in a long list of links that never ends.</p></div>'
    page = f"<html><body><nav>Home</nav>{start}{article}{rest}<div class=comments><p>{'I liked it. ' * 30}</p></div>{end}</body></html>"
    assert main_text(page).split("\n\n") == [t.strip() for t in text]
