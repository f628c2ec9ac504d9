"""License scans against plain regular expressions and sets."""

from __future__ import annotations

import random
import re
from math import ceil

from estatelens.llm.license_scan import CONTAINMENT, PHRASES, TEMPLATES, Templates, scan_licenses

SCHEMA = "doc_id long, text string, labels string, found int"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, block: int) -> tuple:
    """Phrases word by word, then every block against every template."""
    w = words(text)
    hits = [(k, label) for p, label in PHRASES.items() for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
    score, labels = 1.0 if hits else 0.0, {label for _, label in hits}
    for k in range(-block, len(w), block):
        own = set(w[max(k, 0):k + 2 * block])
        for label, texts in TEMPLATES.items():
            for t in texts:
                want = set(words(t))
                if len(own & want) >= ceil(CONTAINMENT * len(want)):
                    score = max(score, len(own & want) / len(want))
                    labels.add(label)
    return len(w), sorted(k for k, _ in hits), sorted({label for _, label in hits}), sorted(labels), score


def test_scan(spark):
    rng = random.Random(1)
    notices = [t for texts in TEMPLATES.values() for t in texts]
    common = [w for t in notices for w in t.split()]
    texts = [None, "", "...", "MIT", "license mit license", "mit", "License. CC-BY, cc by\ncc by", "é mit LICENSE É", "gnu general public"]
    for k in range(200):
        w = [rng.choice(common + ["émile", "the", "x1"]) for _ in range(rng.choice((3, 40, 400)))]
        notice = [x for x in rng.choice(notices).split() if rng.random() < (0.7, 0.85, 0.97, 1)[k % 4]]
        at = rng.randint(0, len(w))
        texts.append(rng.choice((" ", "\n", ", ")).join(w[:at] + notice * (k % 3) + w[at:]))
    texts += [texts[-1]] * 3
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r["document"]["doc_id"]: r for r in scan_licenses(rows, "text").collect()}
    block = Templates.of(TEMPLATES).block
    for i, t in enumerate(texts):
        r = found[i]
        assert (r["n_words"], sorted(r["places"]), r["phrase_labels"], r["labels"], r["score"]) == expected(t, block), t
    assert len({tuple(r["labels"]) for r in found.values()}) > 5


def test_nothing_to_scan(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA), "text").collect() == []
    one = scan_licenses(spark.createDataFrame([(1, "MIT License", "x", 1)], SCHEMA), "text", templates={}).first()
    assert one["labels"] == ["mit"] and one["places"] == [0]
