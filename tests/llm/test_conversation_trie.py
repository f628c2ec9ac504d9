"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from estatelens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, key int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the trie, from the prefixes of all conversations."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = defaultdict(lambda: [0, 0, 0])  # children, leaves, saved
    for prefix, convs in members.items():
        if prefix:
            below[prefix[:-1]][0] += 1
    for prefix, convs in members.items():
        leaf = below[prefix][0] == 0
        saved = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for d in range(len(prefix) + 1):
            below[prefix[:d]][1] += leaf
            below[prefix[:d]][2] += saved
    rows = set()
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(prefix))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), *below[prefix],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_turns() -> list[tuple]:
    """Invented chat turns that share beginnings; some conversations are copies or very long."""
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        n = rng.choice((1, 2, 3, 4, 9)) if conv % 50 else 150
        for turn in range(n):
            text = f"hello {'there ' * rng.randint(0, 2)}" if turn < 4 or conv % 3 else "a long  way"
            rows.append((conv, turn, ("user", "assistant")[turn % 2], text, "x", 1))
    rows += [(conv, turn, "user", "the same again", "x", 1) for conv in range(1000, 1200) for turn in range(3)]
    return rows + [(2000, None, None, "first", "x", 1), (2000, 0, "user", None, "x", 1), (2000, 0, "user", None, "x", 1),
                   (2001, 1, "", "first", "x", 1), (None, 0, "user", "nobody", "x", 1)]


def test_every_node(spark):
    rows = made_up_turns()
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(0,), (3000,), (3001,)], "conv_id long"))
    turns = defaultdict(list, {3000: [], 3001: []})
    for conv, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        turns[conv].append((role or "", text or ""))
    got = [tuple(r) for r in found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(turns)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_conversations_without_turns(spark):
    found = conversation_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"], r["ends_sha256"]) for r in found] == [
        (5, 0, 2, 1, hashlib.sha256(b"5,7").hexdigest())]
