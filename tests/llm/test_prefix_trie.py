"""The trie of conversation openings, against one built in memory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from optionframe.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth string, n_convs long"
# Chat turns made up for the tests: shared openings, one conversation inside another, nulls,
# equal turn numbers and repeated rows.
CHATS = {
    3: ["hello there", "hi", "how are you"], 5: ["hello there", "hi"], 8: ["hello there", "hi", "what is new", "not much"],
    9: ["hello there", "good day to you"], 12: ["bye"], 20: ["hello there", "hi", "how are you"], 21: [None, ""], 22: ["", None],
}


def rows_of(chats):
    return [(c, t, "user" if t % 2 == 0 else "bot", text, "x", -1) for c, texts in chats.items() for t, text in enumerate(texts)]


def expected(chats, others=()):
    """The trie of conversations given as lists of (role, text)."""
    paths = {c: tuple(turns) for c, turns in chats.items()} | {c: () for c in others if c not in chats}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
            if d:
                children[paths[c][: d - 1]].add(paths[c][:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in children[path])
    ends = lambda path: ",".join(str(c) for c in members[path] if paths[c] == path).encode()
    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
                   leaves[p], saved[p], hashlib.sha256(ends(p)).hexdigest()) for p in members)


def result(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("stretch", [2, 1024])
def test_openings_and_subtree_sums(spark, monkeypatch, stretch):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    turns = spark.createDataFrame(rows_of(CHATS), TURNS)
    paths = {c: [("user" if t % 2 == 0 else "bot", text or "") for t, text in enumerate(texts)] for c, texts in CHATS.items()}
    assert result(trie.prefix_trie(turns)) == expected(paths)
    silent = spark.createDataFrame([(1,), (3,), (40,), (None,)], "conv_id long")
    assert result(trie.prefix_trie(turns, silent)) == expected(paths, [1, 3, 40])


def test_null_and_repeated_turns(spark):
    rows = [(1, None, "user", "first", "", 0), (1, 0, "user", "second", "", 0), (1, 0, "user", "second", "", 0),
            (2, 4, "user", "first", "", 0), (2, 5, "user", "second", "", 0), (None, 1, "user", "lost", "", 0)]
    user = lambda *texts: [("user", text) for text in texts]
    assert result(trie.prefix_trie(spark.createDataFrame(rows, TURNS))) == expected(
        {1: user("first", "second", "second"), 2: user("first", "second")})


def test_a_long_conversation(spark):
    chats = {1: ["word"] * 300, 2: ["word"] * 299 + ["other"]}
    paths = {c: [("user" if t % 2 == 0 else "bot", text) for t, text in enumerate(texts)] for c, texts in chats.items()}
    assert result(trie.prefix_trie(spark.createDataFrame(rows_of(chats), TURNS))) == expected(paths)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
