"""The conversation trie on small invented conversations against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from sensorframe.llm import prefix_trie


def nodes_by_brute_force(conversations):
    """Rows of the trie over {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in under), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("shard_paths", "shard_turns"), [(5_000, 20_000), (3, 50)])
def test_trie_by_brute_force(spark, monkeypatch, shard_paths, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", shard_paths)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = np.random.default_rng(8)
    roles, texts = ["user", "assistant", ""], ["hello there", "how are you", "", "a  b\nc", "fine"]
    # Invented conversations: many common openings, copies of one conversation, one long one, some without turns.
    talks = {i: [(roles[rng.integers(3)] if d else "system", texts[rng.integers(5)] if d else texts[i % 2]) for d in range(rng.integers(1, 7))]
             for i in range(200)}
    talks |= {1000 + 300 * i: talks[9] for i in range(40)} | {5: [("user", f"turn {i}") for i in range(60)], 7: [], -3: []}
    rows = [(c, d if d else None, r or None, t or None, "x") for c, turns in talks.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string")
    members = spark.createDataFrame([(c,) for c in (7, -3, 9)], "conv_id long")
    got = prefix_trie.prefix_trie(turns.repartition(6), members)
    assert sorted(map(tuple, got.collect()), key=str) == nodes_by_brute_force(talks)


def test_trie_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0


def test_double_array_finds_only_what_it_holds():
    sequences = [[0, 5], [0, 5, 9], [0, 7], [3], [8, 0, 5]]
    trie = prefix_trie.DoubleArray(sequences)
    ends = [list(trie.walk(s))[-1] for s in sequences]
    assert len(set(ends)) == 5 and len(trie.slots) == 9
    for missing in ([5], [0, 9], [3, 1], [8, 0, 6]):
        with pytest.raises(KeyError):
            list(trie.walk(missing))
