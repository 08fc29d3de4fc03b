"""The prefix trie against counts over all prefixes, on made-up conversations."""

import hashlib

import numpy as np
import pytest

from tracklab.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path int"


def all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node), sum(not children(n) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("shard_rows", [1, 7, 1000])
def test_trie_equals_counts_over_prefixes(spark, shard_rows):
    rng = np.random.default_rng(5)
    texts = ["", "a", "é漢", "long text " * 9]
    conversations = {int(c): [(("user", "assistant")[t % 2], texts[rng.integers(0, 1 + t % 4)]) for t in range(rng.integers(0, 6))] for c in rng.permutation(150)}
    # A large group of copies, and one that continues it for long.
    copies = [("user", "same"), ("assistant", "again")]
    conversations |= {c: copies for c in range(200, 290)} | {290: copies + [("user", "on")] * 130}
    rows = [(c, None if t == 0 else t, None if (role, text) == ("", "") else role, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), everyone, shard_rows).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == all_prefixes(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
