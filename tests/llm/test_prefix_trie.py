"""Conversation tries against a plain count of all prefixes; all turns are made up."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def counted(conversations: dict[int, tuple]) -> set:
    """All prefixes with their numbers, by going through every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.mark.parametrize("shard_turns", [10**9, 60])
def test_nodes_equal_counted_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    draw = np.random.default_rng(4)
    texts = ["", "Hello there", "a\tb\x0bc", "é è x", "yes"]
    rows, expected = [], {}
    for conv in range(150):
        turns = tuple((str(draw.choice(["user", "assistant"])), texts[draw.integers(0, 5)]) for _ in range(draw.integers(1, 6)))
        turns = turns[:1] * 2 + (("user", "long"),) * 70 if conv % 50 == 3 else turns if conv % 3 else (("system", "same"), ("user", "copy"))
        expected[conv] = turns
        rows += [(conv, i if i else None, role or None, text or None) for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, TURNS).withColumn("words", F.lit("taken")).withColumn("path", F.lit(1))
    digested = prefix_trie.digest_turns(table)
    kind = digested.schema["turns"].dataType.simpleString()
    silent = spark.createDataFrame([(900, []), (901, None)], f"conv_id long, turns {kind}")
    found = prefix_trie.prefix_nodes(digested.unionByName(silent))
    assert {tuple(r) for r in found.collect()} == counted(expected | {900: (), 901: ()})


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_nodes(prefix_trie.digest_turns(spark.createDataFrame([], TURNS))).count() == 0


def test_packed_arrays_hold_exactly_their_sequences():
    draw = np.random.default_rng(2)
    known = sorted({tuple(draw.integers(0, 40, draw.integers(1, 6)).tolist()) for _ in range(800)})
    flat = np.concatenate([np.array(s) for s in known])
    lengths = np.array([len(s) for s in known])
    base, check = prefix_trie.pack(flat, np.cumsum(lengths) - lengths, lengths)
    prefixes = {s[:d] for s in known for d in range(len(s) + 1)}
    nodes = {}
    for s in known + [tuple(draw.integers(0, 40, 4).tolist()) for _ in range(500)]:
        walked = prefix_trie.walk(base, check, np.array(s), np.array([0]), np.array([len(s)]))
        for d, node in enumerate(walked.tolist()):
            assert (node >= 0) == (s[:d] in prefixes)
            if node >= 0:
                assert nodes.setdefault(node, s[:d]) == s[:d]
    assert len(nodes) == len(prefixes)
