"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from polltally.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows, ids=()):
    own = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in own.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        children[node[:-1] if node else None] += 1
    for node, convs in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * words
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(c), len(n), min(members[n[:-1]]) if n else -1, len(c), children[n], leaves[n], saved[n],
                   digest(i for i in c if paths[i] == n)) for n, c in members.items())


def built(spark, rows, ids=(), **sizes):
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA))
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.conversation_trie(turns, known, **sizes).collect())


def test_matches_a_trie_in_memory(spark, monkeypatch):
    """Small shards, so totals pass through several steps of them."""
    monkeypatch.setattr(prefix_trie, "WIDER", 8)
    monkeypatch.setattr(prefix_trie, "STRETCH", 16)
    rng = random.Random(5)
    rows = []
    for conv in range(-3, 90):
        # Half of the conversations share their first turns.
        for turn in range(rng.choice([1, 2, 5, 9])):
            rows.append((conv, turn, "user", "same words" if turn < 2 and conv % 2 else rng.choice(["a", "b c", "", None]), "kept"))
    rows += [(conv, t, "user", f"copied turn {t}", "kept") for conv in range(200, 230) for t in range(4)]
    rows += [(500, None, None, "without a number", "kept"), (500, 1, "user", "x", "kept"), (500, 1, "user", "x", "kept"), (None, 1, "user", "x", "kept")]
    # Two conversations that differ only after many turns.
    rows += [(conv, t, "user", str(t if t < 60 else conv), "kept") for conv in (600, 601) for t in range(62)]
    rng.shuffle(rows)
    assert built(spark, rows, ids=[500, 700, 701], shard_turns=40) == expected(rows, [500, 700, 701])


def test_empty_table_and_single_conversation(spark):
    assert built(spark, []) == []
    rows = [(7, 0, "user", "one two", "")]
    assert built(spark, rows) == expected(rows)


def test_queue_spills_in_order():
    queue, rng = prefix_trie.MessageQueue(held=10), random.Random(1)
    sent = [(rng.randrange(-5, 0), rng.randrange(4), 0, i, 1) for i in range(500)]
    for message in sent:
        queue.push(*message)
    assert len(queue.runs) > 10
    for key in sorted({m[:3] for m in sent}):
        assert sorted(queue.take(*key)) == sorted(m[3:] for m in sent if m[:3] == key)
    assert not queue.messages and not queue.runs
