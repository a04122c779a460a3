"""Benchmark passages against a direct search of every window."""

from __future__ import annotations

import random
import re

import pytest

from polltally.llm.contamination import mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, window):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        own = WORD.findall(lower(passage))
        size = min(window, len(own))
        if item is None or not size:
            continue
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize(("window", "block_words"), [(13, 500_000), (3, 40)])
def test_matches_direct_search(spark, window, block_words):
    rng = random.Random(4)
    lexicon = ["a", "The", "the", "été", "x1", "Straße", "conjunction", "internationalisation", "b"]
    prose = lambda n: " ".join(rng.choice(lexicon) + rng.choice(["", ",", "\n", "-"]) for _ in range(n))
    items = [(i, prose(rng.choice([1, 2, 5, 13, 14, 40]))) for i in range(12)]
    items += [(3, "again other words under one id"), (None, "no id"), (50, None), (51, ""), (52, "?!")]
    docs = [prose(rng.choice([0, 1, 12, 13, 60])) for _ in range(40)]
    docs += [prose(30) + " " + items[k % 12][1].upper() + " " + prose(200 * (k % 3)) for k in range(20)]
    docs += [None, "", "...", docs[-1], docs[-1]]
    table = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(docs)], "doc_id long, text string, n_hit string")
    got = mark_contamination(table, spark.createDataFrame(items, "item_id int, text string"),
                             window=window, block_words=block_words)
    assert got.columns == ["doc_id", "text", "n_words", "n_hit", "items", "contaminated"]
    for row in got.collect():
        assert tuple(row)[2:] == expected(docs[row.doc_id], items, window), row.doc_id


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r)[2:] for r in mark_contamination(docs, none).collect()] == [(2, 0, [], False)]
    assert mark_contamination(docs.limit(0), none).collect() == []
