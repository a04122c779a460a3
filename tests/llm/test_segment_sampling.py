"""Sampled segmentations: exact round trips, and their frequencies against all
segmentations of a short text."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from polltally.llm.segment_sampling import Vocabulary, join_pieces, sample_segmentations


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_round_trip_and_distinct_samples(spark, vocabulary):
    texts = ["Plain words, and more words.", " two  spaces \n\tand lines\r\n\n", "é 梦 🥇 \x00 ▁ <0x41> <s> </s>", "", None, " ", "a", "\n",
             "x" * 3_000, "word " * 60_000, "梦" * 500, "Plain words, and more words."]
    docs = spark.createDataFrame([(i % 11, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, segmentations string")
    got = sample_segmentations(docs, vocabulary, samples=3)
    assert got.columns == docs.columns
    rows = got.select("doc_id", F.col("text").alias("before"), F.posexplode("segmentations")).select("*", "col.*")
    seen = {}
    for r in join_pieces(rows, vocabulary).collect():
        assert r.text == (r.before or "")
        assert r.log_probability == pytest.approx(r.log_probability) and r.log_inclusion <= 1e-9
        seen.setdefault((r.doc_id, r.before), []).append(tuple(r.pieces))
    for (_, before), found in seen.items():
        assert len(set(found)) == len(found) or texts.count(before) > 1
        if before and before.isascii() and len(before) > 2:
            assert len(set(found)) == 3
    assert sample_segmentations(docs.limit(0), vocabulary).count() == 0


def test_frequencies(spark, vocabulary):
    piece = {p: i for i, p in enumerate(vocabulary.pieces) if p and i >= vocabulary.bytes_at + 256}
    text, ways = b" then", {}
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(text)]
        parts = [text[a:b] for a, b in itertools.pairwise(at)]
        if all(p in piece for p in parts):
            ids = tuple(piece[p] for p in parts)
            ways[ids] = math.exp(sum(vocabulary.logs[i] for i in ids))
    total = sum(ways.values())
    ways = {ids: p / total for ids, p in ways.items()}
    n = 20_000
    drawn = sample_segmentations(spark.range(n).select(F.col("id").alias("doc_id"), F.lit("then").alias("text")), vocabulary, 2)
    first, both, weighted = Counter(), Counter(), Counter()
    for r in drawn.select("segmentations").collect():
        pair = [tuple(s.pieces) for s in r[0]]
        first[pair[0]] += 1
        both[tuple(pair)] += 1
        for s in r[0]:
            assert math.exp(s.log_probability) == pytest.approx(ways[tuple(s.pieces)])
            weighted[tuple(s.pieces)] += math.exp(s.log_probability - s.log_inclusion)
    for ids, p in ways.items():
        assert first[ids] / n == pytest.approx(p, abs=0.015)
        assert weighted[ids] / n == pytest.approx(p, abs=0.03)
    for (a, b), seen in both.items():
        assert a != b and seen / n == pytest.approx(ways[a] * ways[b] / (1 - ways[a]), abs=0.015)
