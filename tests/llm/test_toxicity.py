"""Toxicity scores: held-out accuracy on invented texts, pairs of terms that
are toxic only together, and odd rows."""

from __future__ import annotations

import random

from polltally.llm.toxicity import score_toxicity, train


def texts(rng, n, mark):
    """Invented prose; ``mark`` returns words to add and the label."""
    rows = []
    for i in range(n):
        own = [rng.choice(["river", "stone", "table", "music", "garden", "window"]) for _ in range(rng.randint(5, 60))]
        extra, label = mark(rng)
        for word in extra:
            own.insert(rng.randrange(len(own)), word)
        rows.append((i, " ".join(own), label, "unused"))
    return rows


def held_out(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    model = train(table.drop("toxic"), table.where("doc_id % 4 > 0").select("doc_id", "toxic"))
    scored = score_toxicity(table, model)
    assert scored.columns == table.columns
    return [(r.toxic, r.toxicity) for r in scored.where("doc_id % 4 = 0").collect()]


def test_inflected_insults(spark):
    """The stem is made up for the test."""
    def mark(rng):
        toxic = int(rng.random() < 0.2)
        return ["Zorvag" + rng.choice(["", "en", "isch", "ler", "ung"])] * toxic, toxic
    for label, score in held_out(spark, texts(random.Random(1), 800, mark)):
        assert (score >= 0.5) == (label == 1)


def test_terms_toxic_only_together(spark):
    def mark(rng):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        return ["silly"] * insult + ["foreigners"] * group, int(insult and group)
    found = held_out(spark, texts(random.Random(2), 2000, mark))
    assert sum((score >= 0.5) == (label == 1) for label, score in found) >= 0.97 * len(found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (3, "x"), (4, "long " * 300_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None), (9, 0), (3, 7)], "doc_id long, toxic int")
    got = [r.toxicity for r in score_toxicity(docs, train(docs, labels)).collect()]
    assert len(got) == 5 and all(0 <= x <= 1 for x in got)
    none = score_toxicity(docs, train(docs, labels.limit(0)))
    assert all(r.toxicity <= 0.5 for r in none.collect())
    assert score_toxicity(docs.limit(0), train(docs.limit(0), labels)).count() == 0
