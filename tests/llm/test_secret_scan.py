"""Secrets against a direct reading of the rules. All credentials here are
made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from polltally.llm.secret_scan import find_secrets, labelled_strings, train

RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def expected(text):
    found = [(m.start(), rank, name, m.end()) for rank, (name, rule, keep) in enumerate(RULES)
             for m in rule.finditer(text or "") if keep(m)]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def test_spans_by_form(spark):
    rng = random.Random(3)
    parts = ["password", "PassWord", "api_key", "apikey", "token", '"', "'", " ", ":", "=", "ab1", "AKIA", "AKIAQ7",
             "0123456789abcdef", "deadbeef", "XYZ012345678", "é", "🥇", "\n", "\\", "ſecret", "toKen", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "token=token:abcdefg", "AKIA" * 6, 'api_key = "' + "k" * 9 + '"' + " x" * 100_000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train(docs.select(docs.text.alias("value"), (docs.doc_id < 0).alias("secret")).limit(0))
    for row in find_secrets(docs, model, least_ratio=1e9).collect():
        assert [tuple(s) for s in row.secrets] == expected(texts[row.doc_id]), texts[row.doc_id]


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(32))
    prose = lambda n: " ".join(rng.choice(["reading", "configuration", "self-internal", "representation-of", "between"]) for _ in range(n))
    rows = [(i, f"{prose(30)} token={key()} {prose(5)}", "kept") for i in range(200)]
    rows += [(1000 + i, f"{prose(9)} {key()} {prose(4)} internal-representation-of-configuration", "kept") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = find_secrets(docs, train(labelled_strings(docs)))
    assert found.columns == ["doc_id", "text", "secrets"]
    text = {r[0]: r[1] for r in rows}
    for r in found.where("doc_id >= 1000").collect():
        assert [(s.kind, len(text[r.doc_id][s.start:s.past])) for s in r.secrets] == [("random", 32)]
    assert find_secrets(docs.limit(0), train(labelled_strings(docs.limit(0)))).count() == 0


def test_likelihood_ratio_of_runs(spark):
    """The models against counting steps one by one; one run is very long."""
    rng = random.Random(9)
    samples = [("aab", False), ("ab-c", False), ("Zz9", True), ("z9Z9", True), (None, True), ("x", None)]
    model = train(spark.createDataFrame(samples, "value string, secret boolean"))
    characters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"

    def log(secret, steps):
        seen = [p for v, s in samples if v and s is secret for p in zip(" " + v, v, strict=False)]
        of = lambda a, b: 0.5 + seen.count((a, b))
        return sum(math.log(of(a, b) / sum(of(a, c) for c in characters)) for a, b in steps)

    values = ["Z9Z9", "aabc", "-"] + ["".join(rng.choice(characters) for _ in range(n)) for n in (30, 300)]
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", model.of(F.col("v")).alias("ratio")).collect()
    for row in got:
        steps = list(zip(" " + row.v, row.v, strict=False))
        assert row.ratio == pytest.approx(log(True, steps) - log(False, steps))
    # A made-up image in text form, without any space.
    long = spark.createDataFrame([(1, "Z9" * 500_000)], "doc_id long, text string")
    assert [tuple(s) for s in find_secrets(long, model).first().secrets] == [("random", 0, 1_000_000)]
