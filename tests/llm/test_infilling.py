"""Moved middles against cuts made unit by unit."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from polltally.llm.infilling import move_middles, restored

TEXTS = ["", None, "one", "a b", "été 🥇 ok", "costs $1 and \\2 {3}", "has <M> inside", "<<P", "S>", "\n\r\n x\n", "word " * 30_000,
         "x" * 200_000, "...", "　tab\tand more"]


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    first, middle, last = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{last}<P>{first}<M>{middle}", len(first), len(middle)
    return n, "psm", f"<P>{first}<S>{last}<M>{middle}", len(first), len(middle)


def test_matches_cuts_by_unit(spark):
    rows = [(k, t, "kept") for k, t in enumerate(TEXTS * 12)] + [(None, "no key", "kept"), (3, "a b", "kept"), (3, "a b", "kept")]
    moved = move_middles(spark.createDataFrame(rows, "doc_id int, text string, form string"))
    assert moved.columns == ["doc_id", "text", "form", "infilling"]
    got = moved.withColumn("again", restored(F.col("infilling.output"), F.col("infilling.form"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.infilling) == expected(row.doc_id, row.text), row.doc_id
        assert row.again == (row.text or "") and row.form == "kept"
    assert {r.infilling.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert move_middles(spark.createDataFrame([], "doc_id int, text string")).collect() == []
