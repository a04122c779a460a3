"""Table-driven cases for the choice, comment and key rules, and the line
helpers, on small post rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from polltally.functions import text as tx

URL = "https://vote.example/poll"
WIDE = "　"

# (text, fund, ticker, comment); texts are made up for the test.
CASES = [
    ("", "", "", ""),
    (None, "", "", ""),
    ("pick🥇\nK1 Alpha Co\nwhy→cheap", "K1 Alpha Co", "K1", "cheap"),
    (f"🥇\nK1 A\n→one\n\n two \n{URL} #tag\nthree", "K1 A", "K1", "one%0D%0Atwo%0D%0Athree"),
    ("🥇\nK1 A why→\nbody", "K1 A why→", "K1", "body"),
    ("🥇\n007 \n→ spaced ", "007 ", "007", " spaced"),
    ("🥇\nK1 A\n→a→b", "K1 A", "K1", "a"),
    ("🥇\nK1 A\n→old\nmore\nx→new", "K1 A", "K1", "new"),
    ("🥇\nK1 A\n→kept\nlost→\nnext", "K1 A", "K1", "kept%0D%0Anext"),
    (f"🥇\nK1 A\n→gone {URL}\nnext", "K1 A", "K1", "next"),
    ("🥇\n\nK1 A", "", "", ""),
    ("🥇\n\n🥇\nK2 B", "K2 B", "K2", ""),
    ("🥇\n K1 A", " K1 A", "", ""),
    (f"🥇\nK1{WIDE}A", f"K1{WIDE}A", f"K1{WIDE}A", ""),
    ("🥇\r\nK1\r\n→a\r\n\tb\t", "K1\r", "K1\r", "a%0D%0Ab"),
    ("→only", "", "", "only"),
    ("text\n🥇", "", "", ""),
    ("🥇\nK1 A\n→100% sure\n%20 stays", "K1 A", "K1", "100% sure%0D%0A%20 stays"),
    ("🥇\n   \nK1 A", "   ", "", ""),
]


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "post_id long, text string")
    fund = tx.extract_choice("text")
    out = df.select("post_id", fund.alias("fund"), tx.candidate_key(fund).alias("ticker"),
                    tx.extract_comment("text", URL).alias("comment"))
    return {r.post_id: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_choice_key_comment(rules, i):
    _, fund, ticker, comment = CASES[i]
    row = rules[i]
    assert (row.fund, row.ticker, row.comment) == (fund, ticker, comment)


def test_trim_keeps_inner_space_and_strips_unicode_edges(spark):
    df = spark.createDataFrame([("\t a　b 　\r ",), ("",), (None,)], "x string")
    got = [r[0] for r in df.select(tx.trim_white_space("x")).collect()]
    assert got == ["a　b", "", None]


def test_split_keeps_empty_lines_and_cr(spark):
    df = spark.createDataFrame([("a\r\n\n b\n",)], "t string")
    assert df.select(tx.split_trim_lines("t")).first()[0] == ["a", "", "b", ""]
    assert df.select(tx.split_lines("t")).first()[0] == ["a\r", "", " b", ""]


def test_link_lines_and_encoding(spark):
    df = spark.createDataFrame([(f"x\n\n  \n{URL}\ny {URL}\nz",), (None,)], "t string")
    rows = df.select(tx.drop_link_lines("t", URL).alias("l"), tx.count_link_lines("t", URL).alias("d"),
                     tx.encode_comment_lines("t", URL).alias("e")).collect()
    assert rows[0].l == ["x", "z"] and rows[0].d == 2 and rows[0].e == "x%0D%0Az"
    assert rows[1].l is None and rows[1].e is None


def test_decode_and_line_count(spark):
    df = spark.createDataFrame([("a%0D%0Ab%0D%0A",), ("",), ("100% %20 %0d%0a",), (None,)], "c string")
    rows = df.select(tx.decode_lines("c").alias("t"), tx.line_count("c").alias("n")).collect()
    assert [r.t for r in rows] == ["a\nb\n", "", "100% %20 %0d%0a", None]
    assert [r.n for r in rows] == [3, 1, 1, None]


def test_candidate_key_splits_on_ascii_space_only(spark):
    df = spark.createDataFrame([("ab cd",), ("ab\tcd",), (" x",), ("",), (None,), ("AB",)], "f string")
    assert [r[0] for r in df.select(tx.candidate_key("f")).collect()] == ["ab", "ab\tcd", "", "", None, "AB"]


def test_strict_time(spark):
    texts = ["2026-11-01 00:00:00", "2026-02-30 10:00:00", "2026-11-01T00:00:00+09:00",
             " 2026-11-01 00:00:00", "", None, "２026-11-01 00:00:00", "2026-11-30 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] is not None for r in df.select(tx.strict_time("t")).collect()]
    assert got == [True, False, False, False, False, False, False, True]


def test_empty_campaign_url_is_refused():
    with pytest.raises(ValueError):
        tx.extract_comment(F.col("t"), "")


def test_complete_author(spark):
    df = spark.createDataFrame([(" a ", "@a"), ("", "@b"), ("c", None), (" ", " ")], "n string, h string")
    name, handle = tx.complete_author("n", "h")
    assert [tuple(r) for r in df.select(name, handle).collect()] == [(" a ", "@a"), ("", ""), ("", ""), (" ", " ")]
