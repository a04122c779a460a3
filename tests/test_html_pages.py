"""HTML extraction on hand-written pages, and the page checks, ids and
load on small fetch tables built here. All markup is made up for the test."""

from __future__ import annotations

import glob
import html as html_lib
import re
from datetime import datetime

from pyspark.sql import functions as F

from polltally import schemas
from polltally.functions.html import page_elements
from polltally.operators import pages as page_ops

URL = "https://vote.example/poll"
LISTING = "https://list.example/li/1"


def post(name, handle, body, time, extra_status=""):
    return (f'<div class="post"><a class="user_link"><img src="x.png" alt="{name}">'
            f'<strong>{name}</strong> <span class="status_name">{handle}</span></a>\n'
            f'<p class="tweet">{body}</p>\n'
            f'<span class="status"><a href="/s"> {time} </a>{extra_status}</span></div>\n')


def page(*posts, head='<script>var x = "</p>";</script>'):
    return f"<!DOCTYPE html><html><head>{head}</head><body><div class=\"ad\"><p>Ad</p>\n{''.join(posts)}</body></html>"


def test_elements_of_a_plain_page():
    h = page(post("Ann", "@ann", "pick🥇\nK1 A\nWhy→cheap", "2026-11-01 10:00:00"),
             post("Bo &amp; Co", "@bo", "&#x1F947;<br>\nK2 <b>B</b>\n→<a href='u'>x</a>y", "2026-11-02 10:00:00"))
    bodies, authors, times = page_elements(h)
    assert bodies == ["pick🥇\nK1 A\nWhy→cheap", "🥇\nK2 B\n→xy"]
    assert authors == [("Ann", "@ann"), ("Bo & Co", "@bo")]
    assert times == [" 2026-11-01 10:00:00 ", " 2026-11-02 10:00:00 "]


def test_class_tokens_match_whole_words():
    h = ('<p class="tweet tweet--long">a</p><p class="tweet--long">b</p>'
         '<span class="status_name">n</span><span class="x status">'
         '<a>t1</a> <a>edited</a></span>')
    bodies, authors, times = page_elements(h)
    assert bodies == ["a"]
    assert authors == []
    assert times == ["t1edited"]


def test_unclosed_paragraph_closed_by_block_and_stray_end_tags():
    h = '<p class="tweet">one<div class="post"><p class="tweet">two</span></p></div></p>'
    bodies, _, _ = page_elements(h)
    assert bodies == ["one", "two"]


def test_missing_name_or_handle_gives_empty_text():
    h = '<a class="user_link"><span class="status_name">@x</span></a><a class="user_link"><strong>Y</strong></a>'
    _, authors, _ = page_elements(h)
    assert authors == [("", "@x"), ("Y", "")]


def test_empty_page_and_script_text():
    assert page_elements(page()) == ([], [], [])


def _fetches(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def _t(day):
    return datetime(2026, 12, day, 0, 0, 0)


def test_page_numbers(spark):
    urls = [LISTING, LISTING + "?page=2", LISTING + "?sort=new&page=3", LISTING + "?page=x", LISTING + "?sort=new"]
    df = _fetches(spark, [(i, u, _t(1), 200, "") for i, u in enumerate(urls)])
    got = [r.page_no for r in page_ops.scan_pages(df).orderBy("page_id").collect()]
    assert got == [1, 2, 3, None, 1]


def test_checks_dedup_and_ids(spark):
    p1 = page(*[post(f"U{i}", f"@u{i}", f"🥇\nK{i % 2} L\n→c{i}", f"2026-11-01 0{i}:00:00") for i in range(3)])
    p2_old = page(post("Old", "@old", "🥇\nOLD X", "2026-11-02 00:00:00"))
    p2 = page(post("New", "@new", "🥇\nK9 Z", "2026-11-03 00:00:00"), post("", "@anon", "🥇\nK1 L", "2026-11-03 01:00:00"))
    promo = page(post("A", "@a", "🥇\nK1 L", "2026-11-04 00:00:00"), '<p class="tweet">promo</p>')
    rows = [
        (10, LISTING, _t(1), 200, p1),
        (11, LISTING + "?page=2", _t(1), 200, p2_old),
        (12, LISTING + "?page=2", _t(2), 200, p2),
        (12, LISTING + "?page=2", _t(2), 200, p2),
        (13, LISTING + "?page=3", _t(1), 503, None),
        (14, LISTING + "?page=4", _t(1), 200, promo),
        (15, LISTING + "?page=5", _t(1), 200, page(post("Z", "@z", "🥇\nK1 L", "2026-11-05 00:00:00"))),
        (16, LISTING + "?page=6", _t(1), 200, None),
    ]
    df = _fetches(spark, rows)
    dedup = {r.page_no: r for r in page_ops.page_refetch_dedup(df).collect()}
    assert dedup[2].page_id == 12 and dedup[2].fetches == 2
    status = {r.page_no: (r.accepted, r.reason) for r in page_ops.page_status_check(df).collect()}
    assert status == {1: (True, None), 2: (True, None), 3: (False, "status 503"),
                      4: (False, "unequal lists"), 5: (True, None), 6: (False, "no body")}
    ids = {(r.page_no, r.pos): r.id for r in page_ops.assign_vote_ids(df).collect()}
    assert ids == {(1, 0): 0, (1, 1): 1, (1, 2): 2, (2, 0): 3, (2, 1): 4, (5, 0): 5}
    votes = {r.id: r for r in page_ops.pages_to_votes(page_ops.checked_latest_pages(df), URL).collect()}
    assert votes[3].ticker == "K9" and votes[3].tweet_at == "2026-11-03 00:00:00"
    assert (votes[4].name, votes[4].twitter_id) == ("", "")
    assert votes[0].comment == "c0"


def test_rendered_votes_come_back(spark):
    """Votes rendered as listing pages and loaded again are the same votes."""
    # Made-up voters and comments, with odd but valid values.
    votes = []
    for i in range(60):
        ticker = ["Z9", "007", "K1", "ab"][i % 4] if i % 9 else "Z9"
        fund = f"{ticker} Fund {i % 3}" + (" " if i % 5 == 0 else "")
        comment = "" if i % 7 == 0 else ("a%0D%0A b" if i % 7 == 1 else f"x{i} 100% & <ok>")
        votes.append((i, ticker, f"@u{i % 13}", f" N{i}😀 ", fund, comment, f"2026-11-{1 + i % 28:02d} 12:00:00"))
    want = spark.createDataFrame(votes, schemas.VOTES)

    def render(v):
        lines = "\n".join(html_lib.escape(x) for x in v[5].split("%0D%0A")) if v[5] else ""
        body = f"My pick🥇\n{html_lib.escape(v[4])}\n" + (f"Why→{lines}\n" if v[5] else "") + f"{URL} #poll"
        return post(html_lib.escape(v[3]), v[2], body, v[6])

    pages = []
    for n in range(0, 60, 25):
        chunk = votes[n:n + 25]
        url = LISTING if n == 0 else f"{LISTING}?page={n // 25 + 1}"
        pages.append((n, url, _t(1), 200, page(*[render(v) for v in chunk])))
    got = page_ops.pages_to_votes(page_ops.checked_latest_pages(_fetches(spark, pages)), URL)
    expected = want.withColumn("comment", F.regexp_replace("comment", "%0D%0A ", "%0D%0A"))
    assert sorted(got.collect()) == sorted(expected.collect())


def _worker_peaks() -> dict[str, int]:
    """Peak MB of every Python worker by process id."""
    peaks = {}
    for folder in glob.glob("/proc/[0-9]*"):
        try:
            with open(f"{folder}/cmdline", "rb") as command, open(f"{folder}/status") as status:
                if b"pyspark.daemon" in command.read():
                    peaks[folder] = int(re.search(r"VmHWM:\s+(\d+)", status.read())[1]) // 1024
        except (OSError, TypeError):  # the process has ended
            pass
    return peaks


def test_parser_memory_does_not_grow_with_the_pages_of_a_task(spark):
    """One task gets 400 MB of made-up pages."""
    body = F.concat(F.lit('<p class="tweet">'), F.repeat(F.lit("text "), 40_000), F.lit("</p>"))
    pages = spark.range(2000, numPartitions=1).select(F.col("id").alias("page_id"), F.lit(200).alias("status"), body.alias("html"))
    before = _worker_peaks()
    found = page_ops.extract_bodies(pages).select(F.sum(F.length(F.col("bodies")[0]))).first()[0]
    grown = [mb for process, mb in _worker_peaks().items() if mb > before.get(process, 0)]
    assert found == 2000 * 200_000
    assert max(grown, default=0) < 350
