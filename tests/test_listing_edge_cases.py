"""Fetched pages that are easily lost: odd URLs, page numbers that are no
numbers, markup that is no comment, and a damaged store. All input is made up
for the test."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pytest

from polltally import schemas
from polltally.functions.html import page_elements
from polltally.operators import pages as page_ops
from polltally.plans import loads
from polltally.plans.streams import load_listing_incrementally
from polltally.sources import exports
from polltally.sources.snapshot import IncompleteSnapshot, SnapshotStore
from tests.test_html_pages import page, post

URL = "https://vote.example/poll"
LISTING = "https://list.example/li/1"
AT = datetime(2026, 12, 1, tzinfo=timezone.utc)


def fetch(page_id, query, *choices):
    posts = [post("N", "@n", f"🥇\n{c}\n→why", "2026-11-01 00:00:00") for c in choices]
    return (page_id, LISTING + query, AT, 200, page(*posts))


def fetches(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.LISTING_PAGES)


@pytest.mark.parametrize(("query", "number"), [
    ("", 1), ("?page=3", 3), ("?q=a|b&page=2", 2), ("?q=a b&page=4#page=9", 4), ("?q={x}&page=5&y=%", 5), ("?mypage=7", 1),
    ("?sort=new&page=12", 12), ("?page=x", None), ("?page=", None), ("#?page=3", 1), ("?page=99999999999", None)])
def test_page_number(spark, query, number):
    assert page_ops.scan_pages(fetches(spark, fetch(1, query))).first().page_no == number


def test_no_post_is_lost(spark, scratch_dir):
    rows = [fetch(1, "", "A one"), fetch(2, "?q=a|b&page=2", "B one", "B <![x]> two"), fetch(3, "?page=x", "C one")]
    want = {(0, "C one"), (1, "A one"), (2, "B one"), (3, "B  two")}
    full = loads.load_listing(spark, fetches(spark, *rows), URL, os.path.join(scratch_dir, "full"))
    assert {(r.id, r.fund) for r in full.tables()[0].collect()} == want
    assert full.quarantine().count() == 0
    source = os.path.join(scratch_dir, "pages")
    for part in (rows[:1], rows[1:]):
        fetches(spark, *part).coalesce(1).write.mode("append").parquet(source)
        got = load_listing_incrementally(spark, source, URL, os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "check"))
    assert {(r.id, r.fund) for r in got.collect()} == want


def test_markup_that_a_browser_recovers_from():
    bodies, _, _ = page_elements('<p class="tweet">a<![CDATA[b]]>c</p><p class="x\u3000tweet">no</p><p class="y\ttweet">d\r\ne\rf&#13;</p>')
    assert bodies == ["ac", "d\ne\nf\r"]


def test_damaged_store_is_an_error(spark, scratch_dir):
    source, store, check = (os.path.join(scratch_dir, x) for x in ("pages", "store", "check"))
    fetches(spark, fetch(1, "", "A")).write.parquet(source)
    load_listing_incrementally(spark, source, URL, store, check)
    snapshots = SnapshotStore(spark, store)
    before = snapshots.snapshot_ids()
    os.rename(f"{store}/snapshots/{before[-1]}/candidates/_SUCCESS", os.path.join(scratch_dir, "marker"))
    fetches(spark, fetch(2, "?page=2", "B")).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="no complete candidates table"):
        load_listing_incrementally(spark, source, URL, store, check)
    with pytest.raises(IncompleteSnapshot):
        snapshots.read()
    assert snapshots.snapshot_ids() == before
    shutil.copy(os.path.join(scratch_dir, "marker"), f"{store}/snapshots/{before[-1]}/candidates/_SUCCESS")
    assert load_listing_incrementally(spark, source, URL, store, check).count() == 2


def test_report_takes_any_key(spark, scratch_dir):
    keys = ["信" * 200, "a/b=c%", "", "..", "A", "a"]
    votes = spark.createDataFrame([(i, k, "@x", "n", k, "c", "2026-11-01 00:00:00") for i, k in enumerate(keys)], schemas.VOTES)
    candidates = spark.createDataFrame([(k, k) for k in keys], schemas.CANDIDATES)
    loads.write_reports(votes, candidates, scratch_dir + "/report")
    assert sorted(r.section for r in exports.read_report_sections(spark, scratch_dir + "/report").collect()) == sorted(f"1_{k}" for k in keys)
