"""The listing load against a direct, row-by-row reading of the same rules
in plain Python over the fetched pages (the HTML tokenizing is shared and
tested on its own)."""

from __future__ import annotations

import os
from urllib.parse import parse_qsl, urlsplit

import pyarrow.parquet as pq
import pytest

from polltally.functions.html import page_elements
from polltally.plans import loads
from tests.test_text_properties import choice, comment, key, trim


def page_no(url):
    params = [v for k, v in parse_qsl(urlsplit(url).query, keep_blank_values=True) if k == "page"]
    if not params:
        return 1
    try:
        return int(params[0].strip())
    except ValueError:
        return None


def brute_votes(folder, page_url):
    rows = pq.read_table(os.path.join(folder, "listing_pages.parquet")).to_pylist()
    latest = {}
    for r in rows:
        n = page_no(r["url"])
        best = latest.get(n)
        if best is None or (r["fetched_at"], r["page_id"]) > (best["fetched_at"], best["page_id"]):
            latest[n] = r
    accepted = []
    for n, r in latest.items():
        if r["status"] != 200 or r["html"] is None:
            continue
        bodies, authors, times = page_elements(r["html"])
        if len(bodies) == len(authors) == len(times):
            accepted.append((n, bodies, authors, times))
    accepted.sort(key=lambda p: p[0])
    votes, offset = [], 0
    for n, bodies, authors, times in accepted:
        for i, body in enumerate(bodies):
            name, handle = authors[i]
            both = name != "" and handle != ""
            fund = choice(body)
            votes.append((offset + i, key(fund), handle if both else "", name if both else "", fund,
                          comment(body, page_url), trim(times[i])))
        offset += len(bodies)
    return votes


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_matches_direct_reading(spark, data_root, name):
    folder = os.path.join(data_root, name)
    page_url = loads.read_poll_config(spark, folder).page_url
    got = sorted(tuple(r) for r in loads.ingest_listing(spark, folder).collect())
    assert got == sorted(brute_votes(folder, page_url))
