"""Archives: exact round trip, revisits, and the order of the merged index."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from polltally.llm.web_archive import LoserTree, capture_index, read_archives, write_archives
from polltally.session import new_run_dir

SCHEMA = "page_id long, url string, html string, refers_to string"


def archived(spark, rows, **limits):
    pages = spark.createDataFrame(rows, SCHEMA).withColumn("captured_at", F.timestamp_seconds("page_id"))
    folder = new_run_dir(spark, "archive-test")
    return read_archives(spark, folder, write_archives(pages.repartition(5), folder, **limits))


def test_round_trip_and_revisits(spark):
    rng = random.Random(6)
    bodies = [None, "", "x" * 999, "é" * 500, "y" * 1000, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 60, "\n", "z" * 400_000]
    rows = [(i, f"http://www.Site{i % 3}.example:80/a?b={i % 4}#c", rng.choice(bodies), "x") for i in range(90)]
    rows += [(100, None, "w" * 2000, "x"), (101, "http://e.example/a\r\nb", "w" * 2000, "x"), (101, "u", "v", "x"), (None, "u", "v", "x"), (None, "u", "v", "x"), (None, "u", "w" * 2000, "x"), (None, "u", "only here" * 200, "x")]
    latest = {}
    for i, _, body, _ in rows:
        if i is not None and len((body or "").encode()) >= 1000:
            latest[body] = max(i, latest.get(body, -1))
    want = []
    for i, _, body, _ in rows:
        raw, full = (body or "").encode(), latest.get(body, i)
        want.append((i, len(raw), hashlib.sha1(raw).hexdigest(), "response" if full == i else "revisit",
                     None if full == i else full, (body or "") if full == i else None))
    got = archived(spark, rows).select("id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        times = {r.captured_at for r in archived(spark, [(0, "u", "v", "x"), (1_000_000_000, "u", "v", "x"), (-1, "u", "v", "x")]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert times == {"1970-01-01T00:00:00Z", "2001-09-09T01:46:40Z", "1969-12-31T23:59:59Z"}


def test_index_is_in_global_order(spark):
    rng = random.Random(7)
    rows = [(i or None, f"http://{rng.choice('abc')}.example/{rng.randrange(9)}", "page", "x") for i in range(700)]
    records = archived(spark, rows)
    for range_rows in (100, 10_000):
        index = capture_index(records, range_rows).orderBy("part", "place").collect()
        keys = [(r.url_key, r.captured_at, r.id or -1) for r in index]
        assert len(keys) == 700 and keys == sorted(keys)
        assert (index[-1].part > 2) == (range_rows == 100)
    assert capture_index(records.limit(0)).count() == 0
    assert archived(spark, rows[:0]).count() == 0


def test_loser_tree():
    rng = random.Random(8)
    for k in (0, 1, 2, 3, 7, 8, 20):
        runs = [sorted(rng.randrange(9) for _ in range(rng.randrange(12))) for _ in range(k)]
        got = [(runs[run][at], run, at) for run, at in LoserTree(runs)]
        assert got == sorted((x, run, at) for run, items in enumerate(runs) for at, x in enumerate(items))
