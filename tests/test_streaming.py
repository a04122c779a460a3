"""Streaming jobs over files that arrive in several steps, with restarts,
late captures and repeats: the stored result equals the batch job over
everything that arrived."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from polltally.operators import posts as post_ops
from polltally.operators import report
from polltally.plans import loads, storage, streams
from polltally.sources.snapshot import SnapshotStore
from polltally.sources.tables import read_candidates, read_listing_pages, read_poll_config, read_posts, read_votes
from polltally.streaming import listing_load


def _arrive(source_file, folder, name, order_col, parts):
    """Write the rows of ``source_file`` as ``parts`` single Parquet files in
    ``folder``, in ``order_col`` order, one file per step."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source_file).sort_by(order_col)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}-{i + 1}.parquet"))
        yield i


def test_posts_stream_with_restart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    page_url = read_poll_config(spark, folder).page_url
    posts = read_posts(spark, folder)
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "votes", "ckpt"))
    steps = _arrive(os.path.join(folder, "posts.parquet"), src, "posts", "captured_at", 3)
    next(steps)
    first = streams.load_posts_stream(spark, src, page_url, out, ckpt)
    assert first.count() > 0
    for _ in steps:
        pass
    # Repeat captures of already-loaded posts arrive late.
    late = pq.read_table(os.path.join(folder, "posts.parquet")).slice(0, 50)
    pq.write_table(late, os.path.join(src, "posts-late.parquet"))
    final = streams.load_posts_stream(spark, src, page_url, out, ckpt)
    want = post_ops.posts_to_votes(posts, page_url)
    assert final.count() == want.count()
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_live_ranking_restart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    votes, candidates = read_votes(spark, folder), read_candidates(spark, folder)
    src, counts, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "counts", "ckpt"))
    steps = _arrive(os.path.join(folder, "votes.parquet"), src, "votes", "id", 4)
    next(steps)
    streams.update_live_ranking(spark, src, candidates, counts, ckpt)
    for _ in steps:
        pass
    board = streams.update_live_ranking(spark, src, candidates, counts, ckpt)
    assert board.collect() == report.ranking_by_key(votes, candidates).collect()


def test_listing_stream_late_earlier_page(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    page_url = read_poll_config(spark, folder).page_url
    pages = read_listing_pages(spark, folder)
    src, store, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "store", "ckpt"))
    # Page 2 arrives last, after every later page: all later ids shift.
    table = pq.read_table(os.path.join(folder, "listing_pages.parquet"))
    late = pc.ends_with(table.column("url"), "?page=2")
    os.makedirs(src)
    pq.write_table(table.filter(pc.invert(late)), os.path.join(src, "pages-1.parquet"))
    first = streams.load_listing_incrementally(spark, src, page_url, store, ckpt)
    assert first.count() > 0
    pq.write_table(table.filter(late), os.path.join(src, "pages-2.parquet"))
    final = streams.load_listing_incrementally(spark, src, page_url, store, ckpt)
    want = loads.load_listing(spark, pages, page_url, os.path.join(scratch_dir, "full")).tables()[0]
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    again = streams.load_listing_incrementally(spark, src, page_url, store, ckpt)
    assert again.count() == want.count()
    ledger = listing_load.loaded_fetches(SnapshotStore(spark, store))
    assert ledger.count() == pages.select("page_id").distinct().count()


def test_load_goes_on_after_a_repair(spark, data_root, scratch_dir):
    """Named runs on one store: a load, a repair of keys, then a load of one new page."""
    folder = os.path.join(data_root, "odd")
    src, store = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "store")
    os.makedirs(src)
    shutil.copy(os.path.join(folder, "poll_config.parquet"), src)
    table = pq.read_table(os.path.join(folder, "listing_pages.parquet"))
    late = pc.ends_with(table.column("url"), "?page=2")
    pq.write_table(table.filter(pc.invert(late)), os.path.join(src, "listing_pages.parquet"))
    first = streams.incremental_listing_ingest(spark, src, store).count()
    storage.unify_vote_keys(spark, src, store)
    pq.write_table(table.filter(late), os.path.join(src, "listing_pages-2.parquet"))
    final = streams.incremental_listing_ingest(spark, src, store)
    want = loads.ingest_listing(spark, folder)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    # The second load stored the posts of the new page only.
    posts = spark.read.parquet(f"{store}/loads/posts").groupBy("load").count().orderBy("load").collect()
    assert [r["count"] for r in posts] == [first, want.count() - first]


def _as_folder(source_file, target, parts=3):
    """The rows of a table as Spark writes them: a folder of part files."""
    os.makedirs(target)
    table = pq.read_table(source_file)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"part-{i:05d}.parquet"))


def test_incremental_load_of_a_table_in_a_folder(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    src, store = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "store")
    pages = os.path.join(src, "listing_pages.parquet")
    _as_folder(os.path.join(folder, "listing_pages.parquet"), pages)
    shutil.copy(os.path.join(folder, "poll_config.parquet"), src)
    late = os.path.join(scratch_dir, "late.parquet")
    shutil.move(os.path.join(pages, "part-00001.parquet"), late)
    first = streams.incremental_listing_ingest(spark, src, store).count()
    shutil.copy(late, os.path.join(pages, "part-00003.parquet"))
    final = streams.incremental_listing_ingest(spark, src, store)
    want = loads.ingest_listing(spark, folder)
    assert 0 < first < want.count()
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_streams_of_tables_in_folders(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    for name in ("listing_pages", "posts", "votes", "candidates", "poll_config"):
        _as_folder(os.path.join(folder, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"), 2)
    for stream, want in ((streams.streaming_listing_ingest, loads.ingest_listing(spark, folder)),
                         (streams.streaming_posts_votes, loads.posts_to_votes(spark, folder)),
                         (streams.streaming_votes_ranking, report.ranking_by_key(read_votes(spark, folder), read_candidates(spark, folder)))):
        assert sorted(stream(spark, scratch_dir).collect()) == sorted(want.collect()) != []


def test_listing_stream_refetches(spark, scratch_dir):
    """A newer fetch replaces a page, an older one arriving later does not."""
    from datetime import datetime, timezone

    import pyarrow as pa

    from polltally import schemas
    from tests.test_html_pages import page, post

    url = "https://vote.example/p"
    listing = "https://list.example/li/9"

    def fetch(page_id, page_no, day, *bodies):
        u = listing if page_no == 1 else f"{listing}?page={page_no}"
        html = page(*[post(f"U{page_id}{i}", f"@u{page_id}{i}", f"🥇\nK{i} X\n→r{page_id}", "2026-11-01 00:00:00")
                      for i, _ in enumerate(bodies)])
        return {"page_id": page_id, "url": u, "fetched_at": datetime(2026, 12, day, tzinfo=timezone.utc),
                "status": 200, "html": html}

    arrow_schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                              ("fetched_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
                              ("html", pa.string())])
    first = [fetch(1, 1, 5, "a", "b", "c"), fetch(2, 2, 5, "a")]
    second = [fetch(3, 2, 6, "a", "b"), fetch(4, 1, 4, "a"), fetch(5, 3, 6, "a")]
    src, store, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "store", "ckpt"))
    os.makedirs(src)
    pq.write_table(pa.Table.from_pylist(first, arrow_schema), os.path.join(src, "f-1.parquet"))
    streams.load_listing_incrementally(spark, src, url, store, ckpt)
    pq.write_table(pa.Table.from_pylist(second, arrow_schema), os.path.join(src, "f-2.parquet"))
    got = streams.load_listing_incrementally(spark, src, url, store, ckpt)
    everything = spark.createDataFrame([tuple(r.values()) for r in first + second], schemas.LISTING_PAGES)
    want = loads.load_listing(spark, everything, url, os.path.join(scratch_dir, "full")).tables()[0]
    assert sorted(got.collect()) == sorted(want.collect())
    assert {(r.id, r.comment) for r in got.collect()} == {(0, "r1"), (1, "r1"), (2, "r1"), (3, "r3"), (4, "r3"), (5, "r5")}
