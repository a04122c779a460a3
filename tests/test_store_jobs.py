"""Jobs that share one store, and the reports and repairs built on it, with the
expected rows written out. All votes and pages are made up for the test."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest

from polltally import schemas
from polltally.operators import pages, standing
from polltally.plans import loads, storage
from polltally.sources import exports
from polltally.sources.snapshot import SnapshotStore

VOTES = [
    (0, "A", "@x", "X", "A one", "c", "2026-10-30 00:00:00"),
    (1, "A", "@y", "", "a→two", ' "q",\r\n', "2026-11-02 00:00:00"),
    (2, "007", "@z", "Z", "007\u3000x", None, "2026-11-01 12:00:00"),
    (3, "", "", "", "", "", "2026-11-03 00:00:00"),
    (4, None, "@w", "W", None, "c", "2026-11-01 00:00:00"),
    (5, "Z", "@v", "V", "  \uff3a9 k", "c", " 2026-11-01 00:00:00"),
]


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame(VOTES, schemas.VOTES).write.parquet(f"{scratch_dir}/votes.parquet")
    spark.createDataFrame([("A", "stored"), ("007", "seven"), ("", "none")], schemas.CANDIDATES).write.parquet(
        f"{scratch_dir}/candidates.parquet")
    return scratch_dir


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_jobs_share_a_store(spark, folder):
    path = f"{folder}/store"
    storage.snapshot_write(spark, folder, path)
    store = SnapshotStore(spark, path)
    merged = {("A", "stored", False), ("007", "seven", False), ("", "none", False), ("Z", "  \uff3a9 k", True)}
    assert rows(storage.merge_candidates(spark, folder, path)) == merged
    assert not os.path.exists(f"{path}/snapshots/{store.latest_id()}/votes")
    assert rows(store.read()[1]) == {m[:2] for m in merged} and rows(store.read()[0]) == set(VOTES)
    assert not any(r.is_new for r in storage.merge_candidates(spark, folder, path).collect())
    assert rows(storage.report_from_store(spark, folder, path)) == {
        (1, 2, "stored"), (2, 1, "seven"), (2, 1, "none"), (2, 1, "  \uff3a9 k")}
    assert [tuple(r) for r in storage.sql_to_csv(spark, folder, path).collect()][:2] == [
        (2, "stored", "X", "@x", "c", "2026-10-30 00:00:00"), (2, "stored", "", "@y", ' "q",\r\n', "2026-11-02 00:00:00")]
    with pytest.raises(Exception, match="nowhere"):
        storage.sql_to_csv(spark, folder, path, "SELECT * FROM nowhere", f"{folder}/failed")
    assert not os.path.exists(f"{folder}/failed")
    assert rows(storage.unify_vote_keys(spark, folder, path)) == {
        (0, "A", "A"), (1, "A", "A"), (2, "007", "007"), (3, "", ""), (4, None, None), (5, "Z", "Z9")}
    assert {r.ticker for r in store.read()[1].collect()} == {"A", "007", "", "Z9"}


def test_import_of_exports(spark, folder):
    votes = spark.read.parquet(f"{folder}/votes.parquet")
    exports.write_csv(votes, f"{folder}/a")
    exports.write_csv(votes.where("id < 3"), f"{folder}/b", byte_order_mark=True)
    want = {(1, 2, "A", "A one"), (2, 1, "007", "007\u3000x"), (2, 1, "", ""), (2, 1, "Z", "  \uff3a9 k")}
    for _ in range(2):
        assert rows(storage.import_vote_exports(spark, [f"{folder}/a", f"{folder}/b"], f"{folder}/store")) == want
    exports.write_csv(votes.where("id = 0").replace("A one", "other", "fund"), f"{folder}/c")
    with pytest.raises(ValueError, match="one id"):
        storage.import_vote_exports(spark, [f"{folder}/a", f"{folder}/c"], f"{folder}/store")


def test_daily_standing(spark, folder):
    got = standing.cumulative_standing(spark.read.parquet(f"{folder}/votes.parquet"), spark.read.parquet(f"{folder}/candidates.parquet"),
                                       date(2026, 11, 1), date(2026, 11, 3))
    first, second, third = (date(2026, 11, d) for d in (1, 2, 3))
    assert rows(got) == {(first, "A", 1, 1), (first, "007", 1, 1), (second, "A", 2, 1), (second, "007", 1, 2),
                         (third, "A", 2, 1), (third, "007", 1, 2), (third, "", 1, 2)}


@pytest.mark.parametrize(("checked", "want"), [
    ([], set()), ([(1, True)], set()), ([(3, True)], {(1, 2, 2, 0)}), ([(2, False)], {(1, 2, 2, 1)}),
    ([(None, True), (0, False), (1, True), (2, False), (4, False), (5, True), (6, True), (9, False)], {(2, 4, 3, 2), (7, 9, 3, 1)})])
def test_listing_gaps(spark, checked, want):
    table = spark.createDataFrame(checked, "page_no int, accepted boolean")
    assert rows(pages.listing_gaps(table)) == want


def test_rejected_pages_are_set_aside(spark, scratch_dir):
    at = datetime(2026, 12, 1, tzinfo=timezone.utc)
    spark.createDataFrame([(1, "https://l.example", at, 200, "<p>"), (2, "https://l.example?page=2", at, 404, "x"),
                           (3, "https://l.example?page=3", at, 200, None)], schemas.LISTING_PAGES).write.parquet(
                               f"{scratch_dir}/listing_pages.parquet")
    out = f"{scratch_dir}/out"
    assert rows(loads.page_status_check(spark, scratch_dir, out=out)) == {
        (1, 1, 200, True, None), (2, 2, 404, False, "status 404"), (3, 3, 200, False, "no body")}
    assert rows(spark.read.parquet(f"{out}/quarantine")) == {(2, 2, 404, "status 404"), (3, 3, 200, "no body")}
    with pytest.raises(loads.RejectedPages):
        loads.page_status_check(spark, scratch_dir, strict=True)
