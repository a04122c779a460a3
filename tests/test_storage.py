"""Round trips of snapshots, CSV and JSON exports on small vote rows built
here, with the values that usually break exports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from polltally import schemas
from polltally.sources import exports
from polltally.sources.snapshot import IncompleteSnapshot, SnapshotStore, read_stored_tables

# Made-up vote rows: leading zeros, edge spaces, CR, wide spaces, quotes,
# commas, line breaks, emoji, '' and null.
ODD_VOTES = [
    (0, "007", "@a", " Ann ", "007 Fund", "", "2026-11-01 00:00:00"),
    (1, "", "", "", "", None, ""),
    (2, "K1\r", "@b", "B,\"q\"", "K1\r", "x%0D%0Ay", " 2026-11-01 00:00:00"),
    (3, "K2　A", "@c", "C😀", "K2　A Co", "multi\nline", "2026-11-01T00:00:00+09:00"),
    (4, None, None, None, None, "100% sure", None),
    (5, "Z9", "@d", "D", "Z9 → x", "  lead", "2026-11-30 23:59:59"),
]


@pytest.fixture()
def odd_votes(spark):
    return spark.createDataFrame(ODD_VOTES, schemas.VOTES)


def test_csv_round_trip(spark, odd_votes, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    exports.write_csv(odd_votes.repartition(3), path)
    back = exports.read_votes_csv(spark, path)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(odd_votes.collect(), key=lambda r: r.id)
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{path}/part-*")))
    assert b'\r\n' in raw and b'""' in raw and b"\\N" in raw


def test_csv_byte_order_mark_once_per_file(spark, odd_votes, scratch_dir):
    path = os.path.join(scratch_dir, "bom")
    exports.write_csv(odd_votes, path, byte_order_mark=True, single_file=True)
    (part,) = glob.glob(f"{path}/part-*")
    data = open(part, "rb").read()
    assert data.startswith(b"\xef\xbb\xbfid,ticker,")
    assert data.count(b"\xef\xbb\xbf") == 1
    back = exports.read_votes_csv(spark, path)
    assert sorted(back.collect()) == sorted(odd_votes.collect())


def test_csv_rejects_records_with_wrong_field_count(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", newline="") as fh:
        fh.write("id,ticker,twitter_id,name,fund,comment,tweet_at\r\n1,a,b,c,d,e,f\r\n2,a,b\r\n")
    with pytest.raises(Exception):
        exports.read_votes_csv(spark, path).collect()
    assert [r.id for r in exports.read_votes_csv(spark, path, strict=False).collect()] == [1]


def test_json_keeps_nulls_and_empty_strings(spark, odd_votes, scratch_dir):
    path = os.path.join(scratch_dir, "json")
    exports.write_json(odd_votes, path)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/part-*"))
    assert '"comment":null' in text and '"ticker":""' in text
    back = spark.read.schema(schemas.VOTES).json(path)
    assert sorted(back.collect()) == sorted(odd_votes.collect())


def test_snapshot_replaces_and_refuses_incomplete(spark, odd_votes, scratch_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    with pytest.raises(IncompleteSnapshot):
        store.read()
    cands = spark.createDataFrame([("007", "007 Fund"), ("", "")], schemas.CANDIDATES)
    first = store.write(odd_votes, cands)
    second = store.write(odd_votes.where("id < 3"), cands.where("ticker = ''"))
    assert store.latest_id() == second and store.snapshot_ids() == [first, second]
    votes, candidates = store.read()
    assert votes.count() == 3 and candidates.collect() == [("", "")]
    assert sorted(store.read(first)[0].collect()) == sorted(odd_votes.collect())
    store.register()
    assert spark.sql("SELECT count(*) FROM candidates").first()[0] == 1


def test_half_written_snapshot_stays_invisible(spark, odd_votes, scratch_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    good = store.write(odd_votes, spark.createDataFrame([("007", "x")], schemas.CANDIDATES))
    broken = spark.createDataFrame([("a", 1)], T.StructType([T.StructField("ticker", T.StringType()),
                                                             T.StructField("nope", T.IntegerType())]))
    with pytest.raises(Exception):
        store.write(odd_votes, broken)
    assert store.latest_id() == good


def test_stored_tables_folder_needs_both(spark, scratch_dir):
    with pytest.raises(IncompleteSnapshot):
        read_stored_tables(spark, scratch_dir)


def test_report_sections(spark, scratch_dir, data_root):
    from polltally.plans.loads import write_reports
    from polltally.sources.tables import read_candidates, read_votes
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "report")
    write_reports(read_votes(spark, folder), read_candidates(spark, folder), out)
    ranking = spark.read.parquet(f"{out}/ranking")
    assert ranking.columns == ["順位", "票数", "ファンド名"]
    sections = [os.path.basename(p) for p in glob.glob(f"{out}/detail/section_folder=*")]
    assert len(sections) == ranking.count()
    detail = spark.read.parquet(f"{out}/detail")
    assert {"名前", "ID", "コメント", "時刻", "row_no"} <= set(detail.columns)


def test_flat_report_keeps_sections_in_order(spark, scratch_dir, data_root):
    from polltally.operators import report
    from polltally.sources.tables import read_candidates, read_votes
    folder = os.path.join(data_root, "sf0.001")
    votes, candidates = read_votes(spark, folder), read_candidates(spark, folder)
    out = os.path.join(scratch_dir, "flat")
    exports.write_report(report.ranking(votes, candidates), report.numbered_detail(votes, candidates), out,
                         partition_by_section=False)
    assert not glob.glob(f"{out}/detail/section_folder=*")
    import pyarrow.parquet as pq
    rows = []
    for part in sorted(glob.glob(f"{out}/detail/part-*.parquet")):
        table = pq.read_table(part, columns=["section", "row_no"])
        rows += list(zip(table.column("section").to_pylist(), table.column("row_no").to_pylist()))
    assert rows == sorted(rows) and len(rows) == report.detail_rows(votes, candidates).count()


def test_validation_job_writes_both_tables(spark, odd_votes, scratch_dir):
    from polltally.operators import quality
    out = os.path.join(scratch_dir, "validated")
    quality.write_validated(odd_votes, out)
    passed = spark.read.parquet(f"{out}/{quality.PASSED}")
    rejected = spark.read.parquet(f"{out}/{quality.QUARANTINE}")
    assert passed.count() + rejected.count() == odd_votes.count()
    assert {r.id: r.reason for r in rejected.collect()} == {
        1: "bad time", 2: "bad time", 3: "bad time", 4: "null ticker"}
