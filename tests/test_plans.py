"""Physical plans: filters and column selections reach the scans, the
report path runs without Python, and votes never pass through one task."""

from __future__ import annotations

import os
import re

from polltally.operators import pages as page_ops
from polltally.operators import report
from polltally.operators.pages import pages_to_votes
from polltally.plans import checks, leaderboard, loads
from polltally.sources.tables import read_candidates, read_listing_pages, read_votes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _votes_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "votes.parquet" in line and "FileScan" in line]


def test_ranking_reads_only_the_key(spark, data_root):
    plan = plan_of(leaderboard.ranking(spark, os.path.join(data_root, "sf0.01")))
    for scan in _votes_scans(plan):
        assert "ReadSchema: struct<ticker:string>" in scan


def test_section_filter_is_pushed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = report.section_rows(read_votes(spark, folder), read_candidates(spark, folder), "Z9A0417K")
    plan = plan_of(rows)
    scans = _votes_scans(plan)
    assert any("EqualTo(ticker,Z9A0417K)" in s for s in scans)


def test_time_check_prunes_columns(spark, data_root):
    plan = plan_of(checks.votes_outside_window(spark, os.path.join(data_root, "sf0.01")))
    (scan,) = _votes_scans(plan)
    assert "ReadSchema: struct<id:bigint,ticker:string,tweet_at:string>" in scan


def test_report_path_has_no_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plan = plan_of(leaderboard.detail_report(spark, folder)) + plan_of(leaderboard.section_row_numbers(spark, folder))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas", plan)


def test_votes_from_staged_pages_have_no_python(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    staged = loads.stage_checked_pages(spark, read_listing_pages(spark, folder), os.path.join(scratch_dir, "p"))
    plan = plan_of(pages_to_votes(staged, "https://vote.example/"))
    assert not re.search(r"MapInArrow|PythonUDF|ArrowEvalPython", plan)


def test_only_the_count_histogram_meets_in_one_task(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for job in (leaderboard.detail_report, leaderboard.section_row_numbers, leaderboard.order_detail):
        lines = plan_of(job(spark, folder)).splitlines()
        single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
        if job is leaderboard.detail_report:
            assert single, "the rank histogram is ranked in one task"
        for i in single:
            below = " ".join(lines[i + 1:i + 3])
            assert "_rows" in below or "__running_slice_total" in below


def test_ids_read_parsed_pages_once(spark, data_root):
    df = loads.assign_vote_ids(spark, os.path.join(data_root, "sf0.001"))
    assert "MapInArrow" not in plan_of(df)


def test_latest_fetch_is_chosen_without_html(spark, data_root, capsys):
    """No shuffle by page number carries HTML."""
    page_ops.latest_fetch(page_ops.scan_pages(read_listing_pages(spark, os.path.join(data_root, "sf0.01")))).explain("formatted")
    steps = [s for s in capsys.readouterr().out.split("\n\n") if ") Exchange" in s and "hashpartitioning(page_no" in s]
    assert steps and not any("html" in s for s in steps)
