"""Data checks on a few votes with the expected rows written out: nulls, ties,
the empty key and keys that the dimension lacks. All votes are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from polltally import schemas
from polltally.operators import quality, tally

OPEN, CLOSE = datetime(2026, 11, 1), datetime(2026, 11, 30, 23, 59, 59)
VOTES = [
    (0, "A", "@x", "X", "A one", "good%0D%0Alow cost", "2026-11-01 00:00:00"),
    (1, "A", "@x", "X", "A uno", "good", "2026-11-02 10:00:00"),
    (2, "A", "@y", "Y", "A one", None, "2026-12-01 00:00:00"),
    (3, "", "", "", " lead", "", "2026-11-02 11:00:00"),
    (4, "B", "@y", "Y", "B", "good good", "bad"),
    (5, None, "@z", "Z", None, "lost", "2026-11-03 00:00:00"),
    (6, "Q", "@x", "X", "Q new", "new", "2026-10-31 23:59:59"),
    (7, "Q", "@w", "W", "Q later", "new", "2026-11-03 00:00:00"),
    (8, "A", "@x", "X", "A uno", "good", "2026-11-02 10:00:00"),
]
CANDIDATES = [("A", "A one"), ("", "none"), ("B", None), ("U", "unused")]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(VOTES, schemas.VOTES), spark.createDataFrame(CANDIDATES, schemas.CANDIDATES)


CASES = {
    "label_variants": (lambda v, c: quality.label_variants(v), {
        ("A", "A one", 2, 0, 2), ("A", "A uno", 2, 1, 2), ("", " lead", 1, 3, 1), ("B", "B", 1, 4, 1), ("Q", "Q new", 1, 6, 2), ("Q", "Q later", 1, 7, 2)}),
    "repeat_voters": (lambda v, c: quality.repeat_voters(v), {("@x", 4, 2, 0, 8), ("@y", 2, 2, 2, 4)}),
    "repeated_post_members": (lambda v, c: quality.repeated_post_members(v), {(1, 1, 2), (1, 8, 2)}),
    "votes_outside_window": (lambda v, c: quality.votes_outside_window(v, OPEN, CLOSE), {
        (2, "A", "2026-12-01 00:00:00", "after"), (4, "B", "bad", "unparsed"), (6, "Q", "2026-10-31 23:59:59", "before")}),
    "unmatched_votes": (lambda v, c: quality.unmatched_votes(v, c), {(None, 1, 5, None), ("Q", 2, 6, "Q new")}),
    "unused_candidates": (lambda v, c: quality.unused_candidates(v, c), {("U", "unused")}),
    "candidate_label_drift": (lambda v, c: quality.candidate_label_drift(v, c), {("", "none", " lead", 1), ("B", None, "B", 1)}),
    "ranking_distinct_voters": (lambda v, c: quality.ranking_distinct_voters(v, c), {
        ("A", 1, 2, 4, "A one"), ("B", 2, 1, 1, None), ("", 3, 0, 1, "none")}),
    "comment_stats": (lambda v, c: quality.comment_stats_by_candidate(v, c), {("A", 4, 3, 4, 2), ("", 1, 0, 1, 1), ("B", 1, 1, 1, 1)}),
    "new_candidates": (lambda v, c: tally.new_candidates(v, c), {("Q", "Q new")}),
    "first_seen": (lambda v, c: tally.first_seen_candidates(v), {("A", "A one"), ("", " lead"), ("B", "B"), ("Q", "Q new")}),
    "merged": (lambda v, c: tally.merge_candidates(v, c), {
        ("A", "A one", False), ("", "none", False), ("B", None, False), ("U", "unused", False), ("Q", "Q new", True)}),
    "daily_votes": (lambda v, c: quality.daily_votes(v, c), {
        ("A", date(2026, 11, 1), 1), ("A", date(2026, 11, 2), 2), ("A", date(2026, 12, 1), 1), ("", date(2026, 11, 2), 1)}),
    "ranking_in_window": (lambda v, c: quality.ranking_in_window(v, c, OPEN, CLOSE), {("A", 1, 3, "A one"), ("", 2, 1, "none")}),
    "comment_terms": (lambda v, c: quality.comment_terms(v, c, 2), {("A", 1, "good", 3), ("A", 2, "cost", 1), ("B", 1, "good", 2)}),
    "switched_voters": (lambda v, c: quality.switched_voters(v), {("@y", 2, 2, "A", 4, "B")}),
    "late_vote_share": (lambda v, c: quality.late_vote_share(v, c, OPEN, CLOSE), {
        ("A", 4, 0, 1, 0, 0.25), ("", 1, 0, 0, 0, 0.0), ("B", 1, 0, 0, 1, 1.0)}),
}


@pytest.mark.parametrize("name", CASES)
def test_expected_rows(tables, name):
    job, want = CASES[name]
    got = [tuple(r) for r in job(*tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_repeated_posts(tables):
    assert [(r.first_id, r.copies, r.ids) for r in quality.repeated_posts(tables[0]).collect()] == [(1, 2, [1, 8])]


def test_counts_shrink_before_they_are_shuffled(spark, tables):
    """No vote is shuffled on its way to a join with the dimension."""
    votes, candidates = tables
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("unmatched_votes", "comment_stats", "new_candidates", "daily_votes", "comment_terms", "late_vote_share"):
            plan = CASES[name][0](votes, candidates)._jdf.queryExecution().executedPlan().toString()
            joined = plan[plan.index("SortMergeJoin"):]
            assert "partial_" in joined, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
