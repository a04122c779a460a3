"""Laws that tie the queries together, on the odd tables and sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from polltally.operators import pages as page_ops
from polltally.operators import quality, report
from polltally.sources.tables import read_candidates, read_listing_pages, read_votes


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, read_votes(spark, folder), read_candidates(spark, folder)


def test_dropped_plus_ranked_is_all_votes(tables):
    _, votes, candidates = tables
    ranked = report.ranked_tally(votes, candidates).agg(F.sum("c")).first()[0]
    dropped = quality.unmatched_votes(votes, candidates).agg(F.sum("c")).first()[0]
    assert ranked + dropped == votes.count()


def test_detail_rows_per_key_equal_its_count(tables):
    _, votes, candidates = tables
    per_key = report.detail_rows(votes, candidates).groupBy("ticker", "c").count()
    assert per_key.where(F.col("count") != F.col("c")).count() == 0


def test_sections_number_without_gaps(tables):
    _, votes, candidates = tables
    numbered = report.section_row_numbers(votes, candidates)
    bad = numbered.groupBy("section").agg(F.max("row_no").alias("m"), F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("row_no").alias("d"))
    assert bad.where((F.col("m") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_validation_covers_votes_once(tables):
    _, votes, _ = tables
    passed, rejected = quality.split_valid_votes(votes)
    assert passed.count() + rejected.count() == votes.count()
    assert passed.join(rejected, "id").count() == 0


def test_repartitioning_changes_no_result(tables):
    _, votes, candidates = tables
    assert report.ranking(votes.repartition(13), candidates).collect() == report.ranking(votes, candidates).collect()
    a = report.order_detail(votes.repartition(5, "ticker"), candidates).collect()
    assert a == report.order_detail(votes, candidates).collect()


def test_listing_ids_have_no_gaps(spark, tables):
    folder = tables[0]
    ids = page_ops.assign_vote_ids(read_listing_pages(spark, folder))
    n = ids.count()
    assert ids.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (0, n - 1, n)
