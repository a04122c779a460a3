"""The whole runs on the odd tables: the load, the report and strict mode."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from polltally.plans import loads
from polltally.sources.tables import read_listing_pages, read_poll_config


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_pages_to_report_reports_every_ingested_vote(spark, odd):
    votes = loads.ingest_listing(spark, odd)
    detail = loads.pages_to_report(spark, odd)
    assert detail.count() == votes.count()
    per_key = detail.groupBy("ticker").agg(F.max("c").alias("c"), F.count(F.lit(1)).alias("n"))
    assert per_key.where(F.col("c") != F.col("n")).count() == 0
    assert detail.agg(F.min("r")).first()[0] == 1


def test_load_quarantines_rejected_pages(spark, odd, scratch_dir):
    cfg = read_poll_config(spark, odd)
    result = loads.load_listing(spark, read_listing_pages(spark, odd), cfg.page_url, scratch_dir)
    reasons = {r.reason for r in result.quarantine().collect()}
    assert reasons and all(r.startswith(("status ", "no body", "unequal lists")) for r in reasons)
    assert glob.glob(os.path.join(scratch_dir, "snapshots", "*", "candidates", "_SUCCESS"))


def test_strict_mode_fails_before_writing(spark, odd, scratch_dir):
    cfg = read_poll_config(spark, odd)
    with pytest.raises(loads.RejectedPages):
        loads.load_listing(spark, read_listing_pages(spark, odd), cfg.page_url, scratch_dir, strict=True)
    assert not glob.glob(os.path.join(scratch_dir, "snapshots", "*", "votes"))
    assert not os.path.exists(os.path.join(scratch_dir, "manifest"))
