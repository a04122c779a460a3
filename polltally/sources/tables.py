"""Read the poll's tables from a data folder with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from polltally import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the poll's tables (``votes``, ``candidates``, ``posts``,
    ``listing_pages``, ``poll_config``) with its explicit schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "votes")


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


@dataclass(frozen=True)
class PollConfig:
    """Settings of one poll. ``page_url`` is the campaign URL: a post line
    that contains it never adds to a comment."""

    year: int
    page_url: str
    listing_url: str
    store_name: str
    report_name: str
    opens_at: datetime
    closes_at: datetime


def read_poll_config(spark: SparkSession, data_dir: str) -> PollConfig:
    """Read the single settings row. The values become literals in the
    plans that use them, so filters on them fold into the scans."""
    rows = read_table(spark, data_dir, "poll_config").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"poll_config must hold exactly one row, found {len(rows)}")
    cfg = PollConfig(**rows[0].asDict())
    if not cfg.page_url:
        raise ValueError("poll_config.page_url must not be empty: it would match every line")
    return cfg
