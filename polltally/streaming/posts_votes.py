"""Votes from post captures as they arrive.

Captures are deduplicated on ``post_id`` with streaming state, without a
watermark: a repeat capture is dropped however late it comes, so no late
post is lost and none counts twice. The state holds one key per post id; use
the RocksDB state store provider for large polls. Votes are appended to a
Parquet file sink, whose commit log makes the output exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from polltally import schemas
from polltally.operators.posts import to_votes


def votes_stream(posts: DataFrame, page_url: str) -> DataFrame:
    """Streaming votes: one per distinct post id, with the post rules."""
    return to_votes(posts.dropDuplicates(["post_id"]), page_url, id_col="post_id")


def start(posts: DataFrame, page_url: str, votes_path: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (votes_stream(posts, page_url).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(votes_path)


def read_votes(spark: SparkSession, votes_path: str) -> DataFrame:
    """The stored votes: only files the sink has committed are read."""
    return spark.read.schema(schemas.VOTES).parquet(votes_path)
