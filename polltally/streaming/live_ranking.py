"""A live leaderboard over arriving votes.

Votes of known keys (a stream-static join with the candidate dimension) are
counted per key in checkpointed streaming state. Each micro-batch writes the
full table of counts as a new version folder; the leaderboard is the
competition rank of the latest complete version. A batch replayed after a
restart rebuilds the same counts from the checkpointed state, so nothing is
counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from polltally.operators.ranking import competition_rank
from polltally.sources import files

COUNTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("c", T.LongType()),
])


def counts_stream(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    known = votes.where(F.col("ticker").isNotNull()).join(candidates.select("ticker"), "ticker", "inner")
    return known.groupBy("ticker").agg(F.count(F.lit(1)).alias("c"))


def _writer(counts_path: str):
    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.select("ticker", "c").write.mode("errorifexists").parquet(
            f"{counts_path}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return write_version


def start(votes: DataFrame, candidates: DataFrame, counts_path: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (counts_stream(votes, candidates).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_writer(counts_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """(ticker, c) of the newest complete version; empty before the first."""
    complete = [name for name in files.list_names(spark, counts_path)
                if name.startswith("v=") and files.exists(spark, f"{counts_path}/{name}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{counts_path}/{max(complete)}")


def leaderboard(spark: SparkSession, counts_path: str) -> DataFrame:
    """(r, c, ticker) from the latest counts, ordered by rank then key."""
    ranked = competition_rank(latest_counts(spark, counts_path), "c", "r")
    return ranked.orderBy("r", "ticker").select("r", "c", "ticker")
