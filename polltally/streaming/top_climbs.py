"""Each time a candidate climbs within the top places, while votes arrive.

Candidates stand in order of votes; of equals, the one that got there first
stands higher. So the place that a candidate takes with its vote number ``k`` is
its turn among all that got a ``k``-th vote, and it has overtaken those that had
``k - 1`` votes before it and no more since. Both are counts within one vote
number, so a batch of any size is worked on in parallel.

Beside its reports, each batch stores every candidate's votes and the id of the
last one. A batch that is replayed after a stop starts from what the batch before
it stored, and readers take one complete result of each batch, so no report is
lost or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from polltally.operators.sequence import number_rows
from polltally.sources import files

STANDINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("c", T.LongType()),
    T.StructField("id", T.LongType()),
])

CLIMBS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("c", T.LongType()),
    T.StructField("place", T.LongType()),
    T.StructField("from_place", T.LongType()),
])


def count_votes(votes: DataFrame, candidates: DataFrame, standings: DataFrame) -> DataFrame:
    """(ticker, c, id): votes of known candidates with the number of votes that
    their candidate has with them, those of ``standings`` included."""
    known = votes.select("id", "ticker").join(candidates.select("ticker"), "ticker", "left_semi")
    before = standings.select("ticker", F.col("c").alias("before"))
    numbered = number_rows(known, ["ticker"], ["id"], "n").join(before, "ticker", "left")
    return numbered.select("ticker", (F.coalesce("before", F.lit(0)) + F.col("n")).alias("c"), "id")


def climbs(counted: DataFrame, standings: DataFrame, places: int) -> DataFrame:
    """(id, ticker, c, place, from_place) of the ``counted`` votes that bring their
    candidate to a better place, up to ``places``."""
    best = [row["c"] for row in standings.select("c").orderBy(F.desc("c")).limit(places).collect()]
    there = F.size(F.filter(F.array(*[F.lit(c) for c in best]).cast("array<bigint>"), lambda c: c >= F.col("c")))
    turn = F.row_number().over(Window.partitionBy("c").orderBy("id"))
    placed = counted.withColumn("turn", turn).where(F.col("turn") <= places).select(
        "ticker", "c", "id", (F.col("turn") + there).alias("place")).where(F.col("place") <= places)

    # How long each candidate had a number of votes: from one vote to the next.
    level = standings.select("ticker", "c", "id").unionByName(counted)
    until = counted.select("ticker", (F.col("c") - 1).alias("c"), F.col("id").alias("until"))
    stays = level.join(until, ["ticker", "c"], "left").select("ticker", F.col("c").alias("had"), F.col("id").alias("since"), "until")
    own = placed.withColumn("had", F.col("c") - 1).join(stays.select("ticker", "had", F.col("since").alias("own_since")), ["ticker", "had"])
    passed = own.join(stays.select("had", "since", "until"), "had").where(
        (F.col("since") < F.col("own_since")) & (F.col("until").isNull() | (F.col("until") > F.col("id")))).groupBy("id").agg(F.count("*").alias("passed"))
    found = placed.join(passed, "id", "left").where((F.col("c") == 1) | F.col("passed").isNotNull())
    return found.select("id", "ticker", "c", F.col("place").cast("bigint").alias("place"),
                        (F.col("place") + F.col("passed")).cast("bigint").alias("from_place"))


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """One complete folder of each batch, by its number."""
    found = {}
    for name in files.list_names(spark, path):
        if name.startswith("v=") and files.exists(spark, f"{path}/{name}/_SUCCESS"):
            found[int(name[2:].split("-")[0])] = f"{path}/{name}"
    return found


def _reporter(candidates: DataFrame, out: str, places: int):
    spark = candidates.sparkSession

    def report(batch: DataFrame, batch_id: int) -> None:
        earlier = [path for number, path in _versions(spark, f"{out}/standings").items() if number < batch_id]
        standings = spark.read.schema(STANDINGS).parquet(max(earlier)) if earlier else spark.createDataFrame([], STANDINGS)
        version = f"v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        counted_at = f"{out}/counted/{version}"
        count_votes(batch, candidates, standings).write.parquet(counted_at)
        counted = spark.read.schema(STANDINGS).parquet(counted_at)
        climbs(counted, standings, places).write.parquet(f"{out}/climbs/{version}")
        latest = standings.unionByName(counted).groupBy("ticker").agg(F.max("c").alias("c"), F.max("id").alias("id"))
        latest.write.parquet(f"{out}/standings/{version}")

    return report


def start(votes: DataFrame, candidates: DataFrame, out: str, checkpoint: str, places: int = 10,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Report climbs of ``votes``, a stream in the order of ids, under ``out``."""
    writer = votes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_reporter(candidates, out, places))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def reported(spark: SparkSession, out: str) -> DataFrame:
    """All climbs reported so far."""
    paths = list(_versions(spark, f"{out}/climbs").values())
    return spark.read.schema(CLIMBS).parquet(*paths) if paths else spark.createDataFrame([], CLIMBS)
