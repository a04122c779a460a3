"""Delete later copies of repeated runs of lines.

The lines of all documents form one sequence of line ids. Its suffixes are
ranked by prefix doubling: the name of the first 2n lines from a line on is the
pair of names of n lines from there and n lines further. A name is the place of
its earliest occurrence, so it also says where a copy comes from. Suffixes with
equal names form an interval of the suffix array whose longest common prefix is
at least that many lines; lines that occur once drop out at the start, and each
doubling leaves fewer. Windows that continue each other at one distance from
their source join into maximal runs.

What is deleted does not depend on which source a part of a run has. The shortest
windows with enough characters, from each line on and back from each line, cover
every repeated run that is long enough. Two overlapping names tell a window of
any size, and equal ones are copies.

All steps are DataFrame operations. No task needs all copies of a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polltally.session import new_run_dir

#: Shorter runs stay: headings, brackets, a license line.
LEAST_CHARACTERS = 50

_RUNS = "array<struct<first: int, past: int>>"


def _store(documents: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    spark = documents.sparkSession
    folder = new_run_dir(spark, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return stored


def _levels(documents: DataFrame, key: str, text: str, stored: Callable[[DataFrame, str], DataFrame]) -> Iterator[tuple[int, DataFrame]]:
    """(length, windows) of 1, 2, 4, ... lines that occur more than once: (``doc``,
    ``pos``, ``from``), with the ``characters`` of the first line."""
    lines = documents.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(
        F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash")).alias("doc"), F.posexplode(F.split(text, "\n")))
    # Two hashes make one 128-bit line id.
    ids = lines.select("doc", "pos", F.xxhash64("col").alias("a"), F.xxhash64(F.lit(1), "col").alias("b"),
                       F.char_length("col").cast("bigint").alias("characters"))

    def named(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
        """Lines whose name occurs again, with its earliest place. The names are
        stored first: Spark can then split the join where a line is very common."""
        again = df.groupBy(left, right).agg(F.count("*").alias("n"), F.min(F.struct("doc", "pos")).alias("from")).where("n > 1")
        return df.join(stored(again, f"{name}-names"), [left, right]).select("doc", "pos", "from", "characters")

    level, length = stored(named(ids, "a", "b", "1").distinct(), "1"), 1
    yield length, level
    while not level.isEmpty():
        ahead = Window.partitionBy("doc").orderBy("pos").rangeBetween(length, length)
        longer = level.withColumn("next", F.first("from").over(ahead)).where("next is not null")
        length *= 2
        level = stored(named(longer.withColumnRenamed("from", "name"), "name", "next", str(length)), str(length))
        yield length, level


def _shortest_windows(lines: DataFrame, least_characters: int) -> DataFrame:
    """(``doc``, ``pos``, ``size``): from each line on and back from each line, the
    fewest neighbouring ``lines`` that have ``least_characters``, if there are."""
    together = F.col("pos") - F.row_number().over(Window.partitionBy("doc").orderBy("pos"))
    after = F.sum("characters").over(Window.partitionBy("doc", "run").orderBy("pos"))
    lines = lines.withColumn("run", together).withColumn("after", after).withColumn("before", F.col("after") - F.col("characters"))
    # Backwards, places and sums count down, so both ways look for the next edge with a sum.
    point = lambda side, at, edge, start: F.struct(F.lit(side).alias("side"), at.cast("bigint").alias("at"),
                                                   edge.cast("int").alias("edge"), start.cast("int").alias("start"))
    pos, none = F.col("pos"), F.lit(None)
    points = lines.select("doc", "run", F.inline(F.array(
        point(1, F.col("after"), pos + 1, none), point(1, F.col("before") + least_characters, none, pos),
        point(-1, -F.col("before"), -pos, none), point(-1, least_characters - F.col("after"), none, -pos - 1))))
    down = Window.partitionBy("doc", "run", "side").orderBy(F.desc("at"), F.desc_nulls_last("edge")).rowsBetween(Window.unboundedPreceding, 0)
    found = points.withColumn("end", F.last("edge", ignorenulls=True).over(down)).where("start is not null and end is not null")
    end = F.greatest("end", F.col("start") + 1)
    return found.select("doc", F.when(F.col("side") > 0, F.col("start")).otherwise(-end).alias("pos"), (end - F.col("start")).alias("size")).distinct()


def _repeated_stretches(documents: DataFrame, key: str, text: str, least_characters: int) -> DataFrame:
    """(``doc``, ``first``, ``past``) of lines in repeated runs that are long enough."""
    stored, found = _store(documents), []
    for length, level in _levels(documents, key, text, stored):
        if length == 1:
            windows = stored(_shortest_windows(level, least_characters), "windows")
        own = windows.where((F.col("size") >= length) & (F.col("size") < 2 * length)).join(level, ["doc", "pos"])
        found.append(own.where(F.col("size") == length).select("doc", "pos", "size", "from"))
        if length > 1:
            rest = level.select("doc", F.col("pos").alias("last"), F.col("from").alias("next"))
            both = stored(own.where(F.col("size") > length).withColumnRenamed("from", "name").withColumn(
                "last", F.col("pos") + F.col("size") - length).join(rest, ["doc", "last"]), f"{length}-pairs")
            again = both.groupBy("size", "name", "next").agg(F.min(F.struct("doc", "pos")).alias("from"), F.count("*").alias("n"))
            found.append(both.join(stored(again.where("n > 1").drop("n"), f"{length}-copies"), ["size", "name", "next"]).select(
                "doc", "pos", "size", "from"))
        if windows.where(F.col("size") >= 2 * length).isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    copies = every.where(F.col("from") != F.struct("doc", "pos")).select("doc", F.col("pos").alias("first"), (F.col("pos") + F.col("size")).alias("past"))
    beside = Window.partitionBy("doc").orderBy("first", "past")
    reached = F.max("past").over(beside.rowsBetween(Window.unboundedPreceding, -1))
    begun = copies.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1))
    return begun.withColumn("run", F.sum("new").over(beside)).groupBy("doc", "run").agg(
        F.min("first").alias("first"), F.max("past").alias("past")).drop("run")


def repeated_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of lines that occurred before: (``doc``, ``first``, ``past``,
    ``source``, ``source_first``), lines counted from 0.

    ``doc`` and ``source`` are structs of the key and the hash of the text.
    Documents come in the order of their keys. A run may repeat lines of its
    own document. Where parts of a text have different sources, runs can
    overlap; every line with an earlier copy is in one.
    """
    place, windows = F.struct("doc", "pos"), []
    for length, level in _levels(documents, key, text, _store(documents)):
        windows.append(level.select("doc", "pos", "from").where(F.col("from") != place).withColumn("length", F.lit(length)))
    every = windows[0]
    for more in windows[1:]:
        every = every.unionByName(more)

    longest = every.groupBy("doc", "pos").agg(F.max(F.struct("length", "from")).alias("w")).select(
        "doc", F.col("pos").alias("first"), (F.col("pos") + F.col("w.length")).alias("past"),
        F.col("w.from.doc").alias("source"), (F.col("pos") - F.col("w.from.pos")).alias("distance"))
    beside = Window.partitionBy("doc", "source", "distance").orderBy("first")
    reached = F.max("past").over(beside.rowsBetween(Window.unboundedPreceding, -1))
    begun = longest.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1))
    return (begun.withColumn("run", F.sum("new").over(beside)).groupBy("doc", "source", "distance", "run")
            .agg(F.min("first").alias("first"), F.max("past").alias("past"))
            .select("doc", "first", "past", "source", (F.col("first") - F.col("distance")).alias("source_first")))


def delete_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Cut from each text the runs of lines that occurred before, in itself or
    in a document with a smaller key, if a run has ``least_characters`` or more.

    Adds ``removed_runs``, an array of (``first``, ``past``) line numbers of the
    text as it was; runs that overlap or touch are one. Lines end at LF. A null text stays null; a text whose lines
    are all cut becomes ''. All rows and columns stay, and a column of the added
    name is replaced. Rows with equal key and text count as one document; of
    rows that share a key only, the order is that of a hash of the text. A row
    without a key has no place in that order: it stays whole and cuts nothing.
    """
    runs = _repeated_stretches(documents, key, text, least_characters).groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("first", "past"))).alias("__runs"))
    runs = runs.select(F.col("doc.id").alias("__id"), F.col("doc.hash").alias("__hash"), "__runs")
    joined = documents.drop("removed_runs").withColumn("__at", F.xxhash64(text)).join(
        runs, F.col(key).eqNullSafe(F.col("__id")) & (F.col("__at") == F.col("__hash")), "left")
    lines = F.split(text, "\n")
    places = F.flatten(F.transform("removed_runs", lambda r: F.sequence(r["first"], r["past"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), places)
    cut = joined.withColumn("__lines", F.when(F.col("__runs").isNotNull(), lines)).withColumn(
        "removed_runs", F.coalesce("__runs", F.array().cast(_RUNS)))
    rest = F.when(F.size("removed_runs") > 0, F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n"))
    return cut.withColumn(text, F.coalesce(rest, F.col(text))).drop("__at", "__id", "__hash", "__runs", "__lines")
