"""Tables that a job keeps for a while in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from polltally.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run inside leave no shuffle files behind."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


class Scratch:
    """Steps of one run, stored so that a lost executor costs one step at most.

    The disk holds little more than the step at work: its shuffle files go when
    it is stored, and a table goes when the run drops it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.made = spark, new_run_dir(spark, label), set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        with freed_shuffles(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        self.made.add(name)
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run stored and no longer reads."""
        for name in names:
            self.made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
