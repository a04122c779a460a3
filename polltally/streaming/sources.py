"""Streaming readers over folders of Parquet files, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polltally import schemas


def table_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table from ``folder``.

    ``file_glob`` restricts what is read (for example ``votes*.parquet`` in a
    folder holding several tables). A match is a file or a folder of files, as
    Spark writes tables; new files of either kind are picked up as they appear.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces a plain name is a pattern too, so it is looked up anew for each batch.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def run_once(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
