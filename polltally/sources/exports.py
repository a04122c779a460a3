"""CSV, JSON and report exports, and the CSV reader for vote exports.

CSV follows the spreadsheet conventions the exports are read with: a header
line, CRLF line ends, fields quoted only when they hold a comma, quote, CR or
LF, inner quotes doubled, '' written as ``""``, null written as ``\\N`` and
nothing trimmed. Each task writes its own part file with its own header, so
an export of any size is written in parallel; ``single_file=True`` writes one
file through one task and is meant for spreadsheet-sized results such as a
tally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polltally import schemas
from polltally.sources.snapshot import SnapshotStore
from polltally.functions.text import decode_lines
from polltally.session import shuffle_partitions

NULL_TOKEN = "\\N"
BYTE_ORDER_MARK = "\ufeff"

_CSV_WRITE = {
    "header": "true",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False, single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path`` (a folder of part files).

    With ``byte_order_mark`` every part file starts with EF BB BF, written
    once, directly before the first column name of its header.
    """
    out = df
    if byte_order_mark:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)


def read_votes_csv(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Read vote CSV exports, with or without a byte-order mark, into the
    vote schema (id as bigint, the rest text, never inferred).

    Records with the wrong number of fields are rejected: ``strict`` fails
    the read, otherwise they are left out.
    """
    return read_csv(spark, paths, schemas.VOTES, strict)


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType, strict: bool = True) -> DataFrame:
    mode = "FAILFAST" if strict else "DROPMALFORMED"
    reader = spark.read.schema(schema).options(**_CSV_READ).option("mode", mode)
    return reader.csv(paths)


def query_to_csv(store: SnapshotStore, statement: str, path: str, single_file: bool = False) -> T.StructType:
    """Run one SELECT statement over the store's current ``votes`` and
    ``candidates`` and write its result as CSV, with its column names as the
    header; returns its schema. The part files follow each other in the order of
    the result; ``single_file`` makes them one. A statement that fails is an
    error, and nothing is written."""
    store.register()
    result = store.spark.sql(statement)
    write_csv(result, path, single_file=single_file)
    return result.schema


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, UTF-8, with null values written as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


DETAIL_SCHEMA = T.StructType([
    T.StructField("r", T.LongType()),
    T.StructField("c", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fund", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("twitter_id", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("tweet_at", T.StringType()),
])

RANKING_SCHEMA = T.StructType([
    T.StructField("r", T.LongType()),
    T.StructField("c", T.LongType()),
    T.StructField("name", T.StringType()),
])

# Column headings of the printed report: rank, votes and fund name on the
# ranking sheet; name, handle, comment and time in each candidate section.
RANKING_HEADINGS = {"r": "順位", "c": "票数", "name": "ファンド名"}
DETAIL_HEADINGS = {"name": "名前", "twitter_id": "ID", "comment": "コメント", "tweet_at": "時刻"}


SECTION_FOLDER = "section_folder"

REPORT_SECTION_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("r", T.LongType()),
    T.StructField("c", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fund", T.StringType()),
    T.StructField(DETAIL_HEADINGS["name"], T.StringType()),
    T.StructField(DETAIL_HEADINGS["twitter_id"], T.StringType()),
    T.StructField(DETAIL_HEADINGS["comment"], T.StringType()),
    T.StructField(DETAIL_HEADINGS["tweet_at"], T.StringType()),
    T.StructField("section", T.StringType()),
])


def read_report_sections(spark: SparkSession, path: str) -> DataFrame:
    """The detail dataset of a written report, section first, with a fixed
    schema (section names stay text)."""
    df = spark.read.schema(REPORT_SECTION_SCHEMA).parquet(f"{path}/detail")
    return df.select("section", *[f.name for f in REPORT_SECTION_SCHEMA.fields if f.name != "section"])


def with_headings(df: DataFrame, headings: dict[str, str]) -> DataFrame:
    """Rename the listed columns to their printed headings."""
    return df.select(*[F.col(c).alias(headings.get(c, c)) for c in df.columns])


def write_report(ranking: DataFrame, numbered_detail: DataFrame, path: str,
                 partition_by_section: bool = True, tasks: int | None = None) -> None:
    """Write the ranking sheet and the per-candidate sections.

    ``numbered_detail`` holds report rows with ``section`` and ``row_no``.
    Sections are range-partitioned on (section, row_no), so a hot section is
    written by many tasks in row order. Each section has a folder named by the
    hash of its name, which fits whatever the key is; the name itself is a
    column. ``tasks`` sets the number of writing tasks, the session's shuffle
    partitions by default; more of them help when there are many sections.
    ``partition_by_section=False`` writes one sorted dataset without folders.
    """
    with_headings(ranking, RANKING_HEADINGS).write.mode("errorifexists").parquet(f"{path}/ranking")
    tasks = tasks or shuffle_partitions(numbered_detail.sparkSession)
    sections = (numbered_detail
                .select("section", "row_no", "r", "c", "ticker", "fund", "name", "twitter_id",
                        decode_lines("comment").alias("comment"), "tweet_at")
                .repartitionByRange(tasks, "section", "row_no")
                .sortWithinPartitions("section", "row_no"))
    if partition_by_section:
        sections = sections.withColumn(SECTION_FOLDER, F.md5(F.col("section").cast("binary")))
    writer = with_headings(sections, DETAIL_HEADINGS).write.mode("errorifexists")
    if partition_by_section:
        writer = writer.partitionBy(SECTION_FOLDER)
    writer.parquet(f"{path}/detail")
