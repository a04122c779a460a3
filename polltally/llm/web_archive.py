"""WARC archives of web pages and their ordered capture index.

Archives are written by Spark's own committer, so a lost executor leaves no
half-written file and any Hadoop file system will do. A payload that was
already archived is written as a ``revisit`` record, which refers to the full
one. Each archive is sorted by URL key and time: it is a locally sorted run.

The index of all archives comes from an external merge of these runs. Split
keys cut every run into slices, one for each key range, and a loser tree merges
the slices of a range. The ranges together are the capture history of every
URL in global order.
"""

from __future__ import annotations

import bisect
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polltally.session import new_run_dir

#: Smaller payloads are always written in full.
REVISIT_BYTES = 1_000
#: Index rows merged by one task, about.
RANGE_ROWS = 200_000
#: Keys sampled for each range to place the split keys.
KEYS_PER_RANGE = 40

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_INDEX = ("url_key string, captured_at string, id long, url string, record_type string, payload_bytes long, "
          "payload_digest string, refers_to long, archive string")
_ORDER = ("url_key", "captured_at", "id")
_NO_ID = -(1 << 63)


def url_key(url: Column) -> Column:
    """The URL with its host reversed, as archives sort it: all pages of a
    site, then all captures of a page, stand together."""
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.when(path == "", "/").otherwise(path))


def _one_line(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _utc(time: Column) -> Column:
    """A time as archives write it, in any session time zone."""
    seconds = F.unix_seconds(time)
    clock = F.pmod(seconds, F.lit(86_400)).cast("int")
    two = lambda value: F.lpad(value.cast("int").cast("string"), 2, "0")
    return F.concat(F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).cast("string"), F.lit("T"),
                    F.concat_ws(":", two(clock / 3600), two(clock / 60 % 60), two(clock % 60)), F.lit("Z"))


def _mark(run: str) -> str:
    """First lines of every record of one run. The run's random id makes sure
    that no payload holds them, so records can be split at them."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured_at: str = "captured_at", revisit_bytes: int = REVISIT_BYTES) -> str:
    """Write a record for every page into ``folder``; returns the run's id.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, those with
    the largest key are responses and the others revisit it. A null payload
    counts as empty, a null URL as ''. Repeated rows give repeated records. A
    row with a null key gets a random record id and is read back with a null one;
    it revisits a keyed page with its payload, if there is one. Line ends in a URL
    are escaped.
    """
    run = str(uuid.uuid4())
    rows = pages.select(
        F.col(key).cast("long").alias("id"), _one_line(F.coalesce(F.col(url), F.lit(""))).alias("url"),
        _utc(F.col(captured_at).cast("timestamp")).alias("time"),
        F.coalesce(F.col(payload), F.lit("")).alias("body"))
    rows = rows.withColumns({"digest": F.sha1(F.col("body").cast("binary")), "size": F.octet_length("body")})
    known = rows.where(F.col("size") >= revisit_bytes).select("id", "digest")
    full = known.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first"), F.count_if(F.col("id").isNull()).alias("unkeyed"))
    again = known.join(full.where("first < refers_to or unkeyed > 0"), "digest").where("refers_to is not null and not id <=> refers_to").select(
        F.col("id").alias("own"), F.col("digest").alias("same"), "refers_to").distinct()
    # Joined by id: the copies of a much repeated page go to many tasks.
    rows = rows.join(again, F.col("id").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("same")), "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(_HTTP), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(_mark(run)), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">")),
                                          F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.coalesce("time", F.lit(""))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"), F.lit("\r\n"))
    (rows.withColumns({"block": block, "url_key": url_key(F.col("url"))})
     .sortWithinPartitions("url_key", "time", "id").select(record.alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(folder))
    return run


def read_archives(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Every record that ``write_archives`` wrote: the columns of the index and
    ``payload``, which is null for a revisit. Lengths and digests are computed
    from the payload itself where there is one; a damaged record is an error."""
    end = F.lit("\r\n\r\n")
    text = (spark.read.option("lineSep", _mark(run)).text(folder).where("value != ''")
            .select("value", F.col("_metadata.file_name").alias("archive")))
    cut = text.withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
    cut = cut.withColumn("block", F.expr("substr(value, char_length(head) + 5, char_length(value) - char_length(head) - 8)"))
    cut = cut.withColumn("http", F.substring_index("block", "\r\n\r\n", 1))
    field = lambda name, source="head": F.regexp_extract(source, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
    number = lambda name: F.expr(f"try_cast(regexp_extract(head, '{name}: <urn:page:(-?[0-9]+)>', 1) as bigint)")
    revisit = field("WARC-Type") == "revisit"
    body = F.expr("substr(block, char_length(http) + 5)")
    whole = (F.octet_length("block") == F.expr("try_cast(regexp_extract(head, 'Content-Length: ([0-9]+)', 1) as bigint)")) & (
        F.substring("value", -4, 4) == end)
    rows = cut.withColumn("payload", F.when(~F.coalesce(whole, F.lit(False)), F.raise_error(
        F.concat(F.lit("damaged record in "), F.col("archive"))).cast("string")).when(~revisit, body))
    stated = F.expr("try_cast(regexp_extract(http, 'Content-Length: ([0-9]+)', 1) as bigint)")
    return rows.select(
        url_key(field("WARC-Target-URI")).alias("url_key"), field("WARC-Date").alias("captured_at"),
        number("WARC-Record-ID").alias("id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        F.when(revisit, stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring(field("WARC-Payload-Digest"), 6, 40)).otherwise(
            F.sha1(F.col("payload").cast("binary"))).alias("payload_digest"),
        number("WARC-Refers-To").alias("refers_to"), "archive", "payload")


class LoserTree:
    """Merge sorted lists: every inner node keeps the loser of its match, so
    the next item costs one match for each level."""

    def __init__(self, runs: list[list]):
        self.runs, self.at = runs, [0] * len(runs)
        self.size = 1
        while self.size < len(runs):
            self.size *= 2
        winners = [*range(len(runs)), *[-1] * (self.size - len(runs))]
        self.losers: list[int] = [-1] * self.size
        winners = [-1] * self.size + winners
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1]

    def _before(self, a: int, b: int) -> bool:
        """Ties go to the earlier run; a run that is over loses."""
        if b < 0 or self.at[b] >= len(self.runs[b]):
            return True
        if a < 0 or self.at[a] >= len(self.runs[a]):
            return False
        return (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, position) of every item in order."""
        while self.winner >= 0 and self.at[self.winner] < len(self.runs[self.winner]):
            won = self.winner
            yield won, self.at[won]
            self.at[won] += 1
            node = (won + self.size) // 2
            while node:
                if not self._before(won, self.losers[node]):
                    won, self.losers[node] = self.losers[node], won
                node //= 2
            self.winner = won


def _keys(table: pa.Table | pa.RecordBatch) -> list[tuple]:
    """Rows without an id stand first, as Spark sorts them."""
    columns = (table[c].fill_null(_NO_ID) if c == "id" else table[c] for c in _ORDER)
    return list(zip(*[c.to_pylist() for c in columns], strict=True))


def _slices(splits: list[tuple]):
    """Cut sorted rows at the split keys, and where their order breaks because
    another run begins."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch)
            breaks = [0, *[i for i in range(1, len(keys)) if keys[i] < keys[i - 1]], len(keys)]
            part, rows = [], []
            for lo, hi in zip(breaks, breaks[1:], strict=False):
                while lo < hi:
                    own = bisect.bisect_right(splits, keys[lo])
                    to = bisect.bisect_left(keys, splits[own], lo, hi) if own < len(splits) else hi
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema) as out:
                        out.write_batch(batch.slice(lo, to - lo))
                    part.append(own)
                    rows.append(sink.getvalue().to_pybytes())
                    lo = to
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(rows, pa.binary())], ["part", "rows"])

    return cut


def _merge(group: pa.Table) -> pa.Table:
    runs = [pa.ipc.open_stream(rows).read_all() for rows in group["rows"].to_pylist()]
    first = [0]
    for run in runs:
        first.append(first[-1] + len(run))
    order = [first[run] + at for run, at in LoserTree([_keys(run) for run in runs])]
    merged = pa.concat_tables(runs).take(pa.array(order, pa.int64()))
    part = pa.array([group["part"][0].as_py()] * len(merged), pa.int32())
    return merged.append_column("part", part).append_column("place", pa.array(range(len(merged)), pa.int64()))


def capture_index(records: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All records in one global order of URL key, time and id: ordered by
    (``part``, ``place``). Records with equal keys all stay."""
    spark = records.sparkSession
    folder = new_run_dir(spark, "captures")
    columns = [c.split()[0] for c in _INDEX.split(", ")]
    text = {c: F.coalesce(F.col(c), F.lit("")).alias(c) for c in _ORDER[:2]}
    records.select(*[text.get(c, F.col(c)) for c in columns]).write.parquet(folder)
    rows = spark.read.parquet(folder)
    n = rows.count()
    ranges = max(1, -(-n // range_rows))
    every = max(1, n // (ranges * KEYS_PER_RANGE))
    sample = [] if ranges == 1 else sorted(map(tuple, rows.where(
        F.pmod(F.xxhash64(*_ORDER), F.lit(every)) == 0).select(*_ORDER).fillna(_NO_ID, "id").distinct().collect()))
    splits = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    return (rows.mapInArrow(_slices(splits), "part int, rows binary").groupBy("part")
            .applyInArrow(_merge, f"{_INDEX}, part int, place long"))
