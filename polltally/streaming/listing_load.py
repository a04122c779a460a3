"""Listing load that follows page fetches as they arrive.

Beside the votes and candidates, each of its snapshots holds

* ``pages``: the current fetch of every page number, with its status, its
  number of posts, where these are stored and whether it is accepted;
* ``quarantine``: the rejected pages with their reason.

Under ``loads`` in the store, each batch adds the vote fields of the posts of
the pages that it replaces, without their listing position, and the fetches
that it loaded. Posts are written once; those of replaced pages are no longer
referred to.

A micro-batch parses only its new fetches and decides, for the page numbers
it touches, whether a new fetch replaces the current one (the latest
fetched_at, then page_id, wins). Ids are then recomputed from the narrow
per-page post counts (a new earlier page shifts every later id) and joined to
the posts. A snapshot becomes current only when all of it is written, and
replaying a batch gives the same snapshot, so a stop at any point loses and
repeats nothing.

Other jobs may replace the votes of the same store, such as a repair of keys.
The load finds its pages in its own last snapshot and builds the votes anew from
the posts, so such a repair has to run again after it.

Candidates are those of the stored votes: a late earlier page can change the
label of a key, as a full load would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from polltally import schemas
from polltally.operators import pages as page_ops
from polltally.operators.posts import vote_fields
from polltally.operators.sequence import running_total
from polltally.operators.tally import first_seen_candidates
from polltally.session import shared_dir
from polltally.sources.snapshot import IncompleteSnapshot, SnapshotStore

PAGES = "pages"
QUARANTINE = "quarantine"

PAGE_STATE = T.StructType([
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("posts", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("load", T.StringType()),
])

POST_ROWS = T.StructType([
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    *[f for f in schemas.VOTES.fields if f.name != "id"],
    T.StructField("load", T.StringType()),
])

LOADED_FETCHES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("load", T.StringType()),
])


def _same_page(left: DataFrame, right: DataFrame):
    return left["page_no"].eqNullSafe(right["page_no"])


def _previous(store: SnapshotStore, batch_id: int) -> DataFrame:
    """Pages as the last batch left them, none before the first. A damaged store
    is an error: starting over would lose the pages that the checkpoint no longer
    replays."""
    last = store.latest_with(PAGES)
    if last:
        store.read(last)
        return store.read_extra(PAGES, PAGE_STATE, last)
    if batch_id:
        raise IncompleteSnapshot(f"{store.root} has lost the pages that were loaded before")
    return store.spark.createDataFrame([], PAGE_STATE)


def _merge_batch(store: SnapshotStore, page_url: str):
    spark = store.spark
    shared_dir(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        load = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        scanned = page_ops.scan_pages(batch)
        # Parse the batch once: its latest fetch per page, checked.
        fresh = page_ops.check_pages(page_ops.parse_pages(page_ops.latest_fetch(scanned))).checkpoint(eager=True)
        old_pages = _previous(store, batch_id)

        touched = fresh.select("page_no").distinct()
        fresh_state = fresh.withColumns({"posts": F.size("bodies").cast("long"), "load": F.lit(load)}).select(*PAGE_STATE.fieldNames())
        contenders = old_pages.join(touched, _same_page(old_pages, touched), "left_semi")
        winners = page_ops.latest_fetch(contenders.unionByName(fresh_state)).checkpoint(eager=True)
        pages = old_pages.join(touched, _same_page(old_pages, touched), "left_anti").unionByName(winners)

        replaced = winners.where(F.col("load") == load).select("page_no")
        won = fresh.join(replaced, _same_page(fresh, replaced), "left_semi").where(F.col("accepted"))
        vote_fields(page_ops.align(won), page_url, keep=["page_no", "pos"]).write.parquet(f"{store.root}/loads/posts/load={load}")
        scanned.drop("html").write.parquet(f"{store.root}/loads/fetches/load={load}")

        counts = pages.where(F.col("accepted")).select("page_no", "posts", "load")
        bases = running_total(counts, [F.col("page_no")], "posts", "_base", inclusive=False).select("page_no", "load", "_base")
        posts = spark.read.schema(POST_ROWS).parquet(f"{store.root}/loads/posts")
        votes = (posts.join(bases, _same_page(posts, bases) & (posts["load"] == bases["load"]))
                 .select((F.col("_base") + F.col("pos")).cast("long").alias("id"),
                         *[c for c in schemas.VOTE_COLUMNS if c != "id"]))
        store.write(votes, first_seen_candidates, extra={PAGES: pages, QUARANTINE: page_ops.rejected_pages(pages)})

    return merge


def loaded_fetches(store: SnapshotStore) -> DataFrame:
    """(page_id, page_no, url, fetched_at, status): every fetch loaded so far."""
    fetches = store.spark.read.schema(LOADED_FETCHES).parquet(f"{store.root}/loads/fetches")
    return fetches.drop("load").distinct()


def start(pages: DataFrame, page_url: str, store: SnapshotStore, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (pages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_batch(store, page_url)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def stored_votes(store: SnapshotStore) -> DataFrame:
    return store.read()[0]
