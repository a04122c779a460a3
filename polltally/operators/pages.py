"""From fetched listing pages to vote rows.

Plan of the load:

1. scan the fetches with a fixed schema and read the page number from the URL;
2. find the latest fetch of each page from ids and times alone, then move the
   HTML of those fetches only;
3. parse those in Python workers, a few pages at a time, keeping only the three
   element lists, which are much smaller than the HTML;
4. accept pages with status 200 and lists of equal length, quarantine the
   rest with a reason;
5. give each post its global position: the posts on earlier accepted pages
   (a distributed running total over the narrow per-page counts) plus its
   position on the page;
6. explode the lists into posts and apply the text rules as native
   expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polltally import schemas
from polltally.functions.html import page_elements
from polltally.functions.text import trim_white_space
from polltally.operators.posts import to_votes
from polltally.operators.sequence import running_total
from polltally.session import shared_dir, shuffle_partitions

_LISTS = T.StructType([
    T.StructField("bodies", T.ArrayType(T.StringType())),
    T.StructField("authors", T.ArrayType(schemas.AUTHOR)),
    T.StructField("times", T.ArrayType(T.StringType())),
])


_PAGE = r"^[^?#]*\?(?:[^#]*?&)?page=([^&#]*)"


def page_number(url) -> F.Column:
    """The ``page`` query parameter as an integer wherever it stands in the
    query string; no parameter means page 1; a non-numeric value gives null.

    The URL is read as text, so characters that a URL should not hold, such as
    ``|`` or a space, do not hide the parameter."""
    return F.when(F.regexp_like(url, F.lit(_PAGE)), F.regexp_extract(url, _PAGE, 1).try_cast("int")).otherwise(F.lit(1))


def scan_pages(pages: DataFrame) -> DataFrame:
    """(page_id, page_no, url, fetched_at, status, html): every fetch with
    its page number; repeats stay."""
    return pages.select("page_id", page_number(F.col("url")).alias("page_no"),
                        "url", "fetched_at", "status", "html")


def _page_lists(html: str | None):
    return None if html is None else page_elements(html)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by the page's three element lists.

    Only pages with status 200 and some HTML are parsed; the lists of the
    others are null. Pages reach the parser in pickled batches of a hundred
    rows. Arrow batches hold thousands, so a task's memory would grow with
    the pages that it gets.
    """
    keep = [c for c in pages.columns if c != "html"]
    # Spark would repeat a deterministic function in each filter on its result.
    lists = F.udf(_page_lists, _LISTS, useArrow=False).asNondeterministic()
    parsed = pages.select(*keep, lists(F.when(F.col("status") == 200, F.col("html"))).alias("__lists"))
    return parsed.select(*keep, "__lists.*")


def extract_bodies(pages: DataFrame) -> DataFrame:
    """(page_id, bodies) for every fetch with status 200 and some HTML."""
    return _parsed_ok(pages).select("page_id", "bodies")


def extract_authors(pages: DataFrame) -> DataFrame:
    """(page_id, authors) for every fetch with status 200 and some HTML."""
    return _parsed_ok(pages).select("page_id", "authors")


def extract_times(pages: DataFrame) -> DataFrame:
    """(page_id, times), each time trimmed of Unicode White_Space."""
    return _parsed_ok(pages).select("page_id", F.transform("times", trim_white_space).alias("times"))


def _parsed_ok(pages: DataFrame) -> DataFrame:
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", "status", "html")
    return parse_pages(ok)


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One row per page_no: the fetch with the greatest fetched_at, then the
    greatest page_id.

    The choice is a partial aggregate over page numbers, times and ids, so a page
    that was fetched very often is one narrow row per task. Copies of a chosen
    fetch are reduced within each task too. What is left is dealt out by id, which
    spreads the parsing that follows over all cores."""
    newest = pages.groupBy("page_no").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    chosen = pages.join(newest.select("page_id"), "page_id", "left_semi").dropDuplicates(["page_id"])
    return chosen.repartition(shuffle_partitions(pages.sparkSession), "page_id").select(*pages.columns)


def page_refetch_dedup(pages: DataFrame) -> DataFrame:
    """(page_no, page_id, url, fetched_at, status, html, fetches)."""
    scanned = scan_pages(pages)
    fetches = (scanned.select("page_no", "page_id").distinct()
               .groupBy("page_no").agg(F.count(F.lit(1)).alias("fetches")))
    latest = latest_fetch(scanned)
    joined = latest.join(fetches, latest["page_no"].eqNullSafe(fetches["page_no"])).drop(fetches["page_no"])
    return joined.select("page_no", "page_id", "url", "fetched_at", "status", "html", "fetches")


def check_pages(parsed: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to parsed latest fetches.

    A page is accepted when its status is 200, it has HTML and its numbers
    of bodies, authors and times agree; otherwise the first failing rule
    gives the reason: 'status <code>', 'no body' or 'unequal lists'.
    """
    equal = (F.size("bodies") == F.size("authors")) & (F.size("bodies") == F.size("times"))
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
              .when(F.col("bodies").isNull(), F.lit("no body"))
              .when(~equal, F.lit("unequal lists")))
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def checked_latest_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch per page, parsed and checked; html dropped."""
    return check_pages(parse_pages(latest_fetch(scan_pages(pages))))


def page_status_check(pages: DataFrame) -> DataFrame:
    """(page_no, page_id, status, accepted, reason) per kept page."""
    return checked_latest_pages(pages).select("page_no", "page_id", "status", "accepted", "reason")


def align(accepted: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pair the i-th body, author and time of each accepted page: (page_no,
    pos, text, name, twitter_id, tweet_at[, id]). Lists are equal in length
    on accepted pages, so the zip pads nothing."""
    cols = ["page_no"] + (["_base"] if with_ids else [])
    zipped = accepted.select(*cols, F.posexplode(F.arrays_zip("bodies", "authors", "times")).alias("pos", "p"))
    out = zipped.select(
        "page_no", F.col("pos").cast("int").alias("pos"), F.col("p.bodies").alias("text"),
        F.col("p.authors.name").alias("name"), F.col("p.authors.twitter_id").alias("twitter_id"),
        trim_white_space(F.col("p.times")).alias("tweet_at"), *([F.col("_base")] if with_ids else []))
    if with_ids:
        out = out.withColumn("id", (F.col("_base") + F.col("pos")).cast("long")).drop("_base")
    return out


def with_page_offsets(accepted: DataFrame) -> DataFrame:
    """Add ``_base``: the number of posts on accepted pages with a smaller
    page number. The running total runs on the narrow (page_no, posts)
    table and is joined back."""
    counts = accepted.select("page_no", F.size("bodies").cast("long").alias("_n"))
    bases = running_total(counts, [F.col("page_no")], "_n", "_base", inclusive=False).select("page_no", "_base")
    bases = bases.withColumnRenamed("page_no", "_page")
    # A page whose number is not a number has posts as well.
    return accepted.join(bases, accepted["page_no"].eqNullSafe(bases["_page"])).drop("_page")


def aligned_posts(pages: DataFrame) -> DataFrame:
    """Posts of the accepted latest fetches."""
    return align(checked_latest_pages(pages).where(F.col("accepted")))


def assign_vote_ids(pages: DataFrame) -> DataFrame:
    """(page_no, pos, id) for every aligned post. Only the number of posts of
    each page is stored on the way, not their texts."""
    shared_dir(pages.sparkSession)
    accepted = checked_latest_pages(pages).where(F.col("accepted"))
    counts = accepted.select("page_no", F.size("bodies").cast("long").alias("n")).checkpoint(eager=True)
    based = running_total(counts, [F.col("page_no")], "n", "base", inclusive=False).where("n > 0")
    return based.select("page_no", "base", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("pos")).select(
        "page_no", "pos", (F.col("base") + F.col("pos")).alias("id"))


def pages_to_votes(checked: DataFrame, page_url: str) -> DataFrame:
    """Votes from checked latest fetches: one per aligned post of an
    accepted page, with its global listing position as id. ``checked`` is
    read twice (offsets and posts), so pass a written or checkpointed table."""
    accepted = with_page_offsets(checked.where(F.col("accepted")))
    posts = align(accepted, with_ids=True)
    return to_votes(posts, page_url)


def rejected_pages(checked: DataFrame) -> DataFrame:
    """(page_no, page_id, status, reason) of the pages that give no votes."""
    return checked.where(~F.col("accepted")).select("page_no", "page_id", "status", "reason")


def listing_gaps(checked: DataFrame) -> DataFrame:
    """(first_page, last_page, pages, rejected): the longest runs of page
    numbers that gave no votes, because they were never fetched or their kept
    fetch was rejected, up to the greatest number fetched.

    Every accepted page starts the run of numbers after it. Rejected pages find
    their run by a running count of accepted ones, so no task sees all pages.
    """
    numbered = checked.where(F.col("page_no") >= 1).select("page_no", F.col("accepted").cast("long").alias("_ok"))
    last = numbered.agg(F.max("page_no")).first()[0] or 0
    placed = running_total(numbered, [F.col("page_no")], "_ok", "run")
    runs = placed.groupBy("run").agg(F.max(F.when(F.col("_ok") == 1, F.col("page_no"))).alias("after"),
                                     F.count(F.when(F.col("_ok") == 0, 1)).alias("rejected"))
    # Run 0 stands before the first accepted page, also if nothing was fetched there.
    spark = checked.sparkSession
    start = spark.createDataFrame([(0, 0, 0)], "run long, after int, rejected long")
    runs = runs.unionByName(start).groupBy("run").agg(
        F.coalesce(F.max("after"), F.lit(0)).alias("after"), F.sum("rejected").alias("rejected"))
    following = runs.select((F.col("run") - 1).alias("run"), (F.col("after") - 1).alias("before"))
    found = runs.join(following, "run", "left").select(
        (F.col("after") + 1).alias("first_page"), F.coalesce("before", F.lit(last)).cast("int").alias("last_page"), "rejected")
    return found.where("first_page <= last_page").select(
        "first_page", "last_page", (F.col("last_page") - F.col("first_page") + 1).cast("long").alias("pages"), "rejected")
