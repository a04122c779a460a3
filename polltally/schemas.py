"""Fixed schemas of the stored and fetched tables.

Every reader passes one of these explicitly: inferring types would turn an
all-digit candidate key such as ``007`` into the number 7.
"""

from pyspark.sql import types as T

VOTES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("ticker", T.StringType()),
    T.StructField("twitter_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fund", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("tweet_at", T.StringType()),
])

CANDIDATES = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("name", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("twitter_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tweet_at", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

POLL_CONFIG = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("listing_url", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("report_name", T.StringType()),
    T.StructField("opens_at", T.TimestampType()),
    T.StructField("closes_at", T.TimestampType()),
])

AUTHOR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("twitter_id", T.StringType()),
])

# Output of the HTML pass: the three element lists of one page.
PAGE_ELEMENTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("bodies", T.ArrayType(T.StringType())),
    T.StructField("authors", T.ArrayType(AUTHOR)),
    T.StructField("times", T.ArrayType(T.StringType())),
])

BY_NAME = {
    "votes": VOTES,
    "candidates": CANDIDATES,
    "posts": POSTS,
    "listing_pages": LISTING_PAGES,
    "poll_config": POLL_CONFIG,
}

VOTE_COLUMNS = [f.name for f in VOTES.fields]
