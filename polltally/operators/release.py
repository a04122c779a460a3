"""Votes as open data that does not show who cast them."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polltally.functions.text import strict_time

RELEASE = T.StructType([
    T.StructField("voter", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fund", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("day", T.DateType()),
])

_HANDLE = "@[A-Za-z0-9_]+"


def anonymous_votes(votes: DataFrame, secret: str | None = None) -> DataFrame:
    """(voter, ticker, fund, comment, day): one row for each vote, in an order
    that only the secret explains.

    ``voter`` is a keyed digest of the handle: an author keeps it as long as the
    secret stays, and it cannot be found by trying handles without the secret.
    Without a ``secret`` a new one is made, which nobody keeps. Handles within
    texts become a bare @. Of the time only the UTC day is left, where it is
    readable.
    """
    key = hashlib.sha256((secret or secrets.token_hex(32)).encode()).hexdigest()
    keyed = lambda use, value: F.sha2(F.concat(F.lit(f"{key}:{use}:"), value).cast("binary"), 256)
    masked = lambda c: F.regexp_replace(c, _HANDLE, "@").alias(c)
    day = F.when(strict_time("tweet_at").isNotNull(), F.to_date(F.substring("tweet_at", 1, 10)))
    return votes.select(
        F.when(F.col("twitter_id") != "", keyed("voter", F.col("twitter_id"))).alias("voter"),
        masked("ticker"), masked("fund"), masked("comment"), day.alias("day"),
        keyed("place", F.col("id").cast("string")).alias("_place")).orderBy("_place").drop("_place")
