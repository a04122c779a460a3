"""Groups of accounts that give identical reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.operators.graph import components


def voter_rings(votes: DataFrame, min_chars: int = 15) -> DataFrame:
    """(ring, twitter_id, authors, votes): authors tied together, directly or
    through others, by equal comments of at least ``min_chars`` characters.

    ``ring`` is the lowest vote id of the ring's authors. Each author of a comment
    is linked to its first one only, so a comment that very many share gives as
    many links as it has authors.
    """
    known = votes.where(F.col("twitter_id").isNotNull() & (F.col("twitter_id") != ""))
    said = known.where(F.char_length("comment") >= min_chars).select(F.sha2("comment", 256).alias("reason"), "twitter_id").distinct()
    firsts = said.groupBy("reason").agg(F.min("twitter_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = said.join(firsts, "reason").select(F.col("twitter_id").alias("a"), F.col("first").alias("b"))
    authors = known.groupBy("twitter_id").agg(F.count("*").alias("votes"), F.min("id").alias("first_id"))
    members = components(links).join(authors, F.col("node") == F.col("twitter_id"))
    rings = members.groupBy("component").agg(F.min("first_id").alias("ring"), F.count("*").alias("authors"))
    return members.join(rings, "component").select("ring", "twitter_id", "authors", "votes")
