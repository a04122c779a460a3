"""From captured post records to vote rows.

Everything here is a projection of the post row with native expressions, so
it runs in whole-stage code generation next to the scan; only
``posts_to_votes`` shuffles, to keep one vote per capture id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.functions import text as tx
from polltally.schemas import VOTE_COLUMNS


def split_trim_lines(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", tx.split_trim_lines("text").alias("lines"))


def drop_blank_lines(posts: DataFrame) -> DataFrame:
    lines = tx.drop_blank_lines("text")
    return posts.select("post_id", lines.alias("lines"),
                        F.when(F.col("text").isNotNull(), F.size(lines)).alias("n_lines"))


def drop_link_lines(posts: DataFrame, page_url: str) -> DataFrame:
    return posts.select(
        "post_id", tx.drop_link_lines("text", page_url).alias("lines"),
        F.when(F.col("text").isNotNull(), tx.count_link_lines("text", page_url)).alias("dropped"))


def encode_lines(posts: DataFrame, page_url: str) -> DataFrame:
    return posts.select("post_id", tx.encode_comment_lines("text", page_url).alias("encoded"))


def extract_choice(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", tx.extract_choice("text").alias("fund"))


def extract_comment(posts: DataFrame, page_url: str) -> DataFrame:
    return posts.select("post_id", tx.extract_comment("text", page_url).alias("comment"))


def complete_authors(posts: DataFrame) -> DataFrame:
    name, handle = tx.complete_author("name", "twitter_id")
    return posts.select("post_id", name.alias("name"), handle.alias("twitter_id"))


def candidate_keys(votes: DataFrame) -> DataFrame:
    return votes.select("id", "fund", tx.candidate_key("fund").alias("key"))


def decode_lines(votes: DataFrame) -> DataFrame:
    return votes.select("id", tx.decode_lines("comment").alias("text"))


def line_count(votes: DataFrame) -> DataFrame:
    return votes.select("id", tx.line_count("comment").alias("n"))


def vote_fields(posts: DataFrame, page_url: str, keep: list[str] | tuple[str, ...] = (),
                time_col: str = "tweet_at") -> DataFrame:
    """``keep`` columns plus (ticker, twitter_id, name, fund, comment,
    tweet_at) from post rows with columns (text, name, twitter_id,
    ``time_col``): the choice, comment, key and author rules."""
    fund = tx.extract_choice("text")
    name, handle = tx.complete_author("name", "twitter_id")
    return (posts
            .select(*keep, fund.alias("fund"), tx.extract_comment("text", page_url).alias("comment"),
                    handle.alias("twitter_id"), name.alias("name"), F.col(time_col).alias("tweet_at"))
            .withColumn("ticker", tx.candidate_key("fund"))
            .select(*keep, *[c for c in VOTE_COLUMNS if c != "id"]))


def to_votes(posts: DataFrame, page_url: str, id_col: str = "id", time_col: str = "tweet_at") -> DataFrame:
    """Apply the choice, comment, key and author rules to post rows with
    columns (``id_col``, text, name, twitter_id, ``time_col``)."""
    with_id = posts.withColumn("__vote_id", F.col(id_col).cast("long"))
    fields = vote_fields(with_id, page_url, keep=["__vote_id"], time_col=time_col)
    return fields.withColumnRenamed("__vote_id", "id").select(*VOTE_COLUMNS)


def posts_to_votes(posts: DataFrame, page_url: str) -> DataFrame:
    """One vote per distinct post_id; exact repeat captures count once.

    Repeats are equal in every column, so any row of a post_id will do;
    ``dropDuplicates`` keeps one per id with a partial aggregation before
    the shuffle.
    """
    distinct = posts.dropDuplicates(["post_id"])
    return to_votes(distinct, page_url, id_col="post_id")
