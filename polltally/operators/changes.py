"""What differs between two versions of the vote table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.schemas import VOTE_COLUMNS


def vote_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, change, fields, ...): one row for each vote that was 'added',
    'removed' or 'changed', with its new values, or the old ones if it is gone.

    Votes are matched by id. ``fields`` names the columns that differ, in table
    order, and is empty unless changed. Values compare exactly; nulls are equal.
    """
    content = [c for c in VOTE_COLUMNS if c != "id"]
    side = lambda df, name: df.select("id", F.struct(*content).alias(name))
    both = side(old, "old").join(side(new, "new"), "id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in content]
    fields = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    rows = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), fields.alias("fields"), F.coalesce("new", "old").alias("vote"))
    return rows.select("id", "change", "fields", *[F.col("vote")[c].alias(c) for c in content])


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer version of ``old``, from what ``vote_changes`` found."""
    kept = old.join(changes.select("id"), "id", "left_anti").select(*VOTE_COLUMNS)
    return kept.unionByName(changes.where("change <> 'removed'").select(*VOTE_COLUMNS))
