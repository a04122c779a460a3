"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places, and its middle is moved to the end behind
markers. Cuts fall between units of the text, as a pattern defines them, so no
word is torn. The number of units gives the places, and a pattern made for the
row takes prefix, middle and suffix apart in a single match. Its counted groups
are possessive: they never give a unit back, so a match takes one walk over the
text however long it is.

The draws are digests of the row's key. A rerun, or another number of executors,
gives the same texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of ASCII letters, and every other character on its own.
UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those left as they are; of 100 others, those that start with the suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20


def _draw(key: Column, seed: int, number: int) -> Column:
    """The ``number``-th of eight 32-bit draws of a row."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def move_middles(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, unit: str = UNIT) -> DataFrame:
    """Add ``infilling``, a struct, to every row; all other columns stay.

    Its fields: ``units``, the number of units; ``form``; ``output``, the
    rearranged text; ``prefix_chars`` and ``middle_chars``, in code points, null
    if plain. Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) and ``plain``: the text itself, which a share of the rows
    keeps, and every text that is empty or holds a marker. A null text counts as
    empty, a null key as an empty one. Rows of equal key and text get equal
    results. ``unit`` must match at every place of a text.
    """
    own = documents.columns
    plain, spm = F.col("__form") == "plain", F.col("__form") == "spm"
    rows = documents.select(F.struct("*").alias("__row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text"),
                            *[_draw(F.col(key), seed, i).alias(f"__{i}") for i in range(4)])
    rows = rows.withColumn("__units", F.regexp_count("__text", F.lit(unit)).cast("bigint"))
    marked = F.greatest(*[F.contains("__text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    rows = rows.withColumn("__form", F.when((F.col("__text") == "") | marked | (F.col("__2") % 100 >= 100 - PLAIN_SHARE), "plain")
                           .when(F.col("__3") % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm"))
    cuts = [F.col(f"__{i}") % (F.col("__units") + 1) for i in (0, 1)]
    first, middle = F.least(*cuts), F.greatest(*cuts) - F.least(*cuts)
    pattern = F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), first, F.lit(rf"}}+)((?:{unit}){{"), middle, F.lit(r"}+)(.*)\z"))
    order = F.when(spm, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    rows = rows.withColumn("__output", F.when(plain, F.col("__text")).otherwise(F.regexp_replace("__text", pattern, order)))
    at = {m: F.instr("__output", m) for m in (PREFIX, SUFFIX, MIDDLE)}
    prefix = F.when(~plain, F.when(spm, at[MIDDLE]).otherwise(at[SUFFIX]) - at[PREFIX] - len(PREFIX))
    return rows.select(*[F.col("__row")[c].alias(c) for c in own if c != "infilling"], F.struct(
        F.col("__units").alias("units"), F.col("__form").alias("form"), F.col("__output").alias("output"),
        prefix.cast("bigint").alias("prefix_chars"),
        F.when(~plain, F.char_length("__output") - at[MIDDLE] - len(MIDDLE) + 1).cast("bigint").alias("middle_chars")).alias("infilling"))


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of this form was made from."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
