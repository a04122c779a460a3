"""Text rules for posts, written as native Column expressions.

All of them run inside the JVM as higher-order functions over the lines of a
post, so no Python worker sees the rows.

Post layout: a marker line holding the medal, the choice line right after it,
a reason line opened by an arrow, more reason lines, and a line with the
campaign URL. Stored comments join their lines with the literal six-character
token ``%0D%0A``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The medal that precedes the choice line (U+1F947).
MEDAL = "\U0001F947"
# The arrow that opens the reason (U+2192).
ARROW = "→"
# Separator of comment lines in the stored comment.
LINE_TOKEN = "%0D%0A"

# Both ends of a string made of Unicode White_Space characters (TAB, CR,
# U+00A0, U+3000 and the rest of that property); Spark's trim only strips
# ASCII spaces.
_EDGE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: Column | str) -> Column:
    """Strip Unicode White_Space from both ends; inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def split_lines(text: Column | str) -> Column:
    """Split on LF only, keeping empty lines (k LFs give k + 1 lines).
    A CR before the LF stays in its line."""
    return F.split(_col(text), "\n", -1)


def split_trim_lines(text: Column | str) -> Column:
    """Lines of the text, each trimmed of Unicode White_Space. Null gives null."""
    return F.transform(split_lines(text), trim_white_space)


def drop_blank_lines(text: Column | str) -> Column:
    """The trimmed lines that are not empty, in order."""
    return F.filter(split_trim_lines(text), lambda line: line != "")


def drop_link_lines(text: Column | str, page_url: str) -> Column:
    """The non-empty trimmed lines that do not mention the campaign URL."""
    _check_url(page_url)
    return F.filter(drop_blank_lines(text), lambda line: ~_contains(line, page_url))


def count_link_lines(text: Column | str, page_url: str) -> Column:
    """How many non-empty trimmed lines mention the campaign URL."""
    _check_url(page_url)
    return F.size(F.filter(drop_blank_lines(text), lambda line: _contains(line, page_url)))


def encode_lines(lines: Column | str) -> Column:
    """Join lines with the literal token; no lines give ''."""
    return F.array_join(_col(lines), LINE_TOKEN)


def encode_comment_lines(text: Column | str, page_url: str) -> Column:
    """The stored form of a post's reason lines without the arrow rules:
    non-empty trimmed lines without the campaign URL, joined by the token."""
    return encode_lines(drop_link_lines(text, page_url))


def decode_lines(comment: Column | str) -> Column:
    """Replace each literal token by one LF. A bare ``%`` and other percent
    sequences stay: this is not URL decoding."""
    return F.replace(_col(comment), F.lit(LINE_TOKEN), F.lit("\n"))


def line_count(comment: Column | str) -> Column:
    """Display lines of a stored comment: tokens plus one ('' counts 1)."""
    c = _col(comment)
    tokens = (F.length(c) - F.length(F.replace(c, F.lit(LINE_TOKEN), F.lit("")))) / len(LINE_TOKEN)
    return (tokens + 1).cast("int")


def candidate_key(fund: Column | str) -> Column:
    """Text before the first U+0020, or all of it. A leading space gives ''.
    Only U+0020 splits; no trimming or case folding."""
    return F.substring_index(_col(fund), " ", 1)


def extract_choice(text: Column | str, marker: str = MEDAL) -> Column:
    """The raw line after the first marker line whose next line is not ''.

    If the line after a marker is '' or missing the search goes on at later
    marker lines, never at later plain lines. The choice keeps its edge
    spaces and a trailing CR. No marker gives ''. Null text counts as ''.
    """
    lines = split_lines(F.coalesce(_col(text), F.lit("")))
    picks = F.transform(
        lines,
        lambda line, i: F.when(
            (line != "") & _contains(line, marker) & (F.get(lines, i + 1) != ""),
            F.get(lines, i + 1),
        ),
    )
    return F.coalesce(F.get(F.filter(picks, lambda p: p.isNotNull()), 0), F.lit(""))


def extract_comment(text: Column | str, page_url: str, arrow: str = ARROW) -> Column:
    """The reason of a post, folded over its trimmed lines.

    A line with an arrow opens the reason; if the text between its first and
    second arrow is not '' and the line lacks the campaign URL, that text
    replaces the reason. Once open, a later non-empty line without an arrow
    and without the URL is appended after the token. URL lines never close
    the reason. Null text counts as ''.
    """
    _check_url(page_url)
    lines = drop_blank_lines(F.coalesce(_col(text), F.lit("")))
    start = F.struct(F.lit(False).alias("open"), F.lit("").alias("comment"))

    def step(acc: Column, line: Column) -> Column:
        has_arrow = _contains(line, arrow)
        has_url = _contains(line, page_url)
        segment = F.split_part(line, F.lit(arrow), F.lit(2))
        comment = (
            F.when(has_arrow, F.when((segment != "") & ~has_url, segment).otherwise(acc["comment"]))
            .when(acc["open"] & ~has_url,
                  F.when(acc["comment"] == "", line).otherwise(F.concat(acc["comment"], F.lit(LINE_TOKEN), line)))
            .otherwise(acc["comment"])
        )
        return F.struct((acc["open"] | has_arrow).alias("open"), comment.alias("comment"))

    return F.aggregate(lines, start, step, lambda acc: acc["comment"])


def complete_author(name: Column | str, handle: Column | str) -> tuple[Column, Column]:
    """Keep name and handle only when both are non-empty; else both ''."""
    n, h = _col(name), _col(handle)
    both = n.isNotNull() & (n != "") & h.isNotNull() & (h != "")
    return F.when(both, n).otherwise(F.lit("")), F.when(both, h).otherwise(F.lit(""))


def strict_time(tweet_at: Column | str) -> Column:
    """The post time read exactly as ``yyyy-MM-dd HH:mm:ss`` in UTC, or null
    when the text has another layout, padding, a zone or no real date."""
    t = _col(tweet_at)
    layout_ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(layout_ok, parsed)


def _contains(c: Column, needle: str) -> Column:
    return F.instr(c, needle) > 0


def _check_url(page_url: str) -> None:
    if not page_url:
        raise ValueError("the campaign URL must not be empty: it would match every line")
