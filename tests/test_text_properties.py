"""Random post texts: the native choice, comment and key expressions agree
with a direct line-by-line reading of the rules, and the load laws hold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from polltally.functions import text as tx

URL = "https://vote.example/p"
MEDAL = "\U0001F947"
ARROW = "→"
TOKEN = "%0D%0A"
# Unicode White_Space code points, the set trimmed from line ends.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

PIECES = ["K1", "ab", "007", " ", "  ", "\t", "\r", "\u3000", "\xa0", "\u2009", "\x1c", MEDAL, ARROW, URL, "x→y", "100%",
          TOKEN, "😀", "Fund Co", ""]


def trim(s: str) -> str:
    return s.strip(WHITE_SPACE)


def choice(text):
    lines = (text or "").split("\n")
    for i, line in enumerate(lines):
        if line != "" and MEDAL in line and i + 1 < len(lines) and lines[i + 1] != "":
            return lines[i + 1]
    return ""


def comment(text, url=URL):
    opened, out = False, ""
    for raw in (text or "").split("\n"):
        if raw == "":
            continue
        t = trim(raw)
        if ARROW in t:
            opened = True
            segment = t.split(ARROW)[1]
            if segment != "" and url not in t:
                out = segment
        elif opened and t != "" and url not in t:
            out = t if out == "" else out + TOKEN + t
    return out


def key(fund):
    return None if fund is None else fund.split(" ")[0]


line = st.lists(st.sampled_from(PIECES), max_size=5).map("".join)
texts = st.one_of(st.none(), st.lists(line, max_size=8).map("\n".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=1, max_size=40))
def test_rules_match_direct_reading(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "post_id long, text string")
    fund = tx.extract_choice("text")
    rows = df.select("post_id", fund.alias("fund"), tx.candidate_key(fund).alias("ticker"),
                     tx.extract_comment("text", URL).alias("comment"),
                     tx.split_trim_lines("text").alias("lines")).collect()
    for row in rows:
        text = batch[row.post_id]
        assert row.fund == choice(text)
        assert row.ticker == key(choice(text))
        assert row.comment == comment(text)
        assert row.lines == (None if text is None else [trim(x) for x in text.split("\n")])
        assert row.fund.startswith(row.ticker)
