"""Find credentials and random-looking strings in documents.

Three rules find credentials by their form: a password, token or key that is
assigned, an access key id, and a long hexadecimal string. Two character
Markov models find the rest: one of random strings and one of ordinary words
and identifiers. A long run of key characters counts as a secret when the
first model explains it far better than the second.

Everything runs as DataFrame expressions. Spark gives the text of all matches
of a pattern but not their places; the pieces between the matches give those.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Order of the kinds where two spans start together.
KINDS = ("assign", "access", "hex", "random")

KEY_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"
_STATES = len(KEY_CHARACTERS) + 1
#: Shortest run that the models judge, and shortest word they learn from.
RUN_LENGTH = 20
WORD_LENGTH = 6
#: Natural logarithm of how many times likelier a random string must be.
LEAST_RATIO = 12.0
#: Documents, about, whose words the model of ordinary strings learns from.
SAMPLE_TEXTS = 4_000


def _characters(value: Column) -> Column:
    """All characters, taken apart in one walk however long the string is."""
    return F.filter(F.split(value, ""), lambda c: c != "")


@dataclass(frozen=True)
class RandomStrings:
    """Log-likelihood ratio of each step from one character to the next;
    state 0 is the start of a string."""

    ratios: tuple[float, ...]

    def of(self, value: Column) -> Column:
        """Sum of the ratios along a string of key characters."""
        table = F.lit(list(self.ratios))
        states = F.transform(_characters(value), lambda c: F.instr(F.lit(KEY_CHARACTERS), c))
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("state"))
        return F.aggregate(states, start, lambda acc, state: F.struct(
            (acc["sum"] + F.get(table, acc["state"] * _STATES + state)).alias("sum"),
            state.alias("state")), lambda acc: acc["sum"])


def train(samples: DataFrame, value: str = "value", secret: str = "secret") -> RandomStrings:
    """Learn from strings labelled as secret (true) or ordinary (false).

    Null strings or labels are left out. Steps that were never seen count half,
    so without samples of a label its model is uniform.
    """
    text = F.regexp_replace(F.col(value), r"[^A-Za-z0-9+/_=-]", "")
    known = samples.where(F.col(secret).isNotNull()).select(text.alias("v"), F.col(secret).alias("s")).where("v != ''")
    known = known.select("s", _characters(F.col("v")).alias("v"))
    steps = F.zip_with(F.concat(F.array(F.lit("")), F.slice("v", 1, F.size("v") - 1)), "v", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    # At most one row for each label and pair of key characters.
    counts = known.select("s", F.explode(steps).alias("p")).groupBy("s", "p.a", "p.b").count().collect()
    state = {c: i + 1 for i, c in enumerate(KEY_CHARACTERS)} | {"": 0}
    seen = {s: [0.5] * _STATES ** 2 for s in (True, False)}
    for r in counts:
        seen[r.s][state[r.a] * _STATES + state[r.b]] += r["count"]
    logs = {}
    for s, table in seen.items():
        totals = [math.log(sum(table[i * _STATES + 1:(i + 1) * _STATES])) for i in range(_STATES)]
        logs[s] = [math.log(n) - totals[i // _STATES] for i, n in enumerate(table)]
    return RandomStrings(tuple(a - b for a, b in zip(logs[True], logs[False], strict=True)))


def labelled_strings(documents: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """(value, secret) samples from the documents themselves: what the three
    rules find is secret, and all other words are ordinary that are too short
    for the models to judge; longer ones may be secrets without a label.

    The secrets come from all documents. The words come from about
    ``sample_texts`` distinct texts, chosen by their hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bodies = documents.select(body.alias("t"))
    found = F.concat(F.regexp_extract_all("t", F.lit(ASSIGNED), F.lit(2)), F.regexp_extract_all("t", F.lit(ACCESS), F.lit(0)),
                     F.regexp_extract_all("t", F.lit(HEX), F.lit(0)))
    secrets = bodies.select(F.explode(F.array_distinct(found)).alias("value")).where(
        F.char_length("value") >= RUN_LENGTH - 4).distinct()
    every = max(1, documents.count() // sample_texts)
    rest = F.col("t")
    for pattern in (ASSIGNED, ACCESS, HEX):
        rest = F.regexp_replace(rest, F.lit(pattern), F.lit(" "))
    words = (bodies.where(F.pmod(F.xxhash64("t"), F.lit(every)) == 0).distinct()
             .select(F.explode(F.regexp_extract_all(rest, F.lit(_RUN % WORD_LENGTH), F.lit(0))).alias("value"))
             .where(F.char_length("value") < RUN_LENGTH))
    return secrets.withColumn("secret", F.lit(True)).unionByName(words.withColumn("secret", F.lit(False)))


def _places(body: Column, matches: Column, pattern: str, kind: str) -> Column:
    """Spans of the matches: (start, rank of the kind, end, text)."""
    gaps = F.split(body, pattern, -1)
    none = F.lit(None).cast("array<struct<start: int, rank: int, past: int, text: string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array()).alias("spans"))

    def add(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.char_length(pair["gap"])
        past = first + F.char_length(pair["match"])
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), past.alias("past"),
                        pair["match"].alias("text"))
        return F.struct(past.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda acc: acc["spans"])).otherwise(
        F.coalesce(none, F.array()))


def find_secrets(documents: DataFrame, model: RandomStrings, text: str = "text", least_ratio: float = LEAST_RATIO,
                 out: str = "secrets") -> DataFrame:
    """Add ``out``: the secrets of the whole text as an array of
    (``kind``, ``start``, ``past``) in order of start, then kind.

    Positions count characters (code points) from 0; ``past`` is the first
    after the span. Spans of one kind never overlap. A run that the model adds
    (kind ``random``) overlaps no other span. A null or empty text has none.
    All rows and columns stay; a column named ``out`` is replaced.
    """
    body, run = "__body", _RUN % RUN_LENGTH
    patterns = dict(zip(KINDS, (ASSIGNED, ACCESS, HEX, run), strict=True))
    df = documents.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumns({f"__{k}": F.regexp_extract_all(body, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    df = df.withColumns({f"__{k}": _places(F.col(body), F.col(f"__{k}"), p, k) for k, p in patterns.items()})
    long_enough = lambda s: F.char_length(F.regexp_extract(s["text"], ASSIGNED, 2)) >= ASSIGNED_LENGTH
    df = df.withColumn("__base", F.concat(F.filter("__assign", long_enough), "__access", "__hex"))
    apart = lambda s: ~F.exists("__base", lambda b: (b["start"] < s["past"]) & (s["start"] < b["past"]))
    added = F.filter(F.filter("__random", apart), lambda s: model.of(s["text"]) >= least_ratio)
    name = lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), s["start"], s["past"])
    return (df.withColumn(out, F.transform(F.array_sort(F.concat("__base", added)), name))
            .drop(body, "__base", *[f"__{k}" for k in KINDS]))
