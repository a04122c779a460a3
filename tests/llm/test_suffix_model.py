"""Text probabilities: exact word frequencies, distributions that add up to
one, and a gain over word frequency on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from polltally.llm import words
from polltally.llm.suffix_model import END, _code, _full, _Places, _thin, learn, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def prose(rng, n):
    """Invented texts in which the last two words decide on the next one."""
    follow = {"red": ["Fox", "hen"], "fox": ["runs", "sleeps"], "hen": ["lays"], "runs": ["and"], "sleeps": ["and"],
              "lays": ["and"], "and": ["red", "été", "red"], "été": ["red"]}
    out = ["red"]
    for _ in range(n):
        last = out[-1].lower()
        out.append("far" if out[-2:] == ["and", "red"] and rng.random() < 0.8 else rng.choice(follow.get(last, ["red", "and"])))
    return " ".join(out + [f"rare{rng.randrange(10**6)}"] * (rng.random() < 0.3))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(0, 80)) for _ in range(400)] + [None, "", " ", "unseen words", "w" * 300_000]
    return [*enumerate(texts), (5, texts[5])]


def test_frequencies_and_gain(spark, rows):
    table = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    model = learn(table.where("doc_id % 5 > 0"))
    count = Counter(w for i, t in rows if i % 5 for w in tokens(t))
    total = sum(count.values())
    assert model.tokens == total
    got = score_texts(table, model).collect()
    assert len(got) == len(rows)
    text, gain = dict(rows), []
    for r in got:
        own = tokens(text[r.doc_id])
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in count for w in own))
        assert r.base_score == pytest.approx(base)
        if r.doc_id % 5 == 0:
            gain.append(r.score - r.base_score)
    assert sum(gain) > 1000


@cache
def hashed(word):
    return int(words.hashes(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word.encode())]))[0]) if word else int(END)


@cache
def joined(sequence):
    """Code of a sequence of word codes."""
    if len(sequence) == 1:
        return sequence[0]
    return int(_code(*(np.array([joined(x)], np.uint64) for x in (sequence[:-1], sequence[1:])))[0])


def test_probabilities_add_up_and_make_the_score(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn(table, keep_tree=True)
    unsigned = lambda x: x % 2**64
    rest = {unsigned(r.code): r.rest for r in model.contexts.collect()}
    logs = {unsigned(r.code): r.log for r in model.entries.collect()}
    count = Counter(hashed(w) for _, t in rows for w in tokens(t))
    base = lambda w: math.log10((count[w] + 0.1) / model.scale)

    def log(context, word):
        if not context:
            return base(word)
        if joined(context) not in rest:
            return log(context[1:], word)
        own = logs.get(joined((*context, word)))
        return rest[joined(context)] + log(context[1:], word) if own is None else own

    seen = {(hashed(None),)}
    for _, t in rows:
        codes = [hashed(w) for w in [None, *tokens(t)]][:-1]
        seen.update(tuple(codes[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(codes) - n + 1))
    contexts = [c for c in seen if joined(c) in rest]
    assert len(contexts) > 10 and (hashed("and"), hashed("red")) in contexts and all(c[1:] in contexts for c in contexts if len(c) > 1)
    for context in contexts:
        assert sum(10 ** log(context, w) for w in [*count, 0]) == pytest.approx(1)

    text = dict(rows)
    for pack_bytes in (100, 1 << 23):
        for r in score_texts(table, model, pack_bytes=pack_bytes).collect():
            codes = [hashed(None), *(hashed(w) for w in tokens(text[r.doc_id]))]
            assert r.score == pytest.approx(sum(log(tuple(codes[max(0, i - 4):i]), codes[i]) for i in range(1, len(codes))))


def test_contexts_stay_known_in_a_large_corpus(spark):
    rng = np.random.default_rng(13)
    filler = [" ".join(f"w{i}" for i in rng.integers(0, 500, 100_000)) for _ in range(12)]
    texts = filler + ["alpha beta", "gamma delta"] * 60
    model = learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    likely, other = score_texts(spark.createDataFrame([(1, "alpha beta"), (2, "alpha delta")], "id long, text string"), model).orderBy("id").collect()
    assert likely.base_score == pytest.approx(other.base_score) and likely.score - other.score > 2


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = score_texts(docs, learn(docs.limit(0))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known) for r in got] == [(3, 0), (1, 0)] and got[1].score == pytest.approx(0)
    assert score_texts(docs.limit(0), learn(docs)).collect() == []


def test_places_and_thin_codes():
    rng = np.random.default_rng(14)
    last = 2**64 - 1
    for table in ([], [last], [0, 5, last], rng.integers(0, last, 5_000, np.uint64, endpoint=True), np.arange(3_000)):
        table = np.unique(np.array(table, np.uint64))
        assert _full(pa.scalar(_thin(table))).tolist() == table.tolist()
        wanted = np.concatenate([table, table + np.uint64(1), np.array([0, 7, last], np.uint64)])
        at, found = _Places(table).find(wanted)
        assert found.tolist() == np.isin(wanted, table).tolist() and (table[at[found]] == wanted[found]).all()
