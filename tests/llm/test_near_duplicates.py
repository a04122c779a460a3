"""Groups of similar documents against comparing every pair."""

from __future__ import annotations

import random
import re

import pytest

from polltally.llm import near_duplicates
from polltally.llm.components import components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(nodes, links):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("region_rows", "part_rows"), [(2048, 1024), (40, 7)])
def test_matches_all_pairs(spark, region_rows, part_rows):
    rng = random.Random(9)
    prose = lambda n: [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(n)]
    docs = []
    for _ in range(12):
        base = prose(rng.choice([5, 9, 60, 200]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice("XYZ")
            docs.append(" ".join(copy))
    docs += [None, "", " \n", "one two", "One  two", "one two three", docs[0], docs[0].upper(), "wörd " * 5, "wörd " * 50]
    rows = [(7 * i % 1009, t, "x") for i, t in enumerate(docs)] + [(3, docs[5], "x")]
    sets = [(i, shingle_set(t)) for i, t, _ in rows]
    links = [(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    want = grouped([i for i, _ in sets], links)
    table = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = near_duplicates.group_near_duplicates(table, region_rows=region_rows, part_rows=part_rows).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), want[i]) for i, s in sets)


@pytest.mark.parametrize("name", [575, 866])
def test_links_a_pair_whose_signatures_differ_more_than_its_sets(spark, name):
    one = [f"{name}w{i}" for i in range(102)]
    other = one[:88] + [f"{name}v{i}" for i in range(14)]
    a, b = (shingle_set(" ".join(x)) for x in (one, other))
    assert 100 * len(a & b) == 75 * len(a | b)
    table = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.group_near_duplicates(table).collect()} == {1}


def test_rows_without_a_key_leave_other_links_alone(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (5, text), (9, text), (None, text), (7, text + " end"), (None, None)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 0), (5, 5), (7, 5), (9, 5)]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(none).collect() == []


def test_components(spark):
    rng = random.Random(10)
    links = [(i, i + 1) for i in range(60)] + [(100, 100)] + [(200, n) for n in range(201, 260)]
    links += [(300 + rng.randrange(80), 300 + rng.randrange(80)) for _ in range(50)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links if link[0] != link[1] for n in link}
    assert got == grouped(nodes, [x for x in links if x[0] != x[1]])
