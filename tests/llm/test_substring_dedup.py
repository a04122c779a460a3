"""Removed bytes against looking at every string of every document."""

from __future__ import annotations

import random

import numpy as np
import pytest

from polltally.llm.substring_dedup import LENGTH, Suffixes, _anchors, _repeated_strings, remove_repeated_strings


def expected(rows):
    first, out = {}, []
    for key, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            part = raw[i:i + LENGTH]
            first[part] = min(first.get(part, key), key)
    for key, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i:i + LENGTH]] < key:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, bytes(b for b, g in zip(raw, gone, strict=True) if not g), sum(gone), runs))
    return sorted(out)


@pytest.mark.parametrize("task_bytes", [3_000, 1 << 24])
def test_matches_every_string(spark, task_bytes):
    rng = random.Random(14)
    prose = lambda n: "".join(rng.choice(["ab", "é", "the ", "x", "\n", "Wort "]) for _ in range(n))
    shared = [prose(60) for _ in range(6)]
    rows = []
    for i in range(90):
        text = prose(rng.choice([0, 5, 40, 120]))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            lo = rng.randrange(len(part) // 2)
            text += part[lo:lo + rng.choice([30, 49, 50, 51, 70, 200])] + prose(rng.choice([0, 1, 9]))
        rows.append((97 * i % 1009, text))
    rows += [(2000 + i, shared[0]) for i in range(30)] + [(3000, "a" * 200), (3001, "a" * 300), (3002, "ab" * 90)]
    rows += [(1, None), (2, ""), rows[4], rows[4], (rows[5][0], rows[6][1]), (4000, "q" * 49), (4001, "q" * 49), (4002, "z" * 60 + "q" * 50)]
    table = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, kept string")
    got = sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_strings(table, task_bytes=task_bytes).collect())
    assert got == expected(rows)


def test_rows_without_a_key_stay_and_remove_nothing(spark):
    shared = "".join(chr(97 + i * i % 23) for i in range(80))
    rows = [(i, f"{i} {shared}") for i in range(1, 9)]
    table = spark.createDataFrame([*rows, (None, shared), (None, None)], "doc_id long, text string")
    for task_bytes in (200, 1 << 24):
        got = [(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_strings(table, task_bytes=task_bytes).collect()]
        assert sorted(x for x in got if x[0] is not None) == expected(rows)
        assert sorted(x[1:] for x in got if x[0] is None) == [(b"", 0, 0), (shared.encode(), 0, 0)]


def test_no_rows(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_sort():
    rng = np.random.default_rng(15)
    sizes = rng.integers(LENGTH, LENGTH + 27, 60)
    text = rng.integers(97, 99, sizes.sum()).astype(np.uint8)
    begins = np.cumsum(sizes) - sizes
    text[begins[30]:begins[30] + LENGTH] = text[begins[2]:begins[2] + LENGTH]
    group = np.repeat([0, 1, 5], [37, 1, 22])
    order = Suffixes(text, begins, sizes).sort(begins, group)
    part = [text[b:b + LENGTH].tobytes() for b in begins]
    assert order.tolist() == sorted(range(60), key=lambda i: (group[i], part[i], i))


def test_strings_without_a_twin_are_not_sorted(monkeypatch):
    """A common anchor with other text around it in each document, but for two."""
    rng = np.random.default_rng(17)
    n, count = 2_000, 20
    text = rng.integers(97, 123, (n, count + LENGTH - 1)).astype(np.uint8)
    text[:, 22:46] = text[0, 22:46]
    text[7, :60] = text[1_500, :60]
    sorted_, sort = [], Suffixes.sort
    monkeypatch.setattr(Suffixes, "sort", lambda self, at, group: sorted_.append(len(at)) or sort(self, at, group))
    found = _repeated_strings(np.zeros(n, np.uint32), np.arange(n), np.full(n, 22), np.full(n, count), text.ravel())
    assert [x.tolist() for x in found] == [[1_500], [0], [11]]
    assert 22 <= sorted_[0] < n * count // 2


def test_strings_keep_their_anchors_when_a_text_is_taken_in_stretches():
    rng = np.random.default_rng(16)
    data = rng.integers(97, 100, 3_000).astype(np.uint8)
    offsets = np.array([0, 0, 30, 80, 2_500, 2_549, 3_000])

    def by_string(stretch):
        found = zip(*_anchors(data, offsets, stretch), strict=True)
        rows = [(first + i, int(name), place) for name, place, first, count in found for i in range(count)]
        assert len({r[0] for r in rows}) == len(rows)
        return sorted(rows)

    whole = by_string(1 << 20)
    assert len(whole) == sum(max(0, n - LENGTH + 1) for n in np.diff(offsets))
    assert all(by_string(stretch) == whole for stretch in (1, 49, 50, 777, 2_999, 3_000))
