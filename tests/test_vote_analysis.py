"""Jobs that follow votes, voters and years, against direct readings in Python.
All votes, names and comments are made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from polltally import schemas
from polltally.operators import changes, release, rings, standing
from polltally.plans import storage, streams
from polltally.sources.snapshot import SnapshotStore
from polltally.sources.tables import read_votes


def vote(i, ticker="A", author="@x", fund=None, comment="", at="2026-11-02 10:00:00"):
    return i, ticker, author, author, ticker if fund is None else fund, comment, at


def votes_of(spark, rows):
    return spark.createDataFrame(rows, schemas.VOTES)


def candidates_of(spark, *tickers):
    return spark.createDataFrame([t if isinstance(t, tuple) else (t, t) for t in tickers], schemas.CANDIDATES)


def test_standing_when_cast_by_hand(spark):
    at = "2026-11-02 10:00:0{}".format
    rows = [vote(5, "A", at=at(0)), vote(4, "B", at=at(0)), vote(3, "A", at=at(1)), vote(9, "A", at=at(1)), vote(2, "B", at=at(2)),
            vote(1, "", at=at(2)), vote(0, "B", at="bad"), vote(7, None, at=at(0)), vote(8, "unknown", at=at(0)), vote(6, "", at=at(3))]
    got = standing.standing_when_cast(votes_of(spark, rows), candidates_of(spark, "A", "B", ""))
    assert {tuple(r) for r in got.collect()} == {(5, "A", 0, 1), (4, "B", 0, 1), (3, "A", 1, 1), (9, "A", 1, 1), (2, "B", 1, 2), (1, "", 0, 3), (6, "", 1, 3)}


def test_changes_lead_from_old_to_new(spark, data_root):
    old = votes_of(spark, [vote(1), vote(2, comment=None), vote(3), vote(4, "B")])
    new = votes_of(spark, [vote(1), vote(2), vote(4, "b", comment="more"), vote(5, None)])
    found = changes.vote_changes(old, new)
    assert {(r.id, r.change, tuple(r.fields), r.ticker) for r in found.collect()} == {
        (2, "changed", ("comment",), "A"), (3, "removed", (), "A"), (4, "changed", ("ticker", "fund", "comment"), "b"), (5, "added", (), None)}
    assert sorted(map(repr, changes.apply_changes(old, found).collect())) == sorted(map(repr, new.collect()))
    stored = read_votes(spark, os.path.join(data_root, "odd"))
    assert changes.vote_changes(stored, stored.repartition(3)).count() == 0


def test_changes_between_stored_snapshots(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    first = store.write(votes_of(spark, [vote(1)]), candidates_of(spark, "A"))
    with pytest.raises(ValueError, match="holds 1"):
        storage.snapshot_changes(spark, scratch_dir)
    store.write(votes_of(spark, [vote(1), vote(2)]), candidates_of(spark, "A"))
    last = store.write(votes_of(spark, [vote(2)]), candidates_of(spark, "A"))
    assert [(r.id, r.change) for r in storage.snapshot_changes(spark, scratch_dir).collect()] == [(1, "removed")]
    assert {(r.id, r.change) for r in storage.snapshot_changes(spark, scratch_dir, first, last).collect()} == {(1, "removed"), (2, "added")}


def test_year_comparison(spark):
    now = votes_of(spark, [vote(3, "A", fund="A later"), vote(1, "A", fund="A one"), vote(2, "B"), vote(4, None), vote(5, "N", fund="N")])
    last = votes_of(spark, [vote(1, "B", fund="B old"), vote(2, "B"), vote(3, ""), vote(4, "A")])
    got = {tuple(r) for r in standing.year_comparison(now, last).collect()}
    assert got == {("A", "A one", 1, 2, 2, 1, 1), ("B", "B", 2, 1, 1, 2, -1), ("N", "N", 2, 1, None, 0, None), ("", "", None, 0, 2, 1, None)}


def test_rings_match_union_find(spark):
    rng = random.Random(3)
    reasons = [f"a reason of some length {i}" for i in range(60)] + ["short", None, ""]
    rows = [vote(i, author=rng.choice(["", None] + [f"@{k}" for k in range(90)]), comment=rng.choice(reasons)) for i in range(130)]
    # One comment that very many accounts share.
    rows += [vote(1000 + i, author=f"@crowd{i}", comment="the same words by all") for i in range(300)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_comment, own = defaultdict(set), defaultdict(list)
    for i, _, author, _, _, comment, _ in rows:
        if author:
            own[author].append(i)
            if comment and len(comment) >= 15:
                by_comment[comment].add(author)
    for authors in by_comment.values():
        first, *others = authors
        for other in others:
            parent[root(other)] = root(first)
    groups = defaultdict(list)
    for author in own:
        groups[root(author)].append(author)
    want = {(min(i for a in g for i in own[a]), a, len(g), len(own[a])) for g in groups.values() if len(g) > 1 for a in g}
    assert len(want) > 300
    assert {tuple(r) for r in rings.voter_rings(votes_of(spark, rows)).collect()} == want


def one_error(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    shorter = lambda x: {x[:i] + x[i + 1:] for i in range(len(x))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return a != b and (b in swaps or b in shorter(a) or a in shorter(b) or replaced)


def test_release_hides_voters(spark, scratch_dir):
    rows = [vote(i, author=f"@user{i % 7}", comment=f"thanks @user{i % 7}, 100%") for i in range(60)]
    rows += [vote(100, author=None, at="2026-11-02T10:00:00"), vote(101, author="", comment=None), vote(101, author="", comment=None)]
    first, again, other = (release.anonymous_votes(votes_of(spark, rows), s).collect() for s in ("made up", "made up", None))
    assert len(first) == len(rows) and first == again
    voters = {r.voter for r in first} - {None}
    assert len(voters) == 7 and not voters & {r.voter for r in other}
    assert sum(r.voter is None for r in first) == 3 and sum(r.day is None for r in first) == 1
    assert not re.search(r"@\w", " ".join(str(r) for r in first))
    assert {r.comment for r in first} == {"thanks @, 100%", "", None}
    assert [r.voter for r in other] != [r.voter for r in first]


def climbs_one_by_one(rows, known, places):
    order, count, out = [], defaultdict(int), []
    for i, ticker, *_ in sorted(rows):
        if ticker not in known:
            continue
        before = order.index(ticker) + 1 if ticker in order else None
        count[ticker] += 1
        if before:
            order.remove(ticker)
        place = next((k for k, t in enumerate(order) if count[t] < count[ticker]), len(order))
        order.insert(place, ticker)
        if place < places and (before is None or place + 1 < before):
            out.append((i, ticker, count[ticker], place + 1, before))
    return sorted(out)


@pytest.mark.parametrize("borders", [[400], [1, 2, 57, 400], [200, 200, 400]])
def test_climbs_do_not_depend_on_batches(spark, scratch_dir, borders):
    rng = random.Random(11)
    keys = ["", None, "unknown"] + [f"K{i}" for i in range(14)]
    rows = [vote(i, rng.choice(keys[: 5 + i // 20])) for i in range(0, 800, 2)]
    known = candidates_of(spark, *[k for k in keys if k not in (None, "unknown")])
    source, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("votes", "out", "checkpoint"))
    os.makedirs(source)
    start = 0
    for number, end in enumerate(borders):
        part = pa.table({n: [r[k] for r in rows[start:end]] for k, n in enumerate(schemas.VOTE_COLUMNS)}, schema=pa.schema(
            [(n, pa.int64() if n == "id" else pa.string()) for n in schemas.VOTE_COLUMNS]))
        pq.write_table(part, f"{source}/{number}.parquet")
        found = streams.report_climbs(spark, source, known, out, checkpoint, places=4)
        start = end
    want = climbs_one_by_one(rows, set(keys) - {None, "unknown"}, 4)
    assert len(want) > 10
    assert sorted(tuple(r) for r in found.collect()) == want
