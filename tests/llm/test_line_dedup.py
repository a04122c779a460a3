"""Repeated line runs against comparing all places."""

from __future__ import annotations

import random

from polltally.llm.line_dedup import delete_repeated_lines, repeated_runs


def test_every_copied_line_and_no_other(spark):
    rng = random.Random(11)
    docs = ["\n".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.choice([0, 1, 2, 9, 30]))) for _ in range(40)]
    docs += [docs[3], "z\n" * 20, "", None, docs[10] + "\nnew\n" + docs[11]]
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    table = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, removed_runs string")
    seen, copied = set(), {}
    for i, t in enumerate(docs):
        for at, line in enumerate([] if t is None else t.split("\n")):
            if line in seen:
                copied.setdefault(i, set()).add(at)
            seen.add(line)
    covered = {}
    for r in repeated_runs(table).collect():
        own, source = docs[r.doc.id].split("\n"), docs[r.source.id].split("\n")
        assert own[r.first:r.past] == source[r.source_first:r.source_first + r.past - r.first]
        assert (r.source.id, r.source_first) < (r.doc.id, r.first)
        covered.setdefault(r.doc.id, set()).update(range(r.first, r.past))
    assert covered == copied
    got = delete_repeated_lines(table, least_characters=0).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        t = docs[r.doc_id]
        kept = None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if at not in copied.get(r.doc_id, ()))
        assert r.text == kept


def test_runs_are_maximal_and_short_ones_stay(spark):
    shared = [f"shared line number {i} of some length" for i in range(11)]
    docs = [["intro", *shared, "end"], ["other", *shared[2:9], "}", "end"], ["}", "x", *shared[:1], shared[5], "end"]]
    table = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = {r.doc_id: r for r in delete_repeated_lines(table).collect()}
    assert got[0].removed_runs == [] and got[0].text == "\n".join(docs[0])
    assert [tuple(r) for r in got[1].removed_runs] == [(1, 8)] and got[1].text == "other\n}\nend"
    assert got[2].removed_runs == [] and got[2].text == "\n".join(docs[2])


def test_copies_whose_parts_have_other_sources(spark):
    a, b, c = (x * 20 for x in "abc")
    docs = [[a, b], [b, c], [a, b, c], ["new", a, b, c]]
    table = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    assert [r.text for r in delete_repeated_lines(table).orderBy("doc_id").collect()] == [*("\n".join(d) for d in docs[:3]), "new"]


def test_matches_every_run_of_every_document(spark):
    rng = random.Random(16)
    docs = [[rng.choice(["", "a", "bb" * 3, "c" * 9, "d" * 14, "e" * 30]) for _ in range(rng.randrange(1, 25))] for _ in range(60)]
    seen, want = set(), []
    for lines in docs:
        gone = set()
        for past in range(1, len(lines) + 1):
            for first in range(past):
                run = tuple(lines[first:past])
                if run in seen and sum(map(len, run)) >= 50:
                    gone.update(range(first, past))
                seen.add(run)
        want.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    table = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    assert [r.text for r in delete_repeated_lines(table).orderBy("doc_id").collect()] == want


def test_rows_without_a_key_pass_unchanged(spark):
    text = "a line that is long enough to be cut where it comes again"
    table = spark.createDataFrame([(None, text), (1, text), (2, text), (None, text), (1, text)], "doc_id long, text string")
    got = [(r.doc_id, r.text, len(r.removed_runs)) for r in delete_repeated_lines(table).collect()]
    assert sorted(got, key=str) == sorted([(None, text, 0), (None, text, 0), (1, text, 0), (1, text, 0), (2, "", 1)], key=str)


def test_no_rows(spark):
    assert delete_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert delete_repeated_lines(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 1
