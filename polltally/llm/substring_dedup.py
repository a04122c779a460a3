"""Remove byte strings that an earlier document has as well.

Every string of ``LENGTH`` bytes is judged. Comparing all of them would sort as
many suffixes as the corpus has bytes, so three steps come before the sort:

1. Each string has an anchor: of the shorter pieces inside it, the one with the
   smallest hash. Equal strings have equal anchors, and neighbouring strings
   mostly share theirs, so one anchor stands for about fourteen strings.
2. Anchors are counted by hash. Those of a single document are done with.
3. For the others, the text around the anchor goes to the task of that anchor.
   Texts that are equal as a whole are one from there on. That happens within
   each part of the documents first, so no task gets all copies of a text.

An anchor in a common notice has as many texts around it as documents quote the
notice, and most of their strings reach into what only one document has. Strings
whose hash comes once within a group are therefore left out of the sort.

What remains is a suffix array for each group of anchors, built by mergesort.
Two suffixes are compared in a logarithmic number of steps: equal hashes of
prefixes, found by binary search, give their common extension, and the next byte
decides. Neighbours that agree in all bytes are compared byte by byte, so a hash
collision removes nothing.

Texts and anchors travel as packed arrays, a few rows for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.llm import words

LENGTH = 50
#: Bytes of a piece that can be an anchor. Shorter ones are fewer but repeat by chance.
PIECE = 24
_REACH = LENGTH - PIECE + 1
#: Bytes of text in a part of the documents, and sorted in one go.
TASK_BYTES = 8 << 20
_SORT_BYTES = 2 << 20
_AT = np.uint64(27)  # bits of a position in a stretch
#: Bytes whose anchors are found in one go; a longer text is taken in stretches.
STRETCH_BYTES = 1 << 26
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * LENGTH, _BASE)]), dtype=np.uint64)
_INVERSE = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * LENGTH, np.uint64(pow(int(_BASE), -1, 1 << 64)))]), dtype=np.uint64)
_VALUES = words.mix(np.arange(1, 257, dtype=np.uint64))

_MARKS = "part int, bucket int, marks binary, several binary"
_SHARED = "part int, bucket int, marks binary"
_TEXTS = ("bucket int, part int, marks binary, keys binary, rows binary, starts binary, shifts binary, counts binary, text binary, "
          "known_rows binary, known_first binary, known_past binary")
_SPANS = "part int, rows binary, first binary, past binary"


def _anchors(data: np.ndarray, offsets: np.ndarray, stretch: int = STRETCH_BYTES) -> tuple[np.ndarray, ...]:
    """(hash, place, first string, strings) of the anchors of a block of texts.
    Each string starts in one stretch, which reaches on to the string's end."""
    found = []
    for lo in range(0, max(1, len(data)), stretch):
        hi = min(len(data), lo + stretch + LENGTH - 1)
        hashed, place, first, count = _stretch_anchors(data[lo:hi], np.clip(offsets, lo, hi) - lo)
        found.append((hashed, place + lo, first + lo, count))
    return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _stretch_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    none = np.empty(0, np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    n = len(data) - PIECE + 1
    hashed = eight[:n] * words._M1
    hashed ^= hashed >> np.uint64(32)
    hashed += eight[8:n + 8]
    hashed *= words._M2
    hashed ^= hashed >> np.uint64(32)
    hashed += eight[16:n + 16]
    hashed = words.mix(hashed)
    least = (hashed >> _AT << _AT) | np.arange(n, dtype=np.uint64)
    size = 1
    while size < _REACH:  # smallest of the next ``size`` pieces
        step = min(size, _REACH - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    strings = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends[:len(least)])
    if not len(strings):
        return none.astype(np.uint64), none, none, none
    place = (least[strings] & np.uint64((1 << int(_AT)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(strings) > 1)]))
    # Anchors have small hashes; mixed again, they spread evenly.
    return words.mix(hashed[place[new]]), place[new], strings[new], np.diff(new, append=len(strings))


def _buckets(hashed: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, bytes]]]:
    """(group, columns as bytes) of rows by group."""
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.diff(groups[order], prepend=-1))
    for lo, hi in zip(first, np.append(first, len(order))[1:], strict=True):
        own = order[lo:hi]
        yield int(groups[own[0]]), {name: values[own].tobytes() for name, values in columns.items()}


def _table(schema: str, rows: list[dict]) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.table({name: pa.array([r[name] for r in rows], kinds[kind]) for name, kind in fields})


def _marks(buckets: int):
    def mark(documents: pa.Table) -> pa.Table:
        """The distinct anchors of a part, and whether several documents have them."""
        keys, held = documents["key"].to_numpy(), []
        for row, _, data, offsets in words.blocks(documents["body"].combine_chunks()):
            hashed, place, _, _ = _anchors(data, offsets)
            held.append((_name(hashed, buckets), keys[row + np.searchsorted(offsets, place, "right") - 1]))
        name, key = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(name)
        name, key = name[order], key[order]
        first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(name) else np.empty(0, np.int64)
        several = np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first) if len(name) else np.empty(0, bool)
        part = documents["part"][0].as_py()
        return _table(_MARKS, [{"part": part, "bucket": b, **c} for b, c in _packed((name[first] >> np.uint64(32)).astype(np.int64), {
            "marks": name[first].astype(np.uint32), "several": several})])

    return mark


def _name(hashed: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 more bits of an anchor in one number."""
    return (_buckets(hashed, buckets).astype(np.uint64) << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))


def _shared_marks(group: pa.Table) -> pa.Table:
    """Anchors that several documents have, for each part that has them."""
    marks = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint32)
    several = np.frombuffer(b"".join(group["several"].to_pylist()), np.bool_)
    parts = np.repeat(group["part"].to_numpy(), [len(x) for x in group["several"].to_pylist()])
    order = np.argsort(marks, kind="stable")
    marks, parts, several = marks[order], parts[order], several[order]
    first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])) if len(marks) else np.empty(0, np.int64)
    size = np.diff(first, append=len(marks))
    kept = np.repeat((size > 1) | np.logical_or.reduceat(several, first), size) if len(marks) else several
    bucket = group["bucket"][0].as_py()
    return _table(_SHARED, [{"part": p, "bucket": bucket, **c} for p, c in _packed(parts[kept], {"marks": marks[kept]})])


def _texts_at_anchors(buckets: int):
    def cut(documents: pa.Table, shared: pa.Table) -> pa.Table:
        """The text around each shared anchor, packed by bucket."""
        if not len(documents) or not len(shared):
            return _table(_TEXTS, [])
        names = np.sort(np.concatenate([np.frombuffer(r["marks"], np.uint32) + (np.uint64(r["bucket"]) << np.uint64(32))
                                        for r in shared.to_pylist()]))
        keys, idents, held = documents["key"].to_numpy(), documents["row"].to_numpy(), []
        for row, _, data, offsets in words.blocks(documents["body"].combine_chunks()):
            hashed, place, start, count = _anchors(data, offsets)
            name = _name(hashed, buckets)
            kept = names[np.minimum(np.searchsorted(names, name), len(names) - 1)] == name
            name, place, start, count = name[kept], place[kept], start[kept], count[kept]
            own = row + np.searchsorted(offsets, place, "right") - 1
            size = count + LENGTH - 1
            _, where = words.expand(start, start + size)
            whole = _whole_names(data[where], np.cumsum(size) - size, size, name, place - start)
            held.append((name, keys[own], idents[own], start - offsets[own - row], place - start, count, whole, data[where]))
        name, key, ident, start, shift, count, whole, text = (np.concatenate(x) for x in zip(*held, strict=True))
        size = count + LENGTH - 1
        begin = np.cumsum(size) - size
        known = _whole_repeats(whole, np.append(text, np.zeros(8, np.uint8)), begin, size, key)
        left = np.ones(len(name), dtype=bool)
        left[known] = False
        rest = np.flatnonzero(left)
        bucket = (name[rest] >> np.uint64(32)).astype(np.int64)
        rest, bucket = rest[np.argsort(bucket, kind="stable")], np.sort(bucket)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        part, nothing, out = documents["part"][0].as_py(), {c.split()[0]: b"" for c in _TEXTS.split(", ")}, []
        for lo, hi in zip(first, np.append(first, len(rest))[1:], strict=True):
            i = rest[lo:hi]
            _, where = words.expand(begin[i], begin[i] + size[i])
            out.append(nothing | {
                "bucket": int(bucket[lo]), "part": part, "text": pa.compress(text[where].tobytes(), "zstd", asbytes=True), "marks": name[i].astype(np.uint32).tobytes(),
                "keys": key[i].tobytes(), "rows": ident[i].tobytes(), "starts": start[i].astype(np.int32).tobytes(),
                "shifts": shift[i].astype(np.uint8).tobytes(), "counts": count[i].astype(np.uint8).tobytes()})
        # What is settled within the part only passes through the next step.
        out.append(nothing | {"bucket": part % buckets, "part": part, "known_rows": ident[known].tobytes(),
                              "known_first": start[known].astype(np.int32).tobytes(),
                              "known_past": (start + size)[known].astype(np.int32).tobytes()})
        return _table(_TEXTS, out)

    return cut


class Suffixes:
    """Suffixes of short texts, compared by the hashes of their prefixes."""

    def __init__(self, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray):
        place = (np.arange(len(text)) - np.repeat(begins, sizes)).astype(np.uint8)
        self.text, self.place = np.concatenate([text, np.zeros(8, np.uint8)]), np.append(place, np.uint8(0))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[text] * _POWERS[place], dtype=np.uint64)])

    def prefix(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * _INVERSE[self.place[at]]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of two suffixes, up to LENGTH."""
        same = self.prefix(a, LENGTH) == self.prefix(b, LENGTH)
        low = np.where(same, LENGTH, 0)
        other = np.flatnonzero(~same)
        lo, hi = np.zeros(len(other), np.int64), np.full(len(other), LENGTH - 1)
        for _ in range(int(LENGTH).bit_length()):
            middle = (lo + hi + 1) // 2
            equal = self.prefix(a[other], middle) == self.prefix(b[other], middle)
            lo, hi = np.where(equal, middle, lo), np.where(equal, hi, middle - 1)
        low[other] = lo
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(a < b, a == b) of suffixes of LENGTH bytes."""
        common = self.common(a, b)
        return (common < LENGTH) & (self.text[a + common] < self.text[b + common]), common == LENGTH

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order that sorts the suffixes ``at`` within each group; ``group`` is
        sorted. All groups merge their runs side by side, from single suffixes on."""
        order = np.arange(len(at))
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(at) else order
        size = np.diff(first, append=len(at))
        start, size = np.repeat(first, size), np.repeat(size, size)
        run = 1
        while (going := np.flatnonzero(size > run)).size:
            inside = going - start[going]
            own = inside // run
            lo = np.minimum((own ^ 1) * run, size[going])
            hi = np.minimum(lo + run, size[going])
            base = lo.copy()
            # How many of the other run come before: equal ones do if that run is the earlier.
            later = (own & 1) == 1
            while (open_ := np.flatnonzero(lo < hi)).size:
                middle = (lo[open_] + hi[open_]) // 2
                less, equal = self.before(at[order[start[going[open_]] + middle]], at[order[going[open_]]])
                less |= equal & later[open_]
                lo[open_] = np.where(less, middle + 1, lo[open_])
                hi[open_] = np.where(less, hi[open_], middle)
            merged = order.copy()
            merged[start[going] + (own & ~1) * run + inside % run + lo - base] = order[going]
            order, run = merged, 2 * run
        return order


def _equal_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether spans of at least 8 bytes are equal, byte by byte."""
    eight = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    same = np.ones(len(a), dtype=bool)
    for step in range(0, int(length.max(initial=0)), 8):
        at = np.minimum(step, length - 8)  # the last eight overlap those before
        same &= eight[a + at] == eight[b + at]
    return same


def _whole_names(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, names: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Hashes of texts from end to end, with their anchors."""
    return words.mix(Suffixes(text, begins, sizes).prefix(begins, sizes) + names) ^ (shifts * 128 + sizes).astype(np.uint64)


def _whole_repeats(whole: np.ndarray, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Texts that are equal, from end to end, to one of a smaller key."""
    order = np.lexsort([keys, whole])
    first = np.concatenate([[True], whole[order[1:]] != whole[order[:-1]]])[:len(order)]
    leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    later = np.flatnonzero((sizes[order] == sizes[leader]) & (keys[order] > keys[leader]))
    order, leader = order[later], leader[later]
    return order[_equal_bytes(text, begins[order], begins[leader], sizes[order])]


def _may_repeat(hashed: np.ndarray) -> np.ndarray:
    """Places of all hashes that come twice or more, and of few others."""
    slot = (hashed >> np.uint64(64 - max(10, (4 * len(hashed)).bit_length()))).astype(np.int64)
    return np.flatnonzero(np.bincount(slot)[slot] > 1) if len(slot) else slot


def _repeated_strings(marks: np.ndarray, keys: np.ndarray, shifts: np.ndarray, counts: np.ndarray,
                      text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first string, strings) of runs of strings that smaller keys have."""
    sizes = counts + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    suffixes = Suffixes(text, begins, sizes)
    known = _whole_repeats(_whole_names(text, begins, sizes, marks.astype(np.uint64), shifts), suffixes.text, begins, sizes, keys)

    # The others are compared string by string, if their anchor still has several.
    left = np.ones(len(marks), dtype=bool)
    left[known] = False
    left = np.flatnonzero(left)
    _, which, several = np.unique(marks[left], return_inverse=True, return_counts=True)
    left = left[several[which] > 1]
    owner, string = words.expand(np.zeros(len(left), np.int64), counts[left])
    owner = left[owner]
    # Equal strings have their anchor at the same distance.
    group = (marks[owner].astype(np.int64) << 8) | (shifts[owner] - string + LENGTH)
    order = np.argsort(group, kind="stable")
    owner, string, group = owner[order], string[order], group[order]
    at = begins[owner] + string
    kept = _may_repeat(words.mix(suffixes.prefix(at, LENGTH) + group.astype(np.uint64)))
    owner, string, group, at = owner[kept], string[kept], group[kept], at[kept]
    order = suffixes.sort(at, group)
    owner, string, at, group = owner[order], string[order], at[order], group[order]
    if not len(at):
        return known, np.zeros(len(known), np.int64), counts[known]
    equal = (group[1:] == group[:-1]) & _equal_bytes(suffixes.text, at[1:], at[:-1], np.full(len(at) - 1, LENGTH))
    runs = np.flatnonzero(np.concatenate([[True], ~equal]))
    least = np.repeat(np.minimum.reduceat(keys[owner], runs), np.diff(runs, append=len(at)))
    repeated = np.flatnonzero(keys[owner] > least)
    repeated = repeated[np.lexsort([string[repeated], owner[repeated]])]
    owner, string = owner[repeated], string[repeated]
    begin = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(string) != 1)])[:len(owner)])
    return (np.concatenate([known, owner[begin]]), np.concatenate([np.zeros(len(known), np.int64), string[begin]]),
            np.concatenate([counts[known], np.diff(begin, append=len(owner))]))


def _repeated_spans(group: pa.Table) -> pa.Table:
    """Spans of each document that an earlier one has, packed by part."""
    read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
    marks, keys, rows, starts = (read(*x) for x in (("marks", np.uint32), ("keys", np.int64), ("rows", np.int64), ("starts", np.int32)))
    shifts, counts = read("shifts", np.uint8).astype(np.int64), read("counts", np.uint8).astype(np.int64)
    parts = np.repeat(group["part"].to_numpy(), [len(x) // 4 for x in group["marks"].to_pylist()])
    begins = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    size = [sum(c) + (LENGTH - 1) * len(c) for c in group["counts"].to_pylist()]
    text = np.frombuffer(b"".join(pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(group["text"].to_pylist(), size, strict=True) if n), np.uint8)
    order = np.argsort(marks, kind="stable")
    # Slices of bounded size that keep an anchor's texts together.
    new = np.flatnonzero(np.diff(marks[order], prepend=0, append=0) != 0) if len(order) else order
    edges = np.unique(np.concatenate([[0], new, [len(order)]]))
    reached = np.concatenate([[0], np.cumsum((counts + LENGTH - 1)[order])])[edges]
    edges = edges[np.concatenate([np.flatnonzero(np.diff(reached // _SORT_BYTES, prepend=-1)), [len(edges) - 1]])]
    out = []
    for lo, hi in zip(edges, edges[1:], strict=False):
        own = order[lo:hi]
        if len(own):
            _, where = words.expand(begins[own], begins[own] + counts[own] + LENGTH - 1)
            owner, string, count = _repeated_strings(marks[own], keys[own], shifts[own], counts[own], text[where])
            first = starts[own[owner]] + string
            out.append((parts[own[owner]], rows[own[owner]], first, first + count + LENGTH - 1))
    size = [len(x) // 8 for x in group["known_rows"].to_pylist()]
    out.append((np.repeat(group["part"].to_numpy(), size), read("known_rows", np.int64), read("known_first", np.int32), read("known_past", np.int32)))
    part, row, first, past = (np.concatenate(x) for x in zip(*out, strict=True))
    return _table(_SPANS, [{"part": p, **c} for p, c in _packed(part, {
        "rows": row, "first": first.astype(np.int32), "past": past.astype(np.int32)})])


def _remove(documents: pa.Table, spans: pa.Table) -> pa.Table:
    read = lambda name, kind: np.frombuffer(b"".join(spans[name].to_pylist()), kind)
    rows, first, past = read("rows", np.int64), read("first", np.int32), read("past", np.int32)
    order = np.argsort(rows, kind="stable")
    rows, first, past = rows[order], first[order], past[order]
    idents, kept, removed, runs = documents["row"].to_numpy(), [], [], []
    for row, end, data, offsets in words.blocks(documents["body"].combine_chunks()) if len(documents) else ():
        own = idents[row:end]
        doc, span = words.expand(np.searchsorted(rows, own, "left"), np.searchsorted(rows, own, "right"))
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, offsets[doc] + first[span], 1)
        np.add.at(edge, offsets[doc] + past[span], -1)
        gone = np.cumsum(edge[:-1]) > 0
        before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
        before[offsets[:-1][np.diff(offsets) > 0]] = False
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        removed.append(count(gone))
        runs.append(count(gone & ~before))
        ends = offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]
        rest = data[~gone].tobytes()
        kept += [rest[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    join = lambda x: pa.array(np.concatenate([*x, np.empty(0, np.int64)]), pa.int64())
    return pa.table({"key": documents["key"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()), "n_removed": join(removed), "n_spans": join(runs)})


def remove_repeated_strings(documents: DataFrame, key: str = "doc_id", text: str = "text", task_bytes: int = TASK_BYTES) -> DataFrame:
    """One row for each document: (``key``, ``kept``, ``n_removed``, ``n_spans``).

    A byte of the UTF-8 text goes if it lies in a string of 50 bytes that also
    starts in a document with a smaller key. Strings never cross documents and
    are judged on the texts as they were. ``kept`` has the other bytes, joined;
    it is binary, as a cut can go through a character. ``n_spans`` counts the
    maximal removed runs. A null text counts as empty; texts under 50 bytes stay.
    Rows that share a key never remove from each other. Keys are whole numbers;
    a row without one has no place in their order, so it stays whole and removes
    nothing elsewhere.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    total = documents.agg(F.sum(F.octet_length(body))).first()[0] or 0
    tasks = max(1, -(-total // task_bytes))
    number = F.col(key).cast("long")
    texts = documents.where(number.isNotNull()).select(
        F.pmod(F.xxhash64(number), F.lit(tasks)).cast("int").alias("part"), number.alias("key"),
        F.xxhash64(number, body).alias("row"), body.cast("binary").alias("body"))
    by_part = texts.groupBy("part")
    shared = by_part.applyInArrow(_marks(tasks), _MARKS).groupBy("bucket").applyInArrow(_shared_marks, _SHARED)
    around = by_part.cogroup(shared.groupBy("part")).applyInArrow(_texts_at_anchors(tasks), _TEXTS)
    spans = around.groupBy("bucket").applyInArrow(_repeated_spans, _SPANS)
    kept = by_part.cogroup(spans.groupBy("part")).applyInArrow(_remove, "key bigint, kept binary, n_removed bigint, n_spans bigint")
    none = F.lit(0).cast("bigint")
    unplaced = documents.where(number.isNull()).select(
        number.alias("key"), body.cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans"))
    return kept.unionByName(unplaced).withColumnRenamed("key", key)
