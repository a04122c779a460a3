"""Find benchmark passages inside training documents.

A *window* is a run of consecutive benchmark words; a document word inside
any occurrence of a window is a hit. All windows are searched at once with a
Wu-Manber search whose symbols are words:

* a shift table, indexed by the hash of the last two words under the window,
  says how far the window can move without missing a start; text that shares
  no word pair with a benchmark is crossed at almost a window's length a step;
* where the shift is zero, the window's first and last word pair select the
  few test strings that can stand there;
* those are compared word by word.

The benchmark reaches the workers in blocks of bounded size. A larger
benchmark takes several passes over the documents, with the findings so far
kept in the shared folder in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polltally.llm import words
from polltally.session import new_run_dir

WINDOW_WORDS = 13
#: A document is contaminated from one hit in so many words.
WORDS_PER_HIT = 20
#: Benchmark words sent to the workers at once, about 100 bytes each.
BLOCK_WORDS = 500_000
_LANE = 64
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

_FOUND = "struct<n_words: bigint, spans: array<struct<first: int, past: int>>, items: array<string>>"
_RESULT = ("n_words", "n_hit", "items", "contaminated")


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left * _A) ^ (right + _B)
    h ^= h >> np.uint64(29)
    h *= _B
    return h


@dataclass
class Windows:
    """Search tables for all distinct windows of one length."""

    length: int
    codes: np.ndarray    # (windows, length) word codes
    owners: np.ndarray   # items of window w: owners[first[w]:first[w + 1]]
    first: np.ndarray
    bits: int
    shift: np.ndarray
    keys: np.ndarray     # sorted hash of the first and last word pair
    by_key: np.ndarray   # the window of each key

    @classmethod
    def build(cls, length: int, codes: np.ndarray, items: np.ndarray) -> Windows:
        rows = np.ascontiguousarray(codes).view(np.dtype((np.void, 8 * length))).ravel()
        _, at, which = np.unique(rows, return_index=True, return_inverse=True)
        codes = codes[at]
        pairs = np.unique(np.stack([which.ravel(), items]), axis=1)
        first = np.searchsorted(pairs[0], np.arange(len(codes) + 1))
        block = min(2, length)
        bits = max(12, int(np.ceil(np.log2(8 * codes.size))))
        shift = np.full(1 << bits, length - block + 1, np.uint8)
        for end in range(block - 1, length):
            slot = _pair(codes[:, end - block + 1], codes[:, end]) >> np.uint64(64 - bits)
            np.minimum.at(shift, slot.astype(np.int64), length - 1 - end)
        keys = cls._key(codes[:, 0], codes[:, block - 1], codes[:, -block], codes[:, -1])
        by_key = np.argsort(keys, kind="stable")
        return cls(length, codes, pairs[1], first, bits, shift, keys[by_key], by_key)

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
        return _pair(_pair(a, b), _pair(c, d))

    def search(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of each occurrence in texts whose word codes
        are ``text[bounds[i]:bounds[i + 1]]``.

        Each text is cut into short lanes of window ends that advance side by
        side, each by its own shifts.
        """
        m, back = self.length, min(2, self.length) - 1
        lo, hi = bounds[:-1] + m - 1, bounds[1:]
        owner, lane = words.expand(np.zeros(len(lo), np.int64), (hi - lo + _LANE - 1) // _LANE)
        at = lo[owner] + lane * _LANE
        until = np.minimum(at + _LANE, hi[owner])
        found = []
        while len(at):
            slot = _pair(text[at - back], text[at]) >> np.uint64(64 - self.bits)
            step = self.shift[slot.astype(np.int64)].astype(np.int64)
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            keep = at < until
            at, until = at[keep], until[keep]
        start = np.concatenate(found or [np.empty(0, np.int64)]) - m + 1
        key = self._key(text[start], text[start + back], text[start + m - 1 - back], text[start + m - 1])
        which, slot = words.expand(np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right"))
        start, window = start[which], self.by_key[slot]
        for k in range(m):
            same = text[start + k] == self.codes[window, k]
            start, window = start[same], window[same]
        return start, window


@dataclass
class Block:
    """The windows of some benchmark items."""

    ids: list[str]
    windows: list[Windows]


def _codes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word codes, word bounds of each text) of blocks of texts."""
    for row, _, data, offsets in words.blocks(texts):
        data = words.LOWER[data]
        starts, ends = words.find(data, offsets, words.ALPHANUMERIC)
        yield row, words.hashes(data, starts, ends), np.searchsorted(starts, offsets)


def build_block(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> Block:
    """Search tables for (item id, text) pairs."""
    ids = sorted({item for item, _ in items})
    number = {item: i for i, item in enumerate(ids)}
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    row_ids = [number[item] for item, _ in items]
    for row, codes, bounds in _codes(pa.array([text for _, text in items], pa.large_string())):
        for k in range(len(bounds) - 1):
            own = codes[bounds[k]:bounds[k + 1]]
            if len(own):
                length = min(window, len(own))
                by_length.setdefault(length, []).append(
                    (np.lib.stride_tricks.sliding_window_view(own, length), row_ids[row + k]))
    return Block(ids, [Windows.build(length, np.concatenate([w for w, _ in found]),
                                     np.repeat([i for _, i in found], [len(w) for w, _ in found]))
                       for length, found in sorted(by_length.items())])


def _blocks(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[list[tuple[str, str]]]:
    """(id, text) pairs in groups of at most ``size`` words, or one item."""
    group, held = [], 0
    rows = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    for row in rows.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        most = len(row[1]) // 2 + 1
        if group and held + most > size:
            yield group
            group, held = [], 0
        group.append((row[0], row[1]))
        held += most
    yield group


def _finder(block) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def find_in(texts: pa.Array, tables: Block) -> pa.Array:
        n = len(texts)
        counts, spans, items = np.zeros(n, np.int64), [], []
        for row, codes, bounds in _codes(texts):
            counts[row:row + len(bounds) - 1] = np.diff(bounds)
            edge = np.zeros(len(codes) + 1, np.int32)
            for group in tables.windows:
                start, window = group.search(codes, bounds)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + group.length, -1)
                which, slot = words.expand(group.first[window], group.first[window + 1])
                doc = np.searchsorted(bounds, start[which], "right") - 1 + row
                items.append(np.unique(doc * len(tables.ids) + group.owners[slot]))
            hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            if len(hit):
                doc = np.searchsorted(bounds, hit, "right") - 1
                new = np.ones(len(hit), dtype=bool)
                new[1:] = (np.diff(hit) > 1) | (np.diff(doc) > 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(hit)) - 1
                spans.append(np.stack([doc[first] + row, hit[first] - bounds[doc[first]],
                                       hit[last] + 1 - bounds[doc[first]]]))
        span = np.concatenate(spans, axis=1) if spans else np.empty((3, 0), np.int64)
        pair = np.unique(np.concatenate(items)) if items else np.empty(0, np.int64)
        names = pa.array(tables.ids, pa.string())
        own = names.take(pa.array(pair % max(1, len(tables.ids))))
        return pa.StructArray.from_arrays([
            pa.array(counts),
            words.list_array(span[0], pa.StructArray.from_arrays(
                [pa.array(span[1].astype(np.int32)), pa.array(span[2].astype(np.int32))], ["first", "past"]), n),
            words.list_array(pair // max(1, len(tables.ids)), own, n),
        ], ["n_words", "spans", "items"])

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = block.value
        for texts in batches:
            yield find_in(texts, tables)

    return search


def _covered(spans: Column) -> Column:
    """Number of words in the union of the spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda acc, s: F.struct(
        (acc.n + F.greatest(F.lit(0), s.past - F.greatest(s.first, acc.reach))).cast("bigint").alias("n"),
        F.greatest(acc.reach, s.past).alias("reach")), lambda acc: acc.n)


def mark_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                       words_per_hit: int = WORDS_PER_HIT, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    in lower case. A window is ``window`` consecutive words of an item; an item
    with fewer words is one window. Added columns:

    * ``n_words``: words of the document;
    * ``n_hit``: those inside an occurrence of any window;
    * ``items``: ids, as sorted strings, of the items with occurring windows;
    * ``contaminated``: at least one word in ``words_per_hit`` is hit.

    A null or empty text has no words and is clean. An item without an id, a
    text or any word is never found; items with equal ids count as one. All
    rows and columns stay, repeated rows included; columns that have the names
    of added ones are replaced.
    """
    spark = documents.sparkSession
    found = documents.drop(*[c for c in _RESULT if c != text])
    passes = []
    for group in _blocks(benchmark, item_id, item_text, block_words):
        if passes:
            folder = new_run_dir(spark, "contamination")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
        tables = spark.sparkContext.broadcast(build_block(group, window))
        passes.append(f"__found_{len(passes)}")
        search = F.arrow_udf(_finder(tables), _FOUND)
        found = found.withColumn(passes[-1], search(F.col(text).cast("string")))
    both = lambda field: F.flatten(F.array(*[F.col(p)[field] for p in passes]))
    n_words, n_hit = F.col(passes[0])["n_words"], _covered(both("spans"))
    return (found.withColumns({"n_words": n_words, "n_hit": n_hit, "items": F.array_sort(F.array_distinct(both("items")))})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
            .drop(*passes))
