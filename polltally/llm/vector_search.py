"""Exact highest inner products by Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size, and every block of queries
meets every block of candidates once. Inside a pair of blocks each dimension
has a list of the candidates sorted by their component. A query reads its
lists from the better end, side by side, and scores each candidate when it
first appears. What stands at the reading depth bounds the score of all
candidates not seen yet; reading stops when that bound falls below the k-th
best score. The best of all blocks are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries in a block, about.
CANDIDATE_ROWS = 16_384
QUERY_ROWS = 2_048

_PACKED = "block int, wide boolean, ids binary, vectors binary"
_BEST = "query_id long, query_key long, id long, score long"


def scaled(vector: Column, scale: float) -> Column:
    """Components as whole numbers, floor(scale * x); null for a vector that is
    null or holds a null or non-finite component. One that does not fit into 64
    bits is an error."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grown = lambda x: x.cast("double") * scale
    whole = lambda x: F.when(F.abs(grown(x)) < float(1 << 63), F.floor(grown(x))).otherwise(
        F.raise_error(F.lit("a vector component is too large")).cast("bigint"))
    return F.when(usable, F.transform(vector, whole))


def _pack(group: pa.Table) -> pa.Table:
    """One row with all vectors of a block; equal rows count once."""
    ids = group["id"].to_numpy()
    vectors = group["v"].combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(ids), max(1, size.max())), np.int64)
    row = np.repeat(np.arange(len(ids)), size)
    matrix[row, np.arange(len(flat)) - (np.cumsum(size) - size)[row]] = flat
    both = np.unique(np.column_stack([ids, matrix]), axis=0)
    wide = bool((both[:, 1:] != both[:, 1:].astype(np.int32)).any())
    return pa.table({"block": pa.array([group["block"][0].as_py()], pa.int32()), "wide": pa.array([wide]),
                     "ids": pa.array([both[:, 0].tobytes()]), "vectors": pa.array([both[:, 1:].astype(np.int64 if wide else np.int32).tobytes()])})


class SortedLists:
    """A block of candidates with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` (ids, scores), best first, ties by smaller id, without
        the id ``own``."""
        n = len(self.ids)
        seen = self.ids == own
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        ids, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        depth, step = 0, max(k, 16)
        while depth < n:
            to = min(n, depth + step)
            if len(up) + len(down):
                new = np.concatenate([self.order[n - to:n - depth, up].ravel(), self.order[depth:to, down].ravel()])
                fresh = np.zeros(n, dtype=bool)
                fresh[new] = True
                fresh &= ~seen
            else:
                fresh, to = ~seen, n
            new = np.flatnonzero(fresh)
            seen |= fresh
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(ids) > k:
                kth = np.sort(scores)[len(scores) - k] if scores.dtype == object else np.partition(scores, len(scores) - k)[len(scores) - k]
                ids, scores = ids[scores >= kth], scores[scores >= kth]
            first = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[first], scores[first]
            bound = self.values[n - to, up] @ query[up] + self.values[to - 1, down] @ query[down]
            if len(ids) == k and scores[-1] > bound or seen.all():
                break
            depth, step = to, 2 * step
        return ids, scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                read = lambda side, what, kind: np.frombuffer(pair[f"{side}_{what}"], kind)
                ids, queries = read("c", "ids", np.int64), read("q", "ids", np.int64)
                width = lambda side: np.int64 if pair[f"{side}_wide"] else np.int32
                left = read("c", "vectors", width("c")).reshape(len(ids), -1).astype(np.int64)
                right = read("q", "vectors", width("q")).reshape(len(queries), -1).astype(np.int64)
                d = min(left.shape[1], right.shape[1])
                # Whole numbers up to 2**53 are exact as floats, which multiply
                # faster; sums beyond 64 bits take Python's own numbers.
                largest = lambda of: max(abs(int(of.min(initial=0))), int(of.max(initial=0)))
                bound = d * largest(left) * largest(right)
                kind = np.float64 if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object
                lists = SortedLists(ids, left[:, :d].astype(kind))
                found = [lists.best(q, own, k) for q, own in zip(right[:, :d].astype(kind), queries, strict=True)]
                size = [len(x) for x, _ in found]
                keys = np.arange(len(queries)) + (pair["q_block"] << 32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(queries, size)), pa.array(np.repeat(keys, size)),
                    pa.array(np.concatenate([x for x, _ in found] or [np.empty(0, np.int64)]).astype(np.int64)),
                    pa.array(np.concatenate([s for _, s in found] or [np.empty(0)]).astype(np.int64)),
                ], ["query_id", "query_key", "id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                 scale: float = 256.0, candidate_rows: int = CANDIDATE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Components count as floor(scale * x). Returns (``query_id``, ``rank`` from
    1, ``id``, ``score``), ties to the smaller id; fewer rows where there are
    fewer candidates. Scores are exact; one that does not fit into 64 bits is an
    error. A candidate with the query's own id is left out, as are
    rows with a null id and vectors that are null or hold a null or non-finite
    component. Missing dimensions count as 0. Equal rows count once; rows with
    one id and different vectors are candidates and queries of their own.
    """
    def packed(df: DataFrame, rows: int, side: str) -> tuple[DataFrame, int]:
        used = df.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector), scale).alias("v"))
        used = used.where(F.col("id").isNotNull() & F.col("v").isNotNull())
        n = max(1, -(-df.count() // rows))
        blocks = used.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")).groupBy("block")
        return blocks.applyInArrow(_pack, _PACKED).select(*[F.col(c).alias(f"{side}_{c}") for c in
                                                            ("block", "wide", "ids", "vectors")]), n

    left, left_n = packed(vectors, candidate_rows, "c")
    right, right_n = packed(queries, query_rows, "q")
    # Each block is sent once for every block of the other side.
    left = left.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(right_n - 1))))
    right = right.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(left_n - 1))))
    best = left.join(right, ["c_block", "q_block"]).mapInArrow(_search(k), _BEST)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
