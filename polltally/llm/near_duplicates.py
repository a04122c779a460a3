"""Groups of documents with similar word shingles, by an LSH forest.

Two documents are linked when their sets of five-word shingles overlap by
three quarters or more. The search has four steps:

1. A MinHash signature stands for each distinct set.
2. The forest sorts the signatures in several orders, each from another value
   on. Documents with a common prefix lie side by side and form a region. Where
   a region is crowded, it is cut where neighbours share the shortest prefixes,
   so the depth adapts to the crowd.
3. Within a region, documents whose signatures are alike are chained into
   clusters, with one row for each member and never one for each pair.
4. The documents of a cluster are compared on their full sets, which confirms
   links and separates what only looked alike.

At the threshold itself, a pair is missed with a chance of about 3 in a million:
2 that it shares no region, 1 that its signatures are not alike. More similar
pairs are safer still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.llm import words
from polltally.llm.components import components
from polltally.session import new_run_dir

SHINGLE_WORDS = 5
#: Percent of the union that linked documents share at least.
LEAST_PERCENT = 75
#: Orders of the forest, and signature values that a region shares at least.
TREES, DEPTH = 24, 3
VALUES = TREES * DEPTH
#: Share of equal signature values from which documents may be linked. All
#: orders test the same values, so a pair that fails once is lost. At a true
#: similarity of 0.75 that happens to 1.4 pairs in a million.
ALIKE = 0.5
#: Members of a region that are compared in one go.
REGION_ROWS = 2_048
#: Documents, and shingles of them, in a part of a large cluster.
PART_ROWS = 1_024
PART_SHINGLES = 500_000
_SCALE = words.mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingles, bounds of each text) of blocks of texts. The
    shingles of a text are distinct and sorted; a text with fewer words than a
    shingle has one of all its words."""
    for row, _, data, offsets in words.blocks(texts):
        data = words.LOWER[data]
        starts, ends = words.find(data, offsets, words.BY_SPACE)
        codes, at = words.hashes(data, starts, ends), np.searchsorted(starts, offsets)
        full = words.sequences(codes, SHINGLE_WORDS)
        sets = []
        for first, past in zip(at, at[1:], strict=False):
            if past - first >= SHINGLE_WORDS:
                own = np.sort(full[first:past - SHINGLE_WORDS + 1])
                sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
            else:
                sets.append(words.sequences(codes[first:past], past - first)[:past - first])
        yield row, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each set, by row; zero for an empty set."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, VALUES), np.uint32)
    if len(full):
        for k, scale in enumerate(_SCALE):
            out[full, k] = np.minimum.reduceat(values * scale, bounds[full]) >> np.uint64(32)
    return out


def _summaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, 128-bit name and signature of each text's shingle set."""
    for texts in batches:
        size, name, signed = [], [], []
        for _, values, bounds in shingles(texts):
            full = np.flatnonzero(np.diff(bounds))
            both = np.zeros((len(bounds) - 1, 2), np.uint64)
            if len(full):
                both[full, 0] = np.add.reduceat(values, bounds[full])
                both[full, 1] = np.add.reduceat(words.mix(values), bounds[full])
            size.append(np.diff(bounds))
            name += [x.tobytes() for x in both]
            signed += [x.tobytes() for x in signatures(values, bounds)]
        yield pa.StructArray.from_arrays([pa.array(np.concatenate(size or [np.empty(0, np.int64)]).astype(np.int64)),
                                          pa.array(name, pa.binary()), pa.array(signed, pa.binary())],
                                         ["n_shingles", "name", "signature"])


def _shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([values[a:b].tobytes() for _, values, bounds in shingles(texts)
                        for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())


def _regions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each order of the forest, the hash of a signature's first values."""
    for signed in batches:
        values = np.frombuffer(b"".join(signed.to_pylist()), np.uint32).reshape(len(signed), TREES, DEPTH).astype(np.uint64)
        key = np.tile(np.arange(TREES, dtype=np.uint64), (len(signed), 1))
        for k in range(DEPTH):
            key = words.mix(key + values[:, :, k] * _SCALE[0])
        offsets = pa.array(np.arange(len(signed) + 1, dtype=np.int32) * TREES)
        yield pa.ListArray.from_arrays(offsets, pa.array(key.view(np.int64).ravel()))


def _chain(alike, n: int) -> Iterator[np.ndarray]:
    """Connected members among ``n``; ``alike(i, others)`` flags the others
    that are linked to member i."""
    left = np.ones(n, dtype=bool)
    while left.any():
        group = [int(np.argmax(left))]
        left[group[0]] = False
        for i in group:
            others = np.flatnonzero(left)
            if not len(others):
                break
            near = others[alike(i, others)]
            left[near] = False
            group += near.tolist()
        yield np.array(group)


def _cluster_rows(region_rows: int):
    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links (member, smallest member) within regions, which arrive in order."""
        region, ids, signed = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, VALUES), np.uint32)

        def linked(ids: np.ndarray, signed: np.ndarray) -> Iterator[np.ndarray]:
            for group in _chain(lambda i, others: (signed[others] == signed[i]).mean(1) >= ALIKE, len(ids)):
                own = np.unique(ids[group])
                if len(own) > 1:
                    yield np.stack([own[1:], np.full(len(own) - 1, own[0])])

        def cut(last: bool) -> Iterator[np.ndarray]:
            """Regions that are complete, or the part of a crowded one before its
            weakest neighbours."""
            nonlocal region, ids, signed
            while len(ids):
                end = int(np.searchsorted(region != region[0], True)) if region[-1] != region[0] else len(ids)
                if end == len(ids) and not last and end <= region_rows:
                    return
                if end > region_rows:
                    half = region_rows // 2
                    prefix = np.cumprod(signed[half:region_rows] == signed[half + 1:region_rows + 1], axis=1).sum(1)
                    end = half + 1 + int(np.argmin(prefix))
                yield from linked(ids[:end], signed[:end])
                region, ids, signed = region[end:], ids[end:], signed[end:]

        def batch_of(found: list[np.ndarray]) -> pa.RecordBatch:
            both = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

        for batch in batches:
            region = np.concatenate([region, batch["region"].to_numpy()])
            ids = np.concatenate([ids, batch["id"].to_numpy()])
            new = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
            signed = np.concatenate([signed, new])
            yield batch_of(list(cut(False)))
        yield batch_of(list(cut(True)))

    return cluster


def _exact_links(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        """Links that connect what is similar among the sets of a task."""
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        size = np.array([len(x) for x in sets])
        # A shingle held once is in no intersection.
        _, slot, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(seen > 1) - 1
        row, kept = np.repeat(np.arange(len(ids)), size), seen[slot] > 1
        row, column = row[kept], shared[slot[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        width = 4_096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            lo, hi = np.searchsorted(column, [first, first + width])
            held = np.zeros((len(ids), width), np.float32)
            held[row[lo:hi], column[lo:hi] - first] = 1
            common += held @ held.T
        near = lambda i, others: 100 * common[i, others] >= percent * (size[i] + size[others] - common[i, others])
        links = [(a, ids[g].min()) for g in _chain(near, len(ids)) for a in ids[g] if a != ids[g].min()]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          least_percent: int = LEAST_PERCENT, region_rows: int = REGION_ROWS,
                          part_rows: int = PART_ROWS) -> DataFrame:
    """One row for each row of ``documents``: (``key``, ``n_shingles``,
    ``component_id``).

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than five words has one shingle of all its words; a null
    text or one without words has none and is linked with nothing. Documents are
    linked when 100 * intersection >= ``least_percent`` * union of their distinct
    shingles. ``component_id`` is the smallest key that links lead to, the
    document's own included. Rows that share a key count as one document with
    the links of all its rows. The key is a whole number. A row without one is
    linked with nothing, and its ``component_id`` is null.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("t"))
    known = F.arrow_udf(_summaries, "struct<n_shingles: bigint, name: binary, signature: binary>")
    known = stored(texts.select("id", known("t").alias("s")).select("id", "s.*"), "summaries")

    # Equal sets are one from here on, under their smallest id.
    linkable = known.where("n_shingles > 0 and id is not null")
    sets = stored(linkable.groupBy("name").agg(
        F.min(F.struct("id", "n_shingles", "signature")).alias("s")).select("name", "s.*"), "sets")
    placed = sets.select("id", F.explode(F.arrow_udf(_regions, "array<bigint>")("signature")).alias("region"))
    shared = placed.groupBy("region").count().where("count > 1").select("region")
    placed = placed.join(shared, "region").join(sets.select("id", "signature"), "id")
    chained = placed.repartitionByRange("region", "signature").sortWithinPartitions("region", "signature").select(
        "region", "id", "signature").mapInArrow(_cluster_rows(region_rows), "a bigint, b bigint")
    clusters = components(chained)

    # Large clusters are dealt into parts; every two parts meet in one task.
    sized = clusters.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / part_rows, F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"))
    dealt = clusters.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    full = texts.join(dealt.select(F.col("node").alias("id"), "component", "parts", "part"), "id")
    full = full.join(sets.select("id"), "id", "left_semi").select(
        "id", "component", "parts", "part", F.arrow_udf(_shingle_sets, "binary")("t").alias("shingles"))
    pairs = full.withColumn("other", other).select(
        "component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "id", "shingles")
    links = pairs.groupBy("component", "x", "y").applyInArrow(_exact_links(least_percent), "a bigint, b bigint")

    # Rows of one id with different sets, and ids of equal sets, are links too.
    named = linkable.select("id", "name").join(sets.select("name", F.col("id").alias("first")), "name")
    equal = named.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(equal))
    return known.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
