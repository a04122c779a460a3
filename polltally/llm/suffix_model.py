"""Score texts with a probabilistic suffix tree over words.

The tree holds contexts of different lengths. A context enters it when it is
common and its next words are distributed unlike those of its own suffix
(a divergence test); only contexts in the tree are tried with one more word.
Each context has the smoothed probabilities of its repeated next words and
leaves the rest to its suffix, in proportion, so that all probabilities add up
to one. A token is scored by the longest context that its text matches.

Fixed counts decide what is kept, so the tree grows with the training texts. It
is never in one place: contexts and next words are tables in the shared folder.
The logarithm of a text's probability is a sum over its word sequences, where a
sequence adds what it changes as a context and as a context with a next word.
So texts are scored in three steps: packs of texts list their distinct
sequences, the slices of the tree answer with what each one adds, and each pack
adds up the answers. Sequences and answers travel as sorted arrays, not as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polltally.llm import words
from polltally.llm.scratch import Scratch, freed_shuffles

#: Longest context in words.
DEPTH = 4
#: Times that a context, and a next word after it, occur at least.
LEAST_CONTEXT, LEAST_NEXT = 50, 2
#: Weight of the shorter context, in tokens.
SMOOTHING = 20.0
#: Least divergence from the shorter context, in nats for each token.
DIVERGENCE = 0.01
#: Added to each count of the word frequencies that all else builds on.
ADDED = 0.1

#: Stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
_HELD = 2_000_000
#: Bytes of text that are scored in one go.
PACK_BYTES = 16 << 20
#: Sequences in a slice of the tree, about.
SLICE_CODES = 1 << 18
#: Training tokens for each slice in which next words are counted, about.
SLICE_TOKENS = 1 << 20
_MOST_BITS = 28


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token codes, bounds of each text); every text ends with END."""
    for row, _, data, offsets in words.blocks(texts):
        data = words.LOWER[data]
        starts, ends = words.find(data, offsets, words.BY_SPACE)
        at = np.searchsorted(starts, offsets)
        codes = np.full(len(starts) + len(offsets) - 1, END)
        codes[np.arange(len(starts)) + np.repeat(np.arange(len(offsets) - 1), np.diff(at))] = words.hashes(data, starts, ends)
        yield row, codes, at + np.arange(len(at))


def _unique(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct codes in order, how often each comes). Sorting plain integers
    is many times faster than finding their order, or hashing them."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, np.int64)
    return codes[first], np.diff(first, append=len(codes))


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up the counts, which come first, of equal codes, which come second."""
    n, key, *columns = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return np.add.reduceat(n[order], first), key[first], *(c[order[first]] for c in columns)


def _summed(values: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Counts, codes and further columns, added up within a task."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in values:
        if len(part[0]):
            held.append(_joined([part]))
        if sum(len(x[0]) for x in held) > _HELD:
            held = [_joined(held)]
            if len(held[0][0]) > _HELD // 2:
                yield held.pop()
    if held:
        yield _joined(held)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, found) of values in a sorted table."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class _Places:
    """Places in a sorted table of codes. Codes are spread evenly, so their first
    bits lead next to the place, which is many times faster than a binary search."""

    def __init__(self, table: np.ndarray):
        bits = max(1, len(table).bit_length())
        self.table, self.shift = np.append(table, ~np.uint64(0)), np.uint64(64 - bits)
        self.first = np.concatenate([[0], np.cumsum(np.bincount((table >> self.shift).astype(np.int64), minlength=1 << bits))]).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, found) of values, as by a binary search."""
        at = self.first[(wanted >> self.shift).astype(np.int64)]
        left = np.flatnonzero(self.table[at] < wanted)
        while len(left):
            at[left] += 1
            left = left[self.table[at[left]] < wanted[left]]
        return at, (self.table[at] == wanted) & (at < len(self.table) - 1)


def _code(context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Code of a word sequence, from the codes without its last and its first word."""
    return words.mix(words.mix(context + words._M1) + lower)


def _sequences(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(place of the last word, code, code without the last word, code without
    the first) of all sequences of 2, 3, ... words. The end of the text before
    comes before a text, and nothing before that."""
    code = np.concatenate([[END], codes])
    ended, last = code == END, np.arange(1, len(code))
    for size in range(2, longest + 1):
        context, lower = code[last - 1], code[last]
        own = _code(context, lower)
        yield last - 1, own, context, lower
        code = np.zeros(len(code), np.uint64)
        code[last] = own
        last = last[last >= size]
        last = last[~ended[last - size + 1]]


class Sieve:
    """Tells most codes that a table lacks, by two bits for each code. Its size is
    bounded; where it is crowded, more codes pass and are left to the join with
    the table."""

    def __init__(self, codes: DataFrame):
        self.bits = bits = min(_MOST_BITS, max(16, (16 * codes.count()).bit_length()))

        def fill(group: pa.Table) -> pa.Table:
            held = np.zeros(1 << bits - 8, dtype=bool)
            code, within = group["code"].to_numpy().view(np.uint64), np.uint64(len(held) - 1)
            held[code >> np.uint64(64 - bits) & within] = True
            held[code & within] = True
            return pa.table({"slice": group["slice"][:1], "held": pa.array([np.packbits(held).tobytes()], pa.binary())})

        self.held = np.zeros((256, 1 << bits - 11), np.uint8)
        with freed_shuffles(codes.sparkSession):
            sliced = codes.select("code", F.shiftrightunsigned("code", 56).cast("int").alias("slice"))
            for row in sliced.groupBy("slice").applyInArrow(fill, "slice int, held binary").toArrow().to_pylist():
                self.held[row["slice"]] = np.frombuffer(row["held"], np.uint8)

    def passes(self, codes: np.ndarray) -> np.ndarray:
        at = codes >> np.uint64(64 - self.bits)
        out = self._set(at)
        left = np.flatnonzero(out)
        within = np.uint64((1 << self.bits - 8) - 1)
        out[left] = self._set(at[left] & ~within | codes[left] & within)
        return out

    def _set(self, at: np.ndarray) -> np.ndarray:
        at = at.astype(np.int64)
        return (self.held.ravel()[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


@dataclass
class TextModel:
    """A suffix tree and the counts of all training words."""

    scores: DataFrame    # slice, codes, counts, values: what each sequence adds to a text
    slice_bits: int      # first bits of a code, which name its slice
    sieve: Sieve
    tokens: int
    scale: float         # what an added-up count is divided by
    depth: int
    contexts: DataFrame | None = None  # code, rest: log10 of what a shorter context's probability is scaled by
    entries: DataFrame | None = None   # code, log: log10 probability of the last word after the others


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, codes, _ in _tokens(batch["t"]):
                codes, n = _unique(codes)
                yield n, codes, codes

    for n, codes, _ in _summed(found()):
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])


def _next_words(contexts, lowers, length: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contexts with a next word, as arrays for each slice of their codes."""
        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for _, codes, _ in _tokens(batch["t"]):
                    *_, (_, code, context, lower) = _sequences(codes, length + 1)
                    kept = np.flatnonzero(contexts.value.passes(context))
                    kept = kept[lowers.value.passes(lower[kept])]
                    yield np.ones(len(kept), np.int64), code[kept], context[kept], lower[kept]

        for n, code, context, lower in _summed(found()):
            at = (code >> np.uint64(64 - bits)).astype(np.int32)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            for a, b in zip(first, [*first[1:], len(at)], strict=True):
                # Equal contexts side by side take little room in the shuffle.
                order = a + np.argsort(context[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(at[a:a + 1]), *(pa.array([x[order].tobytes()], pa.binary())
                                                                           for x in (context, lower, n))], ["slice", "context", "lower", "n"])

    return count


def _repeated(group: pa.Table) -> pa.Table:
    """The contexts with a next word of one slice that come often enough."""
    context, lower, n = (np.frombuffer(b"".join(group[k].to_pylist()), t) for k, t in (
        ("context", np.uint64), ("lower", np.uint64), ("n", np.int64)))
    n, _, context, lower = _joined([(n, _code(context, lower), context, lower)])
    often = n >= LEAST_NEXT
    return pa.table({"context": context[often].view(np.int64), "lower": lower[often].view(np.int64), "n": n[often]})


def _codes(contexts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for context, lower in contexts:
        yield pa.array(_code(context.to_numpy().view(np.uint64), lower.to_numpy().view(np.uint64)).view(np.int64))


def _slice(code: str, bits: int) -> Column:
    return F.shiftrightunsigned(code, 64 - bits).cast("int").alias("slice")


def _packed(group: pa.Table) -> pa.Table:
    """A slice of the tree as one row of arrays, sorted by code."""
    code, count, value = (group[x].to_numpy() for x in ("code", "n", "value"))
    code = code.view(np.uint64)
    order = np.argsort(code)
    code, count, value = code[order], count[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    arrays = code[first], np.add.reduceat(count, first), np.add.reduceat(value, first).astype(np.float32)
    return pa.table({"slice": group["slice"][:1], **{k: pa.array([x.tobytes()], pa.binary()) for k, x in zip(
        ("codes", "counts", "values"), arrays, strict=True)}})


def learn(texts: DataFrame, text: str = "text", depth: int = DEPTH, least_context: int = LEAST_CONTEXT,
          keep_tree: bool = False) -> TextModel:
    """Learn from all rows of ``texts``; a null text counts as empty.
    ``keep_tree`` leaves the contexts and next words as tables to look into."""
    spark = texts.sparkSession
    scratch = Scratch(spark, "suffix-model")
    body = texts.select(F.col(text).cast("string").alias("t"))
    counts = scratch.store(body.mapInArrow(_word_counts, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    scale = tokens + ADDED * (distinct + 1)

    end = int(END.view(np.int64))
    known = counts.where(F.col("n") >= LEAST_NEXT).select(
        "code", F.log10((F.col("n") + ADDED) / scale).alias("log"), (F.col("code") == end).alias("ended"))
    tried = counts.where(F.col("n") >= least_context).select("code", F.col("n").alias("total"))
    bits = max(1, (tokens // SLICE_TOKENS).bit_length())
    contexts = spark.createDataFrame([], "code bigint, rest double")
    entries = spark.createDataFrame([], "code bigint, log float, value float")
    for length in range(1, depth + 1):
        tried = scratch.store(tried, f"{length}-tried")
        if tried.isEmpty():
            break
        # A word is at least as frequent after the shorter context, so what is not known there is rare here.
        shared = [spark.sparkContext.broadcast(Sieve(x)) for x in (tried, known)]
        pairs = body.mapInArrow(_next_words(*shared, length, bits), "slice int, context binary, lower binary, n binary")
        counted = scratch.store(pairs.groupBy("slice").applyInArrow(_repeated, "context bigint, lower bigint, n bigint"), f"{length}-counted")
        pairs = scratch.store(counted.join(known.select(F.col("code").alias("lower"), F.col("log").alias("before"), "ended"), "lower"), f"{length}-pairs")
        scratch.drop(f"{length}-counted")
        before = F.pow(F.lit(10.0), "before")
        weight = F.col("n") + SMOOTHING * before
        summed = pairs.groupBy("context").agg(F.sum(weight).alias("now"), F.sum(before).alias("before"),
                                              F.sum(weight * F.log(weight / before)).alias("apart"))
        size = F.col("total") + SMOOTHING
        left, left_before = (F.greatest(1 - x, F.lit(1e-12)) for x in (F.col("now") / size, F.col("before")))
        apart = (F.col("apart") - F.col("now") * F.log(size)) / size + left * F.log(left / left_before)
        kept = scratch.store(summed.join(tried.withColumnRenamed("code", "context"), "context").where(apart >= DIVERGENCE).select(
            "context", "total", F.log10(left / left_before).alias("rest")), f"{length}-contexts")
        log = F.log10(weight / size)
        common = (F.col("n") >= least_context) & ~F.col("ended")
        known = scratch.store(pairs.join(kept, "context").select(
            F.arrow_udf(_codes, "bigint")("context", "lower").alias("code"), F.when(common, F.col("lower")).alias("lower"), "n",
            log.cast("float").alias("log"), (log - F.col("before") - F.col("rest")).cast("float").alias("value"), "ended"), f"{length}-entries")
        scratch.drop(f"{length}-pairs", f"{length}-tried")
        contexts = contexts.unionByName(kept.select(F.col("context").alias("code"), "rest"))
        entries = entries.unionByName(known.select("code", "log", "value"))
        tried = known.where("lower is not null").join(
            kept.select(F.col("context").alias("lower")), "lower", "left_semi").select("code", F.col("n").alias("total"))

    none = F.lit(0).cast("bigint").alias("n")
    every = counts.select("code", "n", F.lit(0.0).alias("value")).unionByName(
        contexts.select("code", none, F.col("rest").alias("value"))).unionByName(
        entries.select("code", none, F.col("value").cast("double").alias("value")))
    sieve = Sieve(every.select("code"))
    bits = max(1, (every.count() // SLICE_CODES).bit_length())
    scores = scratch.store(every.withColumn("slice", _slice("code", bits)).groupBy("slice").applyInArrow(
        _packed, "slice int, codes binary, counts binary, values binary"), "scores")
    if keep_tree:
        return TextModel(scores, bits, sieve, tokens, scale, depth, contexts, entries.drop("value"))
    scratch.drop(*(scratch.made - {"scores"}))
    return TextModel(scores, bits, sieve, tokens, scale, depth)


def _packs(pack_bytes: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole rows, about ``pack_bytes`` of text in one compressed value."""
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            return pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["rows"])

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["__t"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            row = 0
            while row < len(ends):
                done = int(ends[row - 1]) if row else 0
                past = min(len(ends), int(np.searchsorted(ends, done + pack_bytes - size)) + 1)
                held.append(batch.slice(row, past - row))
                size += int(ends[past - 1]) - done
                row = past
                if size >= pack_bytes:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return pack


def _unpacked(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def _looked_up(codes: np.ndarray, sieve: Sieve, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place of the last word, code) of the longer sequences that the tree may have."""
    for last, code, _, _ in _sequences(codes, depth + 1):
        kept = sieve.passes(code)
        yield last[kept], code[kept]


def _distinct(texts: pa.Array, sieve: Sieve, depth: int) -> np.ndarray:
    """Sorted codes of all words and longer sequences that the tree may have."""
    found = [_unique(np.concatenate([codes[sieve.passes(codes)], *(c for _, c in _looked_up(codes, sieve, depth))]))[0]
             for _, codes, _ in _tokens(texts)]
    return _unique(np.concatenate([np.empty(0, np.uint64), *found]))[0]


def _thin(codes: np.ndarray) -> bytes:
    """Sorted codes as their distances, first bytes first, which compress well."""
    return np.diff(codes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _full(thin: pa.Scalar) -> np.ndarray:
    distances = np.frombuffer(thin.as_buffer(), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(distances).view(np.uint64).ravel(), dtype=np.uint64)


def _asked(shared, depth: int, bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct sequences of each pack, cut by slices of the tree."""
        for batch in batches:
            for pack, rows in zip(batch["pack"], batch["rows"], strict=True):
                codes = _distinct(_unpacked(rows)["__t"], shared.value, depth)
                at = (codes >> np.uint64(64 - bits)).astype(np.int32)
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pack.as_py()] * len(first), pa.int64()), pa.array(at[first], pa.int32()),
                     pa.array([_thin(codes[a:b]) for a, b in zip(first, [*first[1:], len(codes)], strict=True)] if len(at) else [],
                              pa.binary())], ["pack", "slice", "codes"])

    return ask


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Count and value of each code that is asked for, in the same order; a
    sequence that the tree lacks has none of both."""
    arrays = [np.frombuffer(known[k][0].as_buffer() if len(known) else b"", t) for k, t in (
        ("codes", np.uint64), ("counts", np.int64), ("values", np.float32))]
    counts, values = [], []
    for codes in asked["codes"]:
        at, found = _find(arrays[0], _full(codes))
        for out, table in ((counts, arrays[1]), (values, arrays[2])):
            own = np.zeros(len(at), table.dtype)
            own[found] = table[at[found]]
            out.append(own.tobytes())
    return pa.table({"pack": asked["pack"], "slice": asked["slice"], "counts": pa.array(counts, pa.binary()), "values": pa.array(values, pa.binary())})


def _scorer(shared, depth: int, scale: float, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(packs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _unpacked(packs["rows"][0])
        answers = answers.sort_by("slice")
        counts, values = (np.frombuffer(b"".join(answers[k].to_pylist()), t) for k, t in (("counts", np.int64), ("values", np.float32)))
        places = _Places(_distinct(rows["__t"], shared.value, depth))
        out = [np.empty((4, 0))]
        for _, codes, bounds in _tokens(rows["__t"]):
            at, found = places.find(codes)
            n, full = np.zeros(len(codes), np.int64), np.zeros(len(codes))
            n[found], full[found] = counts[at[found]], values[at[found]]
            own = np.log10((n + ADDED) / scale)
            full += own
            for last, code in _looked_up(codes, shared.value, depth):
                full[last] += values[places.find(code)[0]]
            out.append(np.stack([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in ((n > 0).astype(np.int64), own, full))]))
        size, seen, own, full = np.concatenate(out, axis=1)
        return pa.table([*(rows[x] for x in names), size.astype(np.int64), seen.astype(np.int64), own, full],
                        [*names, "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(documents: DataFrame, model: TextModel, text: str = "text", pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Add what the model says of each whole text.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case,
    and one end. Added columns: ``n_tokens``; ``n_known``, those that the
    training texts hold; ``base_score``, the log10 probability by word frequency
    alone; ``score``, by the suffix tree. A null or empty text has its end only.
    The texts themselves are left out. All other columns stay, repeated rows
    too; columns of these names are replaced.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "text-scores")
    others = documents.drop(text, "n_tokens", "n_known", "base_score", "score")
    framed = documents.withColumn("__t", F.col(text).cast("string")).select(*others.columns, "__t")
    packs = scratch.store(framed.mapInArrow(_packs(pack_bytes), "rows binary").select(
        F.monotonically_increasing_id().alias("pack"), "rows"), "packs")
    shared = spark.sparkContext.broadcast(model.sieve)
    asked = packs.mapInArrow(_asked(shared, model.depth, model.slice_bits), "pack bigint, slice int, codes binary")
    answers = scratch.store(asked.groupBy("slice").cogroup(model.scores.groupBy("slice")).applyInArrow(
        _answer, "pack bigint, slice int, counts binary, values binary"), "answers")
    added = "n_tokens bigint, n_known bigint, base_score double, score double"
    schema = StructType([*others.schema, *StructType.fromDDL(added)])
    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        _scorer(shared, model.depth, model.scale, others.columns), schema)
