"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the five-byte pieces inside them, so a
slur is known by its stem in languages that inflect it. Each term has a weight
and a short vector; a text's score is the sum of its terms' weights plus the
products of all pairs of its terms' vectors. The pairs catch what a sum of
weights cannot: two terms that are harmless apart and toxic together, such as
an insult and the mention of a group.

Learning uses a bounded sample of the labelled rows, balanced between the
classes and corrected for it, and runs in one task on term numbers only.
Penalties remove the terms that do not help, so scores of long texts do not
drift and the model sent to the workers stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.llm import words

#: Most labelled texts that a model learns from.
SAMPLE_ROWS = 8_000
PIECE_BYTES = 5
BITS = 22
FACTORS = 4
PASSES = 8
#: Small samples are passed more often, for so many steps at least.
LEAST_STEPS = 240
#: A term must occur in so many sampled texts.
LEAST_TEXTS = 10
#: Slopes below these count as noise, of a weight and of a vector.
PENALTY = 1e-3
PAIR_PENALTY = 1e-2
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.where(words.ALPHANUMERIC, words.LOWER, 32).astype(np.uint8)


def _terms(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, term) of the distinct terms of blocks of texts;
    with ``wanted``, a flag for each term number, of those terms alone."""
    for row, end, data, offsets in words.blocks(texts):
        # Words are framed by spaces, also at the edges of a text.
        framed = np.full(len(data) + len(offsets) + PIECE_BYTES, 32, np.uint8)
        owner = np.repeat(np.arange(end - row), np.diff(offsets))
        framed[np.arange(len(data)) + owner + 1] = _SPACE[data]
        begins = offsets + np.arange(len(offsets))
        starts, ends = words.find(framed, np.array([0, len(framed)]), words.BY_SPACE)
        piece = np.zeros(len(framed) - PIECE_BYTES + 1, np.uint64)
        gap = framed == 32
        inner = np.zeros(len(piece), dtype=bool)
        for k in range(PIECE_BYTES):
            piece = (piece << np.uint64(8)) | framed[k:k + len(piece)]
            if 0 < k < PIECE_BYTES - 1:
                inner |= gap[k:k + len(piece)]
        at = np.flatnonzero(~inner)
        term = np.concatenate([piece[at] * _GOLD, words.hashes(framed, starts, ends)]) >> np.uint64(64 - BITS)
        at, term = np.concatenate([at, starts]), term.astype(np.int64)
        if wanted is not None:
            keep = wanted[term]
            at, term = at[keep], term[keep]
        pair = np.sort(((np.searchsorted(begins, at, "right") - 1) << BITS) | term)
        pair = pair[np.diff(pair, prepend=-1) > 0]
        pair = pair[pair >> BITS < end - row]
        yield row, end - row, pair >> BITS, pair & ((1 << BITS) - 1)


def _term_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out = []
        for _, n, row, term in _terms(texts):
            out += [x.astype(np.uint32).tobytes() for x in np.split(term, np.searchsorted(row, np.arange(1, n)))]
        yield pa.array(out, pa.binary())


@dataclass
class Model:
    """``terms`` are sorted term numbers with a weight and a vector each.
    ``share`` is that of label 1, which a text with none of the terms gets."""

    share: float
    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, n: int, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of ``n`` texts whose distinct terms are ``terms[at]`` by ``row``."""
        linear = np.bincount(row, self.weights[at], n)
        pairs = np.zeros(n)
        for v in self.vectors.T:
            pairs += np.bincount(row, v[at], n) ** 2 - np.bincount(row, v[at] ** 2, n)
        return self.bias + linear + pairs / 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(lists: list[np.ndarray], labels: np.ndarray, share: float, seed: int = 7) -> Model:
    """Learn from the distinct terms of texts and their 0/1 labels. ``share``
    is the share of label 1 among all labelled rows, sampled or not."""
    prior = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    none = np.empty(0, np.int64)
    if not 0 < labels.sum() < len(labels):
        return Model(share, prior, none, none.astype(float), np.empty((0, FACTORS)))
    seen = np.zeros(1 << BITS, np.int32)
    for own in lists:  # distinct terms each
        seen[own] += 1
    terms = np.flatnonzero((seen >= LEAST_TEXTS) & (seen < len(lists)))
    slot = np.full(1 << BITS, -1, np.int32)
    slot[terms] = np.arange(len(terms))
    kept = [own[own >= 0] for own in (slot[x] for x in lists)]
    at, bounds = np.concatenate(kept), np.cumsum([0, *map(len, kept)])
    del kept, slot, seen
    rng = np.random.default_rng(seed)
    model = Model(share, 0.0, terms, np.zeros(len(terms)), rng.normal(0, 0.02, (len(terms), FACTORS)))
    seen_w, seen_v = np.full(len(terms), 1e-6), np.full((len(terms), FACTORS), 1e-6)
    rate, batch = 0.1, 256
    for _ in range(max(PASSES, LEAST_STEPS * batch // len(lists))):
        order = rng.permutation(len(lists))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            _, member = words.expand(bounds[chosen], bounds[chosen + 1])
            r = np.repeat(np.arange(len(chosen)), bounds[chosen + 1] - bounds[chosen])
            t = at[member]
            error = (_sigmoid(model.log_odds(len(chosen), r, t)) - labels[chosen]) / len(chosen)
            slope = np.bincount(t, error[r], len(terms))
            model.bias -= rate * error.sum()
            for f in range(FACTORS):
                v = model.vectors[:, f]
                total = np.bincount(r, v[t], len(chosen))
                g = np.bincount(t, (error * total)[r], len(terms)) - v * slope
                seen_v[:, f] += g * g
                v -= rate / 2 * g / np.sqrt(seen_v[:, f])
            seen_w += slope * slope
            model.weights -= rate * slope / np.sqrt(seen_w)
            # Penalties: a term whose slope stays small goes back to zero.
            model.weights = np.sign(model.weights) * np.maximum(np.abs(model.weights) - rate * PENALTY / np.sqrt(seen_w), 0)
            norm = np.sqrt((model.vectors ** 2).sum(1)) + 1e-12
            model.vectors *= np.maximum(1 - rate * PAIR_PENALTY / np.sqrt(seen_v.mean(1)) / norm, 0)[:, None]
    held = (model.weights != 0) | (model.vectors != 0).any(1)
    sampled = labels.mean()
    return Model(share, model.bias + prior - float(np.log(sampled / (1 - sampled))),
                 terms[held], model.weights[held], model.vectors[held])


_MODEL = "bias double, terms binary, weights binary, vectors binary"


def _fit_sample(share: float):
    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("k", "ascending"), ("y", "ascending")])
        model = fit([np.frombuffer(x.as_buffer(), np.uint32) for x in rows["terms"]], rows["y"].to_numpy().astype(float), share)
        return pa.table({"bias": [model.bias], "terms": [model.terms.tobytes()], "weights": [model.weights.tobytes()],
                         "vectors": [model.vectors.tobytes()]})

    return learn


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from labelled texts; ``labels`` has ``key`` and a 0/1 ``label``.

    At most ``sample_rows`` rows are used, half of each label if there are as
    many, chosen by a hash of the key. Null keys or labels are left out; a null
    text counts as empty. Without both labels the model is their plain share.
    """
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where(
        F.col("k").isNotNull() & F.col("y").isin(0, 1))
    counts = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = None
    for y in (0, 1):
        most = sample_rows - min(sample_rows // 2, counts.get(1 - y, 0))
        part = known.where(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    listed = F.arrow_udf(_term_lists, "binary")
    # The sample is small by its own bound, so the texts stay where they are.
    sample = (documents.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t")).join(F.broadcast(chosen), "k")
              .select(F.col("k").cast("string").alias("k"), "y", listed("t").alias("terms")))
    learned = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_fit_sample(share), _MODEL).first()
    if learned is None:
        return fit([], np.empty(0), share)
    read = lambda name: np.frombuffer(learned[name])
    return Model(share, learned.bias, np.frombuffer(learned.terms, np.int64), read("weights"), read("vectors").reshape(-1, FACTORS))


def _scorer(shared) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model: Model = shared.value
        wanted = np.zeros(1 << BITS, dtype=bool)
        wanted[model.terms] = True
        for texts in batches:
            out = np.full(len(texts), model.share)
            for first, n, row, term in _terms(texts, wanted):
                scores = _sigmoid(model.log_odds(n, row, np.searchsorted(model.terms, term)))
                some = np.unique(row)
                out[first + some] = scores[some]
            yield pa.array(out)

    return score


def score_toxicity(documents: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``: how likely the whole text is toxic, from 0 to 1.

    A text without any term of the model, such as a null or empty one, gets the
    share of toxic texts among the labelled ones. All rows and
    columns stay; a column named ``out`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn(out, F.arrow_udf(_scorer(shared), "double")(F.col(text).cast("string")))
