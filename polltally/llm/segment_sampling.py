"""Sample subword segmentations of texts, and join pieces back into text.

A SentencePiece vocabulary cuts a text in many ways. This operator draws some of
them without replacement, each as likely as its pieces: Gumbel top-k sampling.
Every segmentation has its log-probability plus Gumbel noise, and the k highest
are the sample. They are found without listing the others by an A* search:

* the lattice of each word has the total probability of all ways to finish from
  each byte, so a partial segmentation is rated exactly;
* an entry of the agenda is a set of segmentations: those that agree with a
  sample up to some word and differ there. Its noisy maximum is drawn at once,
  below that of the set it came from;
* the best entry gives the next sample, and its rest goes back as new entries.

Noise comes from a hash of the row's key, so a row has the same samples on any
cluster. Spaces count as in the vocabulary: a text gets one in front, which
decoding removes. Bytes without a piece are pieces of their own, so each
segmentation decodes to the exact text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polltally.llm import words

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
#: Words whose lattices a task keeps, about 0.4 kB each.
KEPT_WORDS = 120_000
_STEPS = words.mix(np.arange(1, 257, dtype=np.uint64))
_ADDED = 20_000
_SPACE, _LINE = 0x20, 0x0A
_SAMPLE = "array<struct<pieces: array<int>, log_probability: double, log_inclusion: double>>"


@dataclass
class Vocabulary:
    """Pieces as bytes, with a space for SentencePiece's word mark. The
    vocabulary ranks its pieces; probabilities follow the ranks by Zipf's law."""

    pieces: list[bytes]
    hashes: np.ndarray  # sorted, of all beginnings of pieces that text can match
    ids: np.ndarray     # their piece, or -1 where only longer ones have one
    begin: np.ndarray   # where the hashes with each first 20 bits start
    bytes_at: int       # id of the piece for byte 0
    logs: np.ndarray
    longest: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        pieces, usable = [], []
        for i in range(model.get_piece_size()):
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
            piece = model.id_to_piece(i)
            pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() if plain else b"")
            if plain:
                usable.append(i)
        rank = np.full(len(pieces), len(pieces))
        rank[sorted(usable, key=lambda i: -model.get_score(i))] = np.arange(len(usable))
        logs = -np.log(rank + 2.0)
        begun = {pieces[i][:n]: -1 for i in usable for n in range(1, len(pieces[i]) + 1)} | {pieces[i]: i for i in usable}
        hashed = _hash(list(begun))
        order = np.argsort(hashed)
        begin = np.searchsorted(hashed[order], np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        return cls(pieces, np.append(hashed[order], ~np.uint64(0)), np.append(np.array(list(begun.values()))[order], -1), begin,
                   model.piece_to_id("<0x00>"), logs - np.log(np.exp(logs).sum()), max(len(pieces[i]) for i in usable))

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece or -1, whether a piece begins so) of hashed bytes."""
        at = self.begin[(hashed >> np.uint64(44)).astype(np.int64)]
        later = np.flatnonzero(self.hashes[at] < hashed)
        while len(later):
            at[later] += 1
            later = later[self.hashes[at[later]] < hashed[later]]
        begins = self.hashes[at] == hashed
        return np.where(begins, self.ids[at], -1), begins


def _hash(values: list[bytes]) -> np.ndarray:
    ends = np.cumsum([0, *map(len, values)])
    return words.hashes(np.frombuffer(b"".join(values), np.uint8), ends[:-1], ends[1:])


def _in(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, found) of values in a sorted table."""
    at = np.minimum(np.searchsorted(table, values), max(0, len(table) - 1))
    return at, table[at] == values if len(table) else np.zeros(len(values), dtype=bool)


class Lattices:
    """Arcs of the lattices of distinct words. A node is a byte of a word; its
    arcs have the probability that a segmentation goes on with their piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.known, self.starts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.first = np.zeros(1, np.int64)  # arcs of node n: first[n] to first[n + 1]
        self.upto, self.logs = np.empty(0, np.float32), np.empty(0, np.float32)
        self.piece, self.to = np.empty(0, np.int32), np.empty(0, np.int32)  # to: -1 at a word's end

    def place(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """First node of each word, with new words added."""
        hashed = words.hashes(data, starts, ends)
        at, found = _in(self.known, hashed)
        if not found.all():
            if len(self.known) > KEPT_WORDS:
                self.clear()
                found[:] = False
            new = np.flatnonzero(~found)
            value, first = np.unique(hashed[new], return_index=True)
            for lo in range(0, len(value), _ADDED):
                own = new[first[lo:lo + _ADDED]]
                self._add(data, starts[own], ends[own], value[lo:lo + _ADDED])
            at, _ = _in(self.known, hashed)
        return self.starts[at]

    def _add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashed: np.ndarray) -> None:
        v, size = self.vocabulary, ends - starts
        owner, source = words.expand(starts, ends)
        text = data[source]
        past = np.cumsum(size)[owner]  # end of the word of each node
        lead = (text & 0xC0) != 0x80
        going = np.flatnonzero(lead)
        arcs, arcs_of = [], np.zeros(len(text), np.int32)
        covered = np.zeros(len(text), dtype=bool)
        char = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)

        def add(node: np.ndarray, piece: np.ndarray, length: int) -> None:
            arcs.append((node, piece, length, arcs_of[node]))
            arcs_of[node] += 1

        for length in range(1, v.longest + 1):
            going = going[going + length <= past[going]]
            ids, begins = v.find(words.hashes(text, going, going + length))
            found = ids >= 0
            add(going[found], ids[found], length)
            covered[going[found & (char[going] == length)]] = True
            going = going[begins]
        # Characters without a piece go byte by byte.
        first = np.maximum.accumulate(np.where(lead, np.arange(len(text)), 0))
        single = np.flatnonzero(~covered[first])
        add(single, v.bytes_at + text[single].astype(np.int64), 1)

        # Arcs by node, the longest first: it is mostly the likeliest.
        begin = np.cumsum(arcs_of, dtype=np.int64) - arcs_of
        piece, to = np.empty(int(arcs_of.sum()), np.int32), np.empty(int(arcs_of.sum()), np.int64)
        for node, ids, length, turn in arcs:
            at = begin[node] + arcs_of[node] - 1 - turn
            piece[at], to[at] = ids, node + length
        owner = np.repeat(np.arange(len(text)), arcs_of)
        # log of the total probability of all ways to finish, from the ends on
        finish, weight = np.full(len(text) + 1, -np.inf), v.logs[piece]
        ended = to == past[owner]
        left = np.where(arcs_of > 0, past - np.arange(len(text)), 0)
        by_left = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        steps = np.flatnonzero(np.diff(left[by_left], prepend=0))
        for lo, hi in zip(steps, [*steps[1:], len(by_left)], strict=True):
            node = by_left[lo:hi]
            _, at = words.expand(begin[node], begin[node] + arcs_of[node])
            weight[at] += np.where(ended[at], 0.0, finish[to[at]])
            finish[node] = np.logaddexp.reduceat(weight[at], np.cumsum(arcs_of[node]) - arcs_of[node])
        logs = weight - finish[owner]
        total = np.cumsum(np.exp(logs))
        share = total - np.repeat((total - np.exp(logs))[begin[arcs_of > 0]], arcs_of[arcs_of > 0])
        share[(begin + arcs_of - 1)[arcs_of > 0]] = 2.0
        nodes = len(self.first) - 1
        self.upto = np.concatenate([self.upto, share.astype(np.float32)])
        self.logs = np.concatenate([self.logs, logs.astype(np.float32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.to = np.concatenate([self.to, np.where(ended, -1, to + nodes).astype(np.int32)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(arcs_of)])
        known = np.concatenate([self.known, hashed])
        order = np.argsort(known, kind="stable")
        self.known, self.starts = known[order], np.concatenate([self.starts, nodes + np.cumsum(size) - size])[order]

    def draw(self, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation for each word: (pieces, bounds by word, log-probability)."""
        going, node = np.arange(len(starts)), starts
        logs, count, steps = np.zeros(len(starts)), np.zeros(len(starts), np.int64), []
        while len(going):
            arc, u = self.first[node], _uniform(seeds[going], len(steps))
            later = np.flatnonzero(self.upto[arc] <= u)
            while len(later):
                arc[later] += 1
                later = later[self.upto[arc[later]] <= u[later]]
            steps.append((going, self.piece[arc]))
            logs[going] += self.logs[arc]
            count[going] += 1
            node = self.to[arc]
            going, node = going[node >= 0], node[node >= 0]
        bounds = np.concatenate([[0], np.cumsum(count)])
        pieces = np.empty(bounds[-1], np.int32)
        for step, (word, piece) in enumerate(steps):
            pieces[bounds[word] + step] = piece
        return pieces, bounds, logs

    def draw_other(self, start: int, taken: list[tuple[tuple, float]], seeds: np.ndarray) -> tuple[tuple, float]:
        """A segmentation of one word that is none of ``taken`` (pieces, log)."""
        node, log, pieces, here = int(start), 0.0, [], taken
        while node >= 0:
            lo, hi = int(self.first[node]), int(self.first[node + 1])
            logs, ids, to = self.logs[lo:hi].tolist(), self.piece[lo:hi].tolist(), self.to[lo:hi].tolist()
            shares = []
            for arc, piece in enumerate(ids):
                gone = [(path, p) for path, p in here if path[len(pieces)] == piece] if here else []
                whole = to[arc] < 0 and bool(gone)
                shares.append(0.0 if whole else max(0.0, math.exp(logs[arc]) - sum(math.exp(p - log) for _, p in gone)))
            u, arc = float(_uniform(seeds, len(pieces))[0]) * sum(shares), 0
            while arc < len(shares) - 1 and (u >= shares[arc] or not shares[arc]):
                u, arc = u - shares[arc], arc + 1
            while not shares[arc] and any(shares):
                arc -= 1
            # Those of ``taken`` that begin with the pieces so far.
            here = [(path, p) for path, p in here if path[len(pieces)] == ids[arc]]
            pieces.append(ids[arc])
            log, node = log + logs[arc], to[arc]
        return tuple(pieces), log


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds and the step alone."""
    return ((words.mix(seeds + _STEPS[step % len(_STEPS)] + np.uint64(step)) >> np.uint64(34)) + 0.5) * 2.0 ** -30


def _gumbel_below(log: np.ndarray, bound: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``log``, given that it is below ``bound``."""
    noise = log - np.log(-np.log(u))
    return np.minimum(bound, noise) - np.log1p(np.exp(-np.abs(bound - noise)))


def _search(lattices: Lattices, nodes: np.ndarray, at: np.ndarray, seeds: np.ndarray, k: int) -> list[list[tuple]]:
    """For each text, (pieces, log-probability, log inclusion probability) of up
    to k distinct segmentations. The words of text i start at the lattice nodes
    ``nodes[at[i]:at[i + 1]]``. All texts take each step together."""
    n = len(at) - 1
    full = np.flatnonzero(np.diff(at))
    owner = np.repeat(np.arange(n), np.diff(at))
    number = np.arange(len(nodes)) - at[owner]
    noise = words.mix(seeds[owner] + number.astype(np.uint64) * words._M2)
    bound = -np.log(-np.log(_uniform(words.mix(seeds), 0)))
    origin = np.zeros(n, np.int64)
    agendas: list[list] = [[] for _ in range(n)]   # (noisy maximum, sample, word, segmentations taken there)
    taken: list[list] = [[] for _ in range(n)]
    found: list[list] = [[] for _ in range(n)]     # (pieces, bounds of words) of each sample
    chances = []                                   # log-probability of each word, by sample
    going = np.arange(n)
    pieces, bounds, logs = lattices.draw(nodes, noise)
    for i in range(n):
        found[i].append((pieces[bounds[at[i]]:bounds[at[i + 1]]], bounds[at[i]:at[i + 1] + 1] - bounds[at[i]]))
    for turn in range(1, k + 1):
        chances.append(logs)
        # What agrees with the newest sample up to a word and differs there.
        left = -np.expm1(np.minimum(logs, 0.0))
        left[number < origin[owner]] = 0
        for i in going[np.diff(at)[going] > 0]:
            word = at[i] + origin[i]
            own, cut = found[i][-1], origin[i]
            taken[i] = [*taken[i], (tuple(own[0][own[1][cut]:own[1][cut + 1]].tolist()), float(logs[word]))]
            left[word] = 1 - sum(math.exp(p) for _, p in taken[i])
        before = np.cumsum(logs) - logs
        before -= before[at[:-1][full]].repeat(np.diff(at)[full])
        active = np.zeros(n, dtype=bool)
        active[going] = True
        possible = (left > 1e-7) & active[owner]
        noisy = np.full(len(nodes), -np.inf)
        u = _uniform(noise[possible], 1000 + turn)
        noisy[possible] = _gumbel_below(before[possible] + np.log(left[possible]), bound[owner[possible]], u)
        for _ in range(k + 1 - turn):
            if not len(full):
                break
            best = np.zeros(n)
            best[full] = np.maximum.reduceat(noisy, at[:-1][full])
            for j in np.flatnonzero((noisy == best[owner]) & (noisy > -np.inf)):
                i, word = owner[j], number[j]
                own = found[i][-1]
                path = taken[i] if word == origin[i] else [(tuple(own[0][own[1][word]:own[1][word + 1]].tolist()), float(logs[j]))]
                agendas[i].append((noisy[j], len(found[i]) - 1, word, path))
                noisy[j] = -np.inf
        if turn == k:
            break
        # The best entry of each text gives its next sample.
        going = np.array([i for i in going if agendas[i]], np.int64)
        fresh = words.mix(noise + np.uint64(turn))
        pieces, bounds, logs = lattices.draw(nodes, fresh)
        for i in going:
            entry = max(agendas[i], key=lambda e: e[0])
            agendas[i].remove(entry)
            bound[i], parent, word, taken[i] = entry
            origin[i], lo, hi = word, at[i], at[i + 1]
            other, log = lattices.draw_other(nodes[lo + word], taken[i], fresh[lo + word:lo + word + 1])
            logs[lo:lo + word] = chances[parent][lo:lo + word]
            logs[lo + word] = log
            old, old_bounds = found[i][parent]
            head, rest = old_bounds[word], bounds[lo + word + 1:hi + 1]
            found[i].append((np.concatenate([old[:head], np.array(other, np.int32), pieces[rest[0]:rest[-1]]]),
                             np.concatenate([old_bounds[:word + 1], head + len(other) + rest - rest[0]])))
    totals = np.zeros((k, n))
    for turn, logs in enumerate(chances):
        totals[turn] = np.bincount(owner, logs, n)
    threshold = [max((e[0] for e in agenda), default=-np.inf) for agenda in agendas]
    over = totals - np.array(threshold)
    with np.errstate(divide="ignore"):
        included = np.where(over < -30, over, np.log(-np.expm1(-np.exp(np.clip(over, -30, 700)))))
    return [[(own, totals[turn, i], included[turn, i]) for turn, (own, _) in enumerate(found[i])] for i in range(n)]


def _encoder(shared, text: str, out: str, k: int):
    def encode_block(lattices: Lattices, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> pa.Array:
        # A space goes before each text that is not empty.
        full = (np.diff(offsets) > 0).astype(np.int64)
        at = offsets + np.concatenate([[0], np.cumsum(full)])
        spaced = np.full(at[-1], _SPACE, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.cumsum(full), np.diff(offsets))] = data
        before = np.concatenate([[_LINE], spaced[:-1]]) if len(spaced) else spaced
        begins = ((spaced == _SPACE) & (before != _SPACE)) | (spaced == _LINE) | (before == _LINE)
        begins[at[:-1][full > 0]] = True
        starts = np.flatnonzero(begins)
        nodes = lattices.place(spaced, starts, np.append(starts[1:], len(spaced))[:len(starts)])
        found = _search(lattices, nodes, np.searchsorted(starts, at), seeds, k)
        pieces, logs, included = zip(*[sample for samples in found for sample in samples], strict=True)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, pieces)]), pa.int32()), pa.array(np.concatenate(pieces)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.StructArray.from_arrays(
            [lists, pa.array(logs, pa.float64()), pa.array(included, pa.float64())], ["pieces", "log_probability", "log_inclusion"]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each block of texts go on at once, to keep few in memory."""
        lattices = Lattices(shared.value)
        for batch in batches:
            seeds = words.mix(batch["__seed"].to_numpy().view(np.uint64) + np.uint64(1))
            rest = batch.drop_columns(["__seed"])
            for row, end, data, offsets in words.blocks(batch[text]):
                yield rest.slice(row, end - row).append_column(out, encode_block(lattices, data, offsets, seeds[row:end]))

    return encode


def _decoder(shared):
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = shared.value.pieces
        table = np.frombuffer(b"".join(pieces), np.uint8)
        past = np.cumsum([len(x) for x in pieces])
        first = past - [len(x) for x in pieces]
        for lists in batches:
            ids, at = lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(
                np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)))
            out = []
            for lo, hi in zip(at, at[1:], strict=False):
                _, where = words.expand(first[ids[lo:hi]], past[ids[lo:hi]])
                out.append(table[where].tobytes()[1:].decode("utf-8", "replace"))
            yield pa.array(out, pa.string())

    return decode


def sample_segmentations(documents: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES, key: str = "doc_id",
                         text: str = "text", out: str = "segmentations") -> DataFrame:
    """Add ``out``: up to ``samples`` distinct segmentations of the whole text,
    drawn without replacement, as an array of (``pieces``, ``log_probability``,
    ``log_inclusion``).

    ``log_inclusion`` is the logarithm of the chance to be in the sample, given
    the first segmentation that is not; weights of 1 / chance make sums over the
    sample unbiased. A text with fewer segmentations has fewer, and a null or
    empty text has one without pieces. ``key`` seeds the draw; equal rows have
    equal samples. All rows and columns stay; a column named ``out`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.drop(out)
    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.DataType.fromDDL(_SAMPLE))])
    return rows.withColumn("__seed", F.xxhash64(key)).mapInArrow(_encoder(shared, text, out, samples), schema)


def join_pieces(segmented: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", out: str = "text") -> DataFrame:
    """Add ``out``: the text that the piece ids stand for; '' for null or none."""
    shared = segmented.sparkSession.sparkContext.broadcast(vocabulary)
    return segmented.withColumn(out, F.arrow_udf(_decoder(shared), "string")(F.col(pieces)))
