"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Splitting and hashing work on an Arrow column's own buffer, so no Python
string is made for a word. Only bytes 0x00-0x7F separate words, which makes
byte and character rules agree for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are taken together up to this many bytes, which keeps the arrays of a
#: step in the processor's cache; a longer text is taken alone and whole.
BLOCK_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SPACES = [9, 10, 11, 12, 13, 32]
#: Everything but ASCII white space.
BY_SPACE = np.ones(256, dtype=bool)
BY_SPACE[_SPACES] = False
#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:128] = False
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = True

_MASK = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S32 = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> _S32)
    h *= _M2
    h ^= h >> _S32
    h *= _M2
    h ^= h >> _S32
    return h


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if binary else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n or offsets is None:
        return np.empty(0, np.uint8), np.zeros(n + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive runs of texts."""
    data, offsets = text_buffer(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; a word never crosses two texts."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = word_bytes[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    after = np.empty(len(data) + 1, dtype=bool)
    after[-1] = False
    after[:-1] = inside
    before[offsets] = False
    after[offsets] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes give equal hashes."""
    size = ends - starts
    out = size.astype(np.uint64)
    out *= _M1
    if not len(starts):
        return out
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    out ^= eight[starts] & _MASK[np.minimum(size, 8)]
    out = mix(out)
    rest = np.flatnonzero(size > 8)
    rest = rest[size[rest] <= LONG_WORD]
    step = 8
    while len(rest):
        value = eight[starts[rest] + step] & _MASK[np.minimum(size[rest] - step, 8)]
        out[rest] = mix((out[rest] + _M1) ^ value)
        step += 8
        rest = rest[size[rest] > step]
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def sequences(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on; there are
    ``len(values) - length + 1`` of them."""
    n = max(0, len(values) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out += values[k:k + n]
        out *= _M1
        out ^= out >> _S32
    return mix(out)


def expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the range, member) for every member of the ranges [low, high)."""
    size = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(size)), size)
    first = np.cumsum(size) - size
    return owner, np.arange(len(owner)) - first[owner] + low[owner]


def list_array(rows: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """One list for each of ``n`` rows from values sorted by row."""
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
