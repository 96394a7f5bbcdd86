"""Vectorized words, word hashes and window hashes of Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  These are single bytes in UTF-8 and never part
of another character, so all work runs on the raw bytes of a text column, many
documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SIGNS = _SPACE | np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MUL_A, _MUL_B, _MUL_C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    out = values ^ (values >> np.uint64(32))
    out *= _MUL_C
    out ^= out >> np.uint64(29)
    out *= _MUL_B
    out ^= out >> np.uint64(32)
    return out


@dataclass
class Words:
    """Words of a slice of documents: ``first[i]:first[i + 1]`` are those of document ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def document_of(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, document and hash of every run of ``size`` words within one document."""
        hashed = window_hashes(self.hashes, size, seed)
        count = np.maximum(np.diff(self.first) - size + 1, 0)
        documents = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(documents)) + np.repeat(self.first[:-1] - (np.cumsum(count) - count), count)
        return at, documents, hashed[at]


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of ``hashes[i:i + size]`` for every ``i``, by joining windows of doubling sizes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, mix(np.array([seed * 2 + 1], dtype=np.uint64))[0])
    level, width, done = hashes, 1, 0
    while done < size:
        if size & width:
            out = mix(out * _MUL_A + level[done:done + n])
            done += width
        if 2 * width <= size:
            level = mix(level[:-width] * _MUL_B + level[width:])
        width *= 2
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + _MUL_A)
    left, at = np.flatnonzero(length > 0), 0
    if len(left) == len(length):
        out = mix((out ^ (eight[starts] & _LOW_BYTES[np.minimum(length, 8)])) * _MUL_A)
        left, at = np.flatnonzero(length > 8), 8
    while len(left):
        part = eight[starts[left] + at] & _LOW_BYTES[np.minimum(length[left] - at, 8)]
        out[left] = mix((out[left] ^ part) * _MUL_A)
        at += 8
        left = left[length[left] > at]
    return out


def split_words(texts: pa.Array, lower: bool = False, signs: bool = True) -> Words:
    """Words of every text (null: none).

    With ``lower``, A to Z count as a to z; without ``signs``, ASCII punctuation counts as white space.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~(_SPACE if signs else _SIGNS)[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begin = offsets[:-1][np.diff(offsets) > 0]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    starts[begin], ends[last] = inside[begin], inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def join_words(words: Words, keep: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each document's kept words with one space between them, and how many there are."""
    starts, ends, documents = words.starts[keep], words.ends[keep], words.document_of()[keep]
    count = np.bincount(documents, minlength=len(words.first) - 1)
    length = ends - starts + 1
    length[np.cumsum(count)[count > 0] - 1] -= 1
    begin = np.cumsum(length) - length
    source = np.repeat(starts - begin, length) + np.arange(length.sum())
    data = np.append(words.data, np.uint8(32))[source]
    inner = np.flatnonzero(length > ends - starts)
    data[begin[inner] + length[inner] - 1] = 32
    offsets = np.zeros(len(count) + 1, dtype=np.int64)
    offsets[1:] = np.cumsum(np.bincount(documents, weights=length, minlength=len(count)))
    text = pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets), pa.py_buffer(data))
    return text.cast(pa.string()), count


def slices(batch: pa.RecordBatch | pa.Table, text_col: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about a MB of text each, so arrays stay small.

    A single longer text makes a slice of its own.
    """
    parts = batch.to_batches() if isinstance(batch, pa.Table) else [batch]
    for part in parts:
        texts = part.column(part.schema.get_field_index(text_col)).cast(pa.large_string())
        if not len(texts):
            continue
        size = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1])
        group = (np.cumsum(size) - size) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            yield part.slice(a, b - a), texts.slice(a, b - a)
