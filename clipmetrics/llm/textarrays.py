"""Texts of an Arrow batch as one byte array, and words in it as arrays of places and 64-bit hashes.

Everything works on whole arrays, so that a text costs a few nanoseconds a byte. Null texts count as empty.
Words of equal bytes have equal hashes; two different words share one with a chance of 1 in 2**64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of letters, digits and all non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words separated by ASCII white space.
INK = np.ones(256, bool)
INK[9:14] = INK[32] = False

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME2 = np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= _PRIME
    x ^= x >> np.uint64(29)
    x *= _PRIME2
    x ^= x >> np.uint64(32)
    return x


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(a * _PRIME2 + (b ^ (b >> np.uint64(31))))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the places where texts begin (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = last


def eights(data: np.ndarray) -> np.ndarray:
    """For each place of ``data`` the eight bytes that begin there, zeros beyond the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data),), np.dtype("<u8"), padded, 0, (1,))


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end: the longest runs of bytes of ``kind`` within a text."""
    inside = kind[data]
    edges = np.unique(offsets[:-1][offsets[:-1] < len(data)]) if len(data) else offsets[:0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    left = ends - begins
    found = mix(left.astype(np.uint64))
    view = eights(data)
    at, who = begins, None
    rest = left
    for _ in range(_LONG // 8):
        if not len(at):
            return found
        piece = view[at] & _MASKS[np.minimum(rest, 8)]
        if who is None:
            found = combine(found, piece)
        else:
            found[who] = combine(found[who], piece)
        more = np.flatnonzero(rest > 8)
        who = more if who is None else who[more]
        at, rest = at[more] + 8, rest[more] - 8
    raw = data.tobytes() if len(at) else b""
    for k in who if len(at) else ():
        found[k] = int.from_bytes(hashlib.blake2b(raw[begins[k] : ends[k]], digest_size=8).digest(), "little")
    return found


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys`` and the place of each one's first occurrence."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], first


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each element's group, and its number within it."""
    who = np.repeat(np.arange(len(counts)), counts)
    return who, np.arange(len(who)) - np.repeat(np.cumsum(counts) - counts, counts)
