"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of ASCII letters and digits and of characters outside ASCII;
ASCII case does not count.  Texts come as Arrow columns and are cut into chunks
of a bounded number of bytes, so memory does not depend on the batch, only on
the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
CHUNK_TEXTS = 1 << 15

_GEN = np.random.Generator(np.random.PCG64(20240229))
#: One random number per byte value; capitals take that of their small letter.
BYTE_KEY = _GEN.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_KEY[65:91] = BYTE_KEY[97:123]
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Odd multipliers, one per place in a shingle.
PLACE_KEY = _GEN.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MASK = 2**64 - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of a 64-bit hash made to depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Kept(dict):
    """Values kept from one chunk to the next; they stay behind when a function is sent to a worker."""

    def __reduce__(self) -> tuple:
        return Kept, ()


POWERS = Kept()


def powers(n: int, base: int) -> np.ndarray:
    """base ** 0, 1, ... n-1 modulo 2 ** 64."""
    if (n, base) in POWERS:
        return POWERS[n, base]
    if len(POWERS) > 3:
        POWERS.clear()
    out = POWERS[n, base] = np.ones(n, np.uint64)
    filled = 1
    while filled < n:
        step = np.uint64(pow(base, filled, 2**64))
        out[filled:2 * filled] = out[:min(filled, n - filled)] * step
        filled *= 2
    return out


@dataclass
class Chunk:
    """Texts ``lo`` to ``hi`` of a batch: their bytes and the byte where each starts, plus the end."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Hash, first byte and end of each word; ``first[i]`` is the first word of text i, with a last entry for the end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
    """A column of texts in pieces of about CHUNK_BYTES; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and at[-1] else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(at, at[lo] + CHUNK_BYTES, "right")) - 1
        hi = min(max(hi, lo + 1), lo + CHUNK_TEXTS, len(texts))
        yield Chunk(lo, hi, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo])
        lo = hi


def words(chunk: Chunk) -> Words:
    """The words of a chunk; none crosses from one text to the next."""
    data, at = chunk.data, chunk.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    inside = IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads = at[:-1][at[:-1] < at[1:]]
    tails = at[1:][at[:-1] < at[1:]] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = max(CHUNK_BYTES, 1 << (n - 1).bit_length()) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_KEY[data] * powers(size, BASE)[:n], out=total[1:])
    hashes = (total[ends] - total[starts]) * powers(size, pow(BASE, -1, 2**64))[starts]
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, at))


def shingles(found: Words, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each run of ``width`` words.

    A text with fewer words, but at least one, has one shingle of all it has,
    unless ``short`` is false.
    """
    count = np.diff(found.first)
    n = np.maximum(count - width + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(found.first[:-1], n)
    h = np.zeros(len(first), np.uint64)
    for place in range(width):
        h += found.hashes[first + place] * PLACE_KEY[place]
    few = np.flatnonzero((count > 0) & (count < width)) if short else np.zeros(0, np.int64)
    if len(few):
        of_few = np.zeros(len(few), np.uint64)
        for place in range(width - 1):
            there = count[few] > place
            of_few[there] += found.hashes[found.first[few[there]] + place] * PLACE_KEY[place]
        h, text, first = np.append(h, of_few), np.append(text, few), np.append(first, found.first[few])
    return mixed(h), text, first
