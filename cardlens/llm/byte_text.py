"""Texts of an Arrow batch as flat byte arrays, with hashes of words and windows.

Working on the concatenated UTF-8 bytes lets numpy handle thousands of texts
per call.  Hashes are polynomials modulo 2**64, read off one running sum, so
any substring's hash costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: White space that separates words: \x09-\x0D and the space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


class Block(NamedTuple):
    """Texts `first`, `first` + 1, ... of a batch; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[Block]:
    """The texts in blocks of about `most_bytes`, none cut; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield Block(start, data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
        start = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least `size` of them."""
    return _powers(base, 1 << max(19, int(size).bit_length()))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums S with S[i] = sum of (byte + 1) * BASE**j over j < i."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=out[1:])
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """`h` with its bits spread, so that any range of bits is usable."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def substring_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each data[start:end]; equal substrings have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def words(block: Block, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the block in order, and the number of words before each text.

    `lower` treats A-Z as a-z.
    """
    data = block.data
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(block.bounds), np.int64)
    inside = ~SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = block.bounds[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    starts = np.flatnonzero(begins)
    hashes = substring_hash(running_hash(data), starts, np.flatnonzero(ends) + 1)
    return hashes, np.searchsorted(starts, block.bounds)
