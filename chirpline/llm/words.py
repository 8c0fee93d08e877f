"""Hashes of the words of many texts at once.

Words are runs of bytes between ASCII white space. Hashing them one by one in
Python would take longer than all that follows, so these functions work on the
bytes of a whole Arrow batch with numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 to the 64
SPACE = np.zeros(256, bool)  # the bytes between words, unless told otherwise
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of some texts, joined as ``data``.

    Text i starts at byte ``offsets[i]`` and has the words ``bounds[i]`` to
    ``bounds[i + 1]``, which start at the bytes ``starts``.
    """
    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: list[np.ndarray] = []


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, SEGMENT + 1)
        for place, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[place:place + 1] = [np.multiply.accumulate(factors)]
    return _powers[0], _powers[1]


def _hash_segment(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words of one segment.

    A word's hash is a polynomial in its bytes: the difference of two running
    sums over the segment, moved back to the word's start.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~gaps[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def hash_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Hash the words of all ``texts``; null counts as empty. ``lower`` folds A-Z first.

    ``gaps`` tells for each byte whether it stands between words; a space does.

    Texts are joined by a space and hashed in segments of about 1 MB that end at
    such a byte, so long texts need no more memory than many short ones.
    """
    joined = pc.binary_join_element_wise(
        pc.cast(pc.fill_null(texts, ""), pa.large_binary()), pa.scalar(b"", pa.large_binary()),
        pa.scalar(b" ", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    raw = joined.buffers()[2]
    data = (np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and len(joined)
            else np.zeros(0, np.uint8))
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    folded = _LOWER[data] if lower else data
    hashes, starts, at = [], [], 0
    while at < len(folded):
        end = at + SEGMENT
        while end < len(folded):  # go on to the next gap
            gap = np.flatnonzero(gaps[folded[end:end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end += 4096
        found, places = _hash_segment(folded[at:end], gaps)
        hashes.append(found)
        starts.append(places + at)
        at = end
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(hashes, starts, np.searchsorted(starts, offsets), offsets, data)
