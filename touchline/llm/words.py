"""Words of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z lower-cased.
Texts are joined into blocks of about 256 kB, so the cost is a few array passes per byte, and
memory does not depend on how many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: One random-looking value per byte; capital letters share the value of their small ones.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of ``data``, which must end in white space."""
    parts, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > BLOCK_BYTES:  # cut a very long text after a space
            cut = max(data.rfind(c, at, at + BLOCK_BYTES) for c in (b" ", b"\n"))
            end = cut + 1 if cut >= 0 else min(i for i in (data.find(b" ", at), data.find(b"\n", at)) if i >= 0) + 1
        raw = np.frombuffer(data, np.uint8, end - at, at)
        gap = _SPACE[raw]
        edge = np.flatnonzero(np.diff(gap, prepend=True))
        starts, ends = edge[::2], edge[1::2]
        n = len(raw)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[raw] * up[:n], out=total[1:])
        parts.append((starts + at, ends + at, mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


@dataclass
class Block:
    """Some consecutive texts of a batch: ``first`` is the index of the first one in the batch."""

    first: int
    texts: list[bytes]
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # words of text i: offsets[i] to offsets[i + 1]


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Hash the words of an Arrow string column; a null text has no words."""
    held: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts.cast(pa.binary())):
        held.append(text.as_py() or b"")
        size += len(held[-1]) + 1
        if size >= BLOCK_BYTES or i + 1 == len(texts):
            data = b"\n".join(held) + b"\n"
            starts, ends, hashes = hash_words(data)
            at = np.cumsum([0, *(len(t) + 1 for t in held)])
            yield Block(first, held, data, starts, ends, hashes, np.searchsorted(starts, at))
            held, size, first = [], 0, i + 1


def shingles(block: Block, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct k-word shingles of each text; a shorter text is one shingle, none stays empty."""
    joined = np.zeros(len(block.hashes), np.uint64)
    if (n := len(block.hashes) - k + 1) > 0:
        for i in range(k):
            joined[:n] = joined[:n] * np.uint64(_BASE) + block.hashes[i : i + n]
        joined[:n] = mix(joined[:n])
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        if b - a >= k:
            yield np.unique(joined[a : b - k + 1])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in block.hashes[a:b]:
                    whole = whole * np.uint64(_INVERSE) + h
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
