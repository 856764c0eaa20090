"""Words of many texts as arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes come from running sums over
the UTF-8 bytes, so a batch of texts costs a few array passes and no loop over
words. Equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

PIECE_BYTES = 1 << 20
_ODD = 0xD6E8FEB86659FD93
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its beginning and of its next element."""
    return mix(np.atleast_1d(left) * _SPREAD + right)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def word_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, PIECE_BYTES + 4096)
        _POWERS.update(up=_powers(_ODD, size), down=_powers(pow(_ODD, -1, 2**64), size))
    return _POWERS["up"], _POWERS["down"]


def _pieces(buf: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end after white space, so that no word is cut."""
    lo = 0
    while lo < len(buf):
        hi = min(lo + PIECE_BYTES, len(buf))
        while hi < len(buf) and not _SPACE[buf[hi - 1]]:
            step = np.flatnonzero(_SPACE[buf[hi:hi + 4096]])
            hi = hi + int(step[0]) + 1 if len(step) else min(hi + 4096, len(buf))
        yield lo, hi
        lo = hi


def word_spans(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends, hashes, offsets): text i has the words offsets[i] to offsets[i + 1]."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    starts, ends, hashes = [], [], []
    for lo, hi in _pieces(raw):
        buf = _LOWER[raw[lo:hi]]
        space = _SPACE[buf]
        before = np.empty_like(space)
        before[0], before[1:] = True, space[:-1]
        first, last = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
        up, down = word_powers(len(buf) + 1)
        total = np.zeros(len(buf) + 1, np.uint64)
        np.cumsum((buf + np.uint64(1)) * up[: len(buf)], out=total[1:])
        starts.append(first + lo)
        ends.append(last + lo)
        hashes.append(mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
    empty = [np.zeros(0, np.int64)]
    at, to = np.concatenate(starts or empty), np.concatenate(ends or empty)
    closes = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, np.int64)
    offsets = np.concatenate(([0], np.searchsorted(at, closes)))
    return raw, at, to, np.concatenate(hashes or [np.zeros(0, np.uint64)]), offsets


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the words of ``texts``; a missing text has none."""
    *_, hashes, offsets = word_spans(texts)
    return hashes, offsets


def text_slices(texts: Sequence[str | None], chars: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` that hold about ``chars`` characters each; a longer text stands alone."""
    lo = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > lo and size + n > chars:
            yield lo, i
            lo, size = i, 0
        size += n
    if lo < len(texts):
        yield lo, len(texts)
