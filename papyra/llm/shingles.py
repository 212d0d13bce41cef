"""Distinct word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from papyra.llm.common import text_blocks

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_ODD, _INVERSE)):
            values = np.full(n, base, np.uint64)
            values[0] = 1
            _POWERS[k] = np.cumprod(values)
    return _POWERS


def run_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of bytes, as a difference of running sums; A-Z count as a-z."""
    up, down = _powers(max(len(raw), 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * up[:len(raw)])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text that each word belongs to, and the word's hash.  Words are runs of anything but ASCII
    white space; A-Z count as a-z."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b" ".join(parts), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return np.searchsorted(begins, starts, "right") - 1, run_hashes(raw, starts, ends)


def shingle_sets(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted, one text after the other, and their
    number per text.  A text of fewer words has one shingle, all its words; no words, none."""
    texts = [t or "" for t in texts]
    found = [_block_sets(texts[a:b], size) for a, b in text_blocks(texts)]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([n for _, n in found])


def _block_sets(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    owner, value = words(texts)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    many = max(len(value) - size + 1, 0)
    inside = owner[:many] == owner[size - 1:]
    hashes = np.zeros(many, np.uint64)
    for k in range(size):
        hashes = mix(hashes * _ODD + value[k:k + many])
    hashes, owner = hashes[inside], owner[:many][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            at = (ends - counts)[short][more] + k
            whole[more] = mix(whole[more] * _ODD + value[at])
        hashes, owner = np.concatenate((hashes, mix(whole + counts[short].astype(np.uint64)))), np.concatenate((owner, short))
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def set_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit name per set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ _ODD))))
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64) * _ODD).view(np.int64)
