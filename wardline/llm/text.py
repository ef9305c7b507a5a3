"""Batch tokenisation of Arrow text columns into 64-bit word hashes.

Every operator here defines words by byte classes of the UTF-8 text, so a whole
batch of documents is split and hashed with a few array operations.  Long texts
are hashed piece by piece: memory follows the slice, not the longest document.

Null texts count as empty.  Two words are treated as equal when their 64-bit
hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one slice holds, unless a single document is longer.
SLICE_BYTES = 1 << 20
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    """Powers 0 to ``_PIECE`` - 1 of ``base`` modulo 2^64, built once per process."""
    if base not in _POWERS:
        _POWERS[base] = _powers(base, _PIECE)
    return _POWERS[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Byte classes of a tokeniser; a token is a longest run of one non-zero class."""

    classes: np.ndarray
    folded: np.ndarray


def alphabet(separators: bytes, symbols: bytes = b"") -> Alphabet:
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    classes[list(symbols)] = 2
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A"):ord("Z") + 1] += np.uint64(32)
    return Alphabet(classes, folded + np.uint64(1))


_SPACES = b" \t\n\x0b\x0c\r"
_ALNUM = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SYMBOLS = bytes(b for b in range(128) if b not in _ALNUM and b not in _SPACES)

#: Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
WORDS = alphabet(_SPACES + _SYMBOLS)
#: Runs of anything but white space, A-Z lower-cased.
FIELDS = alphabet(_SPACES)
#: Words and, as tokens of their own, runs of other visible characters.
WORDS_AND_SYMBOLS = alphabet(_SPACES, _SYMBOLS)


@dataclass(frozen=True)
class Tokens:
    """Tokens of the rows ``first`` to ``last`` - 1 of a batch.

    ``offsets[i]`` to ``offsets[i + 1]`` are the tokens of row ``first + i``.
    """

    first: int
    last: int
    hashes: np.ndarray
    offsets: np.ndarray
    #: Folded bytes of the slice, and where each token starts and ends in it.
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def heads(self, lengths: tuple[int, ...]) -> list[np.ndarray]:
        """Hashes of the first bytes of each token, per length; 0 for tokens that are no longer than that."""
        out, total = [], np.zeros(len(self.starts), np.uint64)
        power = _power_table(_BASE)
        last = max(len(self.folded) - 1, 0)
        for i in range(max(lengths)):
            total += self.folded[np.minimum(self.starts + i, last)] * power[i]
            if i + 1 in lengths:
                out.append(np.where(self.ends - self.starts > i + 1, mix(total), np.uint64(0)))
        return out

    def documents(self) -> Iterator[np.ndarray]:
        """The token hashes of each row in turn."""
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            yield self.hashes[a:b]

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def _hash_runs(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte run, taken from prefix sums over pieces of the text."""
    out = np.empty(len(starts), np.uint64)
    power, inverse = _power_table(_BASE), _power_table(pow(_BASE, -1, 1 << 64))
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _PIECE - 1, "right"))
        if j > i:
            s, e = starts[i:j] - base, ends[i:j] - base
            sums = np.zeros(int(e[-1]) + 1, np.uint64)
            np.cumsum(folded[base:int(ends[j - 1])] * power[: int(e[-1])], out=sums[1:])
            out[i:j] = (sums[e] - sums[s]) * inverse[s]
            i = j
        else:  # one token longer than a piece
            total, scale, step = 0, 1, int(power[-1]) * _BASE & _WORD
            for a in range(base, int(ends[i]), _PIECE):
                part = folded[a:min(a + _PIECE, int(ends[i]))]
                total = (total + int((part * power[: len(part)]).sum(dtype=np.uint64)) * scale) & _WORD
                scale = scale * step & _WORD
            out[i] = total
            i += 1
    return mix(out)


def tokenize(texts: pa.Array, alphabet: Alphabet) -> Iterator[Tokens]:
    """Tokens of a string array, in slices of about ``SLICE_BYTES`` of text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    count = len(texts)
    if not count:
        return
    spots = np.frombuffer(texts.buffers()[1], wide)[texts.offset:texts.offset + count + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(spots, spots[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), count)
        at = spots[first:last + 1] - spots[first]
        part = data[spots[first]:spots[last]]
        if not len(part):
            none = np.zeros(0, np.int64)
            yield Tokens(first, last, none.view(np.uint64), np.zeros(last - first + 1, np.int64), none.view(np.uint64), none, none)
            first = last
            continue
        kinds = alphabet.classes[part]
        change = np.empty(len(part) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
        change[at] = True
        bounds = np.flatnonzero(change)
        token = kinds[bounds[:-1]] != 0
        starts, ends = bounds[:-1][token], bounds[1:][token]
        folded = alphabet.folded[part]
        yield Tokens(first, last, _hash_runs(folded, starts, ends), np.searchsorted(starts, at), folded, starts, ends)
        first = last


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive tokens; empty if there are fewer tokens."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out += hashes[i:i + count] * factors[i]
    return mix(out)


def within_rows(offsets: np.ndarray, n: int) -> np.ndarray:
    """For the n-grams of a whole slice: which lie inside one row."""
    inside = np.ones(max(int(offsets[-1]) - n + 1, 0), bool)
    for back in range(1, n):
        ends = offsets[1:] - back
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    return inside


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct ``n``-token shingles; a shorter text is one shingle, an empty one none."""
    if not len(hashes):
        return hashes
    return np.unique(ngrams(hashes, min(n, len(hashes))))
