"""Hashes of every word of an Arrow string column, computed with array operations.

A Python loop over words would dominate every operator that looks at all words
of a corpus.  Here a whole column is cut into words at once from the kinds of
its bytes, and each word gets a 64-bit polynomial hash from prefix sums.  Work
space is a small multiple of ``PIECE`` bytes, however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 16
#: Bits of a hash that sets of hashes keep.
SET_BITS = 57
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Alphabet:
    """How bytes form words: byte kinds (0 separates words, a change of kind starts a new one) and letter case."""

    def __init__(self, kinds: np.ndarray, fold_case: bool = True):
        self.kinds = kinds.astype(np.uint8).tobytes()
        folded = np.arange(256, dtype=np.uint8)
        if fold_case:
            folded[ord("A") : ord("Z") + 1] += 32
        self.folded = folded.tobytes()


def _kinds(separators: bytes) -> np.ndarray:
    kinds = np.ones(256, dtype=np.uint8)
    kinds[list(separators)] = 0
    return kinds


#: Words are runs of anything but blanks; A-Z count as a-z.
BLANK_SEPARATED = Alphabet(_kinds(b" \t\n\v\f\r"))

#: Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.
LETTERS_AND_DIGITS = Alphabet(
    _kinds(bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)))
)


@dataclass
class Words:
    """The words of a column: hashes in text order; row ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(column: pa.Array, alphabet: Alphabet) -> Words:
    """Hash all words of a string column; null texts have none."""
    data, ends = _text_buffers(column)
    hashes, begins = [], []
    at, size = 0, PIECE
    up, down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
    while at < len(data):
        piece = data[at : at + size].tobytes()
        kinds = np.frombuffer(piece.translate(alphabet.kinds), dtype=np.uint8)
        starts = np.empty(len(piece), dtype=bool)
        starts[0] = True
        np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
        starts[ends[np.searchsorted(ends, at) : np.searchsorted(ends, at + len(piece))] - at] = True
        bounds = np.flatnonzero(starts)
        if at + len(piece) < len(data):
            if len(bounds) == 1:  # one word fills the piece: take a longer one
                size *= 2
                up, down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
                continue
            step = int(bounds[-1])  # the last word may go on in the next piece
        else:
            step = len(piece)
            bounds = np.append(bounds, step)
        sums = np.zeros(step + 1, dtype=np.uint64)
        values = np.frombuffer(piece.translate(alphabet.folded), dtype=np.uint8, count=step).astype(np.uint64)
        values += np.uint64(1)
        values *= up[:step]
        np.cumsum(values, out=sums[1:])
        begin, end = bounds[:-1], bounds[1:]
        is_word = kinds[begin] > 0
        begin, end = begin[is_word], end[is_word]
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        begins.append(begin + at)
        at += step
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(ends), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(begins), ends))


def word_counts(column: pa.Array, alphabet: Alphabet) -> np.ndarray:
    """Number of words of every text; for alphabets whose words hold one kind of bytes."""
    data, ends = _text_buffers(column)
    inside = np.frombuffer(data.tobytes().translate(alphabet.kinds), dtype=np.uint8) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = inside[first]
    return np.diff(np.concatenate(([0], np.cumsum(begins)))[ends])


def shingle_hashes(words: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words within a row; a row with fewer words has its whole sequence as one."""
    counts = np.diff(words.first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(made)))
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    runs = np.zeros(len(words.hashes), dtype=np.uint64)  # of the words from each word on
    for i in range(size):
        runs = runs * np.uint64(_BASE) + padded[i : i + len(runs)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        total = np.uint64(counts[row])
        for h in words.hashes[words.first[row] : words.first[row + 1]]:
            total = mix(np.array([total]) ^ h)[0]
        runs[words.first[row]] = total
    begins = np.zeros(len(runs), dtype=bool)
    rest = np.repeat(words.first[1:], counts) - np.arange(len(runs))  # words left in the row
    np.greater_equal(rest, size, out=begins)
    begins[words.first[short]] = True
    return Words(mix(runs[begins]), first)


def word_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the place of each run's first word in ``words``."""
    h = words.hashes
    padded = np.concatenate((h, np.zeros(size, np.uint64)))
    runs = np.full(len(h), size, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + padded[i : i + len(h)]
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(h))
    begins = np.flatnonzero(left >= size)
    return mix(runs[begins]), begins


def distinct_per_row(words: Words) -> Words:
    """Each row's distinct hashes in ascending order, cut to their upper ``SET_BITS`` bits.

    Rows are sorted in groups, with the row's number in the group above the
    hash, so that one plain integer sort does for many short rows.
    """
    group = 1 << (64 - SET_BITS)
    parts, counts = [], []
    for start in range(0, len(words.first) - 1, group):
        first = words.first[start : start + group + 1]
        rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
        keys = (words.hashes[first[0] : first[-1]] >> np.uint64(64 - SET_BITS)) | (rows << np.uint64(SET_BITS))
        keys.sort()
        if len(keys):
            keys = keys[np.append(True, keys[1:] != keys[:-1])]
        edges = np.arange(1, len(first) - 1, dtype=np.uint64) << np.uint64(SET_BITS)
        ends = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
        counts.append(np.diff(ends))
        parts.append(keys & np.uint64((1 << SET_BITS) - 1))
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    return Words(np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(counts)))))


def shingle_sets(texts: pa.Array, size: int = 5) -> Words:
    """The distinct runs of ``size`` blank-separated words of every text; the whole text as one if it has fewer words."""
    return distinct_per_row(shingle_hashes(word_hashes(texts, BLANK_SEPARATED), size))
