"""Range asymmetric numeral systems (rANS) over arrays of symbols.

``lanes`` interleaved coders share one stream of 32-bit words: symbol ``i``
belongs to lane ``i % lanes``, and all lanes advance together in array
operations.  The states of the lanes are noted at checkpoints, from which a
reader can start without decoding what lies before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequencies of a table add up to this.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_LIMIT = np.uint64(63 - SCALE_BITS)


class FrequencyTable:
    """Static frequencies of all symbols, shared by every block of a file."""

    def __init__(self, counts: np.ndarray):
        """Scale counts to ``2 ** SCALE_BITS``; every symbol keeps at least 1, so that any text can be encoded."""
        total = 1 << SCALE_BITS
        if len(counts) > total // 2:
            raise ValueError(f"at most {total // 2} symbols, not {len(counts)}")
        share = counts / max(1, counts.sum())
        frequencies = 1 + np.floor(share * (total - len(counts))).astype(np.int64)
        frequencies[int(np.argmax(frequencies))] += total - frequencies.sum()
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.concatenate(([0], np.cumsum(frequencies)[:-1])).astype(np.uint64)
        self._symbols: np.ndarray | None = None

    def symbols(self) -> np.ndarray:
        """The symbol of every slot of the scale."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self._symbols


@dataclass
class Encoded:
    """Words of a block, and for each checkpoint the words before it and the lanes' states there."""

    words: np.ndarray
    offsets: list[int]
    states: list[np.ndarray]


def encode(symbols: np.ndarray, table: FrequencyTable, lanes: int, steps: int) -> Encoded:
    """Encode symbols with a checkpoint before every ``steps`` symbols of each lane."""
    state = np.full(lanes, _LOW, dtype=np.uint64)
    frequency, start = table.frequencies[symbols], table.starts[symbols]
    n_steps = -(-len(symbols) // lanes)
    parts, states, sizes = [], [], []
    size = 0
    for step in range(n_steps - 1, -1, -1):  # decoding reverses the order
        f, c = frequency[step * lanes : (step + 1) * lanes], start[step * lanes : (step + 1) * lanes]
        x = state[: len(f)]
        full = x >= f << _LIMIT
        if full.any():
            parts.append(x[full].astype(np.uint32))
            size += len(parts[-1])
            x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(f)] = (quotient << _SCALE) + (x - quotient * f) + c
        if step % steps == 0:
            states.append(state.copy())
            sizes.append(size)
    words = np.concatenate(parts[::-1]) if parts else np.zeros(0, np.uint32)
    return Encoded(words, [size - s for s in reversed(sizes)], states[::-1])


def decode(words: np.ndarray, state: np.ndarray, table: FrequencyTable, n: int) -> np.ndarray:
    """The ``n`` symbols after a checkpoint, from its states and the words after it."""
    lanes, state, at = len(state), state.copy(), 0
    symbols, mask = table.symbols(), np.uint64((1 << SCALE_BITS) - 1)
    out = np.empty(n, dtype=np.uint32)
    for begin in range(0, n, lanes):
        x = state[: min(lanes, n - begin)]
        slot = x & mask
        symbol = symbols[slot]
        out[begin : begin + len(x)] = symbol
        x = table.frequencies[symbol] * (x >> _SCALE) + slot - table.starts[symbol]
        low = np.flatnonzero(x < _LOW)
        if len(low):
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
        state[: len(x)] = x
    return out
