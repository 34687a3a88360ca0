"""A bidirectional LSTM with a CRF on top, for sequences of equal length, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags every symbol of a window; arrays are laid out (step, sequence, ...)."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        near_zero = lambda *shape: random.normal(0, 0.2, shape)
        self.weights = {
            "in": near_zero(2, symbols, 4 * hidden),
            "again": near_zero(2, hidden, 4 * hidden),
            "out": near_zero(2 * hidden, tags),
            "bias": np.zeros(tags),
            "steps": np.zeros((tags, tags)),  # scores of a tag after another
        }
        self.weights["in"][:, :, hidden : 2 * hidden] += 1  # remember at first
        self.hidden = hidden

    def _run(self, x: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states in text order for one direction, and what the gradient needs, in running order."""
        n = self.hidden
        h = c = np.zeros((x.shape[1], n))
        states, notes = np.empty((*x.shape, n)), []
        order = range(len(x)) if way == 0 else range(len(x) - 1, -1, -1)
        for t in order:
            gates = self.weights["in"][way][x[t]] + h @ self.weights["again"][way]
            gates[:, : 3 * n] = _sigmoid(gates[:, : 3 * n])
            gates[:, 3 * n :] = np.tanh(gates[:, 3 * n :])
            new = gates[:, n : 2 * n] * c + gates[:, :n] * gates[:, 3 * n :]
            notes.append((t, gates, c, np.tanh(new), h))
            c, h = new, gates[:, 2 * n : 3 * n] * notes[-1][3]
            states[t] = h
        return states, notes

    def _slopes(self, x: np.ndarray, way: int, notes: list, d_states: np.ndarray, slopes: dict) -> None:
        n = self.hidden
        dh = dc = np.zeros((x.shape[1], n))
        for t, gates, c, squashed, h in reversed(notes):
            i, f, o, g = (gates[:, k * n : (k + 1) * n] for k in range(4))
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            d = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1)
            np.add.at(slopes["in"][way], x[t], d)
            slopes["again"][way] += h.T @ d
            dh, dc = d @ self.weights["again"][way].T, dc * f

    def emissions(self, x: np.ndarray) -> np.ndarray:
        states = np.concatenate((self._run(x, 0)[0], self._run(x, 1)[0]), axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of tag sequences, and its gradient."""
        runs = [self._run(x, way) for way in (0, 1)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        scores, steps = states @ self.weights["out"] + self.weights["bias"], self.weights["steps"]
        length, n = x.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + steps, axis=1)
            behind[-1 - t] = _log_sum(steps + (scores[-t] + behind[-t])[:, None, :], axis=2)
        total = _log_sum(ahead[-1], axis=1)
        each, rows = np.arange(length)[:, None], np.arange(n)
        d_scores = np.exp(ahead + behind - total[:, None])
        d_scores[each, rows, y] -= 1
        slopes = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + steps + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
            slopes["steps"] += np.exp(pair).sum(axis=0)
        np.add.at(slopes["steps"], (y[:-1], y[1:]), -1)
        right = scores[each, rows, y].sum() + steps[y[:-1], y[1:]].sum()
        slopes["out"] = np.tensordot(states, d_scores, axes=((0, 1), (0, 1)))
        slopes["bias"] = d_scores.sum(axis=(0, 1))
        d_states = d_scores @ self.weights["out"].T
        for way in (0, 1):
            self._slopes(x, way, runs[way][1], d_states[:, :, way * self.hidden : (way + 1) * self.hidden], slopes)
        return (total.sum() - right) / n, {k: s / n for k, s in slopes.items()}

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        random, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for _ in range(epochs):
            order = random.permutation(x.shape[1])
            for start in range(0, len(order), batch):
                rows, step = order[start : start + batch], step + 1
                for k, slope in self.loss(x[:, rows], y[:, rows])[1].items():  # Adam
                    first, second = moments[k]
                    slope = np.clip(slope, -5, 5)
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    self.weights[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window (Viterbi)."""
        scores, steps = self.emissions(x), self.weights["steps"]
        best, back = scores[0], np.empty(scores.shape, dtype=np.int64)
        for t in range(1, len(x)):
            options = best[:, :, None] + steps
            back[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        tags, rows = np.empty(x.shape, dtype=np.int64), np.arange(x.shape[1])
        tags[-1] = best.argmax(axis=1)
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = back[t][rows, tags[t]]
        return tags
