"""A small bidirectional LSTM with a conditional random field on top, in numpy.

Inputs are character classes, outputs one tag per character.  All sequences of a batch have the
same length and take each step together.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Parameters by name: two LSTMs over one-hot classes, an output layer and tag transitions."""

    def __init__(self, classes: int, tags: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.classes, self.tags = classes, tags
        self.p = {"out": rng.normal(0, 0.2, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for side in ("forward", "backward"):
            gates = np.zeros(4 * HIDDEN)
            gates[HIDDEN:2 * HIDDEN] = 1
            self.p |= {f"{side}_in": rng.normal(0, 0.3, (classes, 4 * HIDDEN)) + gates,
                       f"{side}_state": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))}

    def _run(self, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states (step, row, unit) of one LSTM; ``keep`` collects what its gradient needs."""
        steps, rows = x.shape
        hidden, cell = np.zeros((rows, HIDDEN)), np.zeros((rows, HIDDEN))
        out = np.empty((steps, rows, HIDDEN))
        for t in range(steps):
            z = self.p[f"{side}_in"][x[t]] + hidden @ self.p[f"{side}_state"]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            new = np.tanh(z[:, 3 * HIDDEN:])
            before, cell = (hidden, cell), f * cell + i * new
            squashed = np.tanh(cell)
            hidden = out[t] = o * squashed
            if keep is not None:
                keep.append((i, f, o, new, squashed, before))
        return out

    def _run_back(self, side: str, x: np.ndarray, kept: list, d_out: np.ndarray, grads: dict) -> None:
        d_in, d_state = np.zeros_like(self.p[f"{side}_in"]), np.zeros_like(self.p[f"{side}_state"])
        d_hidden = d_cell = np.zeros_like(d_out[0])
        for t in reversed(range(len(x))):
            i, f, o, new, squashed, (hidden, cell) = kept[t]
            d_hidden = d_hidden + d_out[t]
            d_cell = d_cell + d_hidden * o * (1 - squashed ** 2)
            dz = np.concatenate([d_cell * new * i * (1 - i), d_cell * cell * f * (1 - f),
                                 d_hidden * squashed * o * (1 - o), d_cell * i * (1 - new ** 2)], axis=1)
            d_in += np.eye(self.classes)[x[t]].T @ dz
            d_state += hidden.T @ dz
            d_hidden, d_cell = dz @ self.p[f"{side}_state"].T, d_cell * f
        grads[f"{side}_in"], grads[f"{side}_state"] = d_in, d_state

    def emissions(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores (step, row, tag) of ``x`` (step, row), and the states they come from."""
        keep = keep or (None, None)
        states = np.concatenate([self._run("forward", x, keep[0]), self._run("backward", x[::-1], keep[1])[::-1]], axis=2)
        return states @ self.p["out"] + self.p["bias"], states

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of the tags ``y`` and its gradient."""
        kept: tuple[list, list] = ([], [])
        scores, states = self.emissions(x, kept)
        steps, rows, _ = scores.shape
        moves = self.p["moves"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _logsumexp(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _logsumexp(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = _logsumexp(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - whole[:, None])
        d_moves = np.exp(alpha[:-1, :, :, None] + moves + (scores + beta)[1:, :, None, :]
                         - whole[:, None, None]).sum((0, 1))
        r = np.arange(rows)
        path = sum(scores[t, r, y[t]] for t in range(steps)) + moves[y[:-1], y[1:]].sum(0)
        d_scores -= np.eye(self.tags)[y]
        np.subtract.at(d_moves, (y[:-1], y[1:]), 1)
        d_scores, grads = d_scores / rows, {"moves": d_moves / rows}
        grads["out"] = np.einsum("trh,trk->hk", states, d_scores)
        grads["bias"] = d_scores.sum((0, 1))
        d_states = d_scores @ self.p["out"].T
        self._run_back("forward", x, kept[0], d_states[:, :, :HIDDEN], grads)
        self._run_back("backward", x[::-1], kept[1], d_states[::-1, :, HIDDEN:], grads)
        return float((whole - path).mean()), grads

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 48, rate: float = 0.03, seed: int = 1) -> None:
        """Adam on random batches of the sequences ``x`` and tags ``y`` (row, step)."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for n in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            _, grads = self.gradient(x[rows].T, y[rows].T)
            for name, g in grads.items():
                g = np.clip(g, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                step = mean[name] / (1 - 0.9 ** n) / (np.sqrt(square[name] / (1 - 0.99 ** n)) + 1e-8)
                self.p[name] = self.p[name] - rate * (1 - 0.9 * n / steps) * step

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags (row, step) of the sequences ``x`` (row, step)."""
        scores, _ = self.emissions(x.T)
        best, back = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.p["moves"]
            back.append(ways.argmax(1))
            best = scores[t] + ways.max(1)
        tags = [best.argmax(1)]
        for came_from in reversed(back):
            tags.append(came_from[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
