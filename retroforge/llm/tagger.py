"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Both directions run side by side as one batched product.  Inputs are single
characters, so their part of the gates is a table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: ASCII, one class for all other characters, and one for the void around a text.
OTHER, VOID, CLASSES = 128, 129, 130


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights: gates from characters and from the last state (both for two
    directions), tag scores from states, a score for each tag, and transitions."""

    chars: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, tags: int, size: int, seed: int = 3) -> Tagger:
        r = np.random.default_rng(seed)
        chars = r.normal(0, 0.3, (2, CLASSES, 4 * size))
        chars[:, :, size:2 * size] += 1  # remember at first
        return cls(*(x.astype(np.float32) for x in (
            chars, r.normal(0, 0.3, (2, size, 4 * size)), r.normal(0, 0.3, (2, size, tags)), np.zeros(tags),
            np.eye(tags) * 0.5)))

    def run(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions: (2, length, size, windows), each in its own reading order."""
        n, length = windows.shape
        size = self.state.shape[1]
        # sigmoid(x) = (tanh(x / 2) + 1) / 2, so one tanh serves all gates.
        scale = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), size)
        chars = np.ascontiguousarray((self.chars * scale).transpose(0, 2, 1))
        state = np.ascontiguousarray((self.state * scale).transpose(0, 2, 1))
        states = np.empty((2, length, size, n), np.float32)
        h, c = np.zeros((2, size, n), np.float32), np.zeros((2, size, n), np.float32)
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        for t in range(length):
            gates = np.matmul(state, h)
            gates[0] += chars[0].take(columns[t], axis=1)
            gates[1] += chars[1].take(columns[length - 1 - t], axis=1)
            np.tanh(gates, out=gates)
            doors = gates[:, :3 * size]
            doors += 1
            doors *= 0.5
            before = c
            c = gates[:, size:2 * size] * c
            c += gates[:, :size] * gates[:, 3 * size:]
            squashed = np.tanh(c)
            h = np.multiply(gates[:, 2 * size:3 * size], squashed, out=states[:, t])
            if trace is not None:
                trace.append((gates, before, squashed))
        return states

    def tag_scores(self, states: np.ndarray) -> np.ndarray:
        """(length, tags, windows)"""
        return self.out[0].T @ states[0] + self.out[1].T @ states[1, ::-1] + self.bias[:, None]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, (windows, length).

        Where tag 0 leads everywhere by more than transitions can make up for,
        it is the whole sequence.  Elsewhere best scores from both ends meet at
        each character; the tag with the largest sum lies on the best path.
        """
        scores = self.tag_scores(self.run(windows))
        found = np.zeros(windows.shape, np.int8)
        gain = 2 * max(0.0, float(self.moves.max() - self.moves[0, 0]))
        open_ = np.flatnonzero((scores[:, 0] - scores[:, 1:].max(axis=1)).min(axis=0) <= gain)
        if not len(open_):
            return found
        scores = np.ascontiguousarray(scores[:, :, open_])
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            ahead[t] += (ahead[t - 1][:, None] + self.moves[:, :, None]).max(axis=0)
        for t in range(len(scores) - 2, -1, -1):
            behind[t] = ((behind[t + 1] + scores[t + 1])[:, None] + self.moves.T[:, :, None]).max(axis=0)
        found[open_] = (ahead + behind).argmax(axis=1).T
        return found

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of a character and the gradient of each weight."""
        trace: list = []
        states = self.run(windows, trace)
        scores, truth = self.tag_scores(states).transpose(0, 2, 1).astype(np.float64), tags.T
        length, n, k = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + self.moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = log_sum(self.moves + (behind[t + 1] + scores[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        pairs = np.exp(ahead[:-1, :, :, None] + self.moves + (behind[1:] + scores[1:])[:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (truth[:-1], truth[1:]), 1)
        error = np.exp(ahead + behind - total[:, None])
        hit = np.take_along_axis(scores, truth[:, :, None], 2).sum() + self.moves[truth[:-1], truth[1:]].sum()
        np.put_along_axis(error, truth[:, :, None], np.take_along_axis(error, truth[:, :, None], 2) - 1, 2)
        error = (error / (n * length)).astype(np.float32)
        sides = np.stack([error, error[::-1]])
        size = self.state.shape[1]
        d_out = np.einsum("dtsn,dtnk->dsk", states, sides, optimize=True)
        from_tags = np.einsum("dtnk,dsk->dtsn", sides, self.out, optimize=True)
        d_chars, d_state = np.zeros_like(self.chars), np.zeros_like(self.state)
        dh, dc = np.zeros((2, size, n), np.float32), np.zeros((2, size, n), np.float32)
        one_hot = np.eye(CLASSES, dtype=np.float32)
        for t in range(length - 1, -1, -1):
            gates, before, squashed = trace[t]
            i, f, o, g = (gates[:, j * size:(j + 1) * size] for j in range(4))
            dh = dh + from_tags[:, t]
            dc = dc + dh * o * (1 - squashed**2)
            d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                dc * i * (1 - g**2)], axis=1)
            if t:
                d_state += np.matmul(states[:, t - 1], d.transpose(0, 2, 1))
            for side, column in ((0, windows[:, t]), (1, windows[:, length - 1 - t])):
                d_chars[side] += (d[side] @ one_hot[column]).T
            dh, dc = np.matmul(self.state, d), dc * f
        return float((total.sum() - hit) / (n * length)), [
            d_chars, d_state, d_out, error.sum(axis=(0, 1)), (pairs / (n * length)).astype(np.float32)]

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.02) -> float:
        """Adam over random batches, with a falling rate; the last loss."""
        r, weights = np.random.default_rng(5), [self.chars, self.state, self.out, self.bias, self.moves]
        mean, square, loss = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0.0
        for step in range(1, steps + 1):
            chosen = r.integers(0, len(windows), batch)
            loss, found = self.gradients(windows[chosen], tags[chosen])
            norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in found))))
            for w, g, m, s in zip(weights, found, mean, square):
                g = g / norm
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return loss
