"""A bidirectional gated recurrent network over bytes, in numpy, with its own training.

It reads byte sequences of one length side by side and gives every position a probability
for each class.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class ByteGru:
    """``inputs``: per direction, what each byte adds to the gates (update, reset, new state)."""

    def __init__(self, hidden: int, n_classes: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "inputs": rng.normal(0, 0.3, (2, 256, 3 * hidden)), "states": rng.normal(0, 0.3, (2, hidden, 3 * hidden)),
            "out": rng.normal(0, 0.3, (2, hidden, n_classes)), "bias": np.zeros(n_classes)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, text: np.ndarray, way: int, kept: list | None = None) -> np.ndarray:
        """States (length, sequences, hidden) of one direction; ``kept`` gets what training needs."""
        n, h = self.hidden, np.zeros((text.shape[1], self.hidden), np.float32)
        inputs, states = self.weights["inputs"][way], self.weights["states"][way]
        out = np.empty((*text.shape, n), np.float32)
        for t in range(len(text)) if way == 0 else range(len(text) - 1, -1, -1):
            x, u = inputs.take(text[t], axis=0), h @ states
            gates = _sigmoid(x[:, :2 * n] + u[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + r * u[:, 2 * n:])
            if kept is not None:
                kept.append((t, h, z, r, new, u[:, 2 * n:]))
            h = out[t] = new + z * (h - new)
        return out

    def logits(self, text: np.ndarray) -> np.ndarray:
        """(length, sequences, classes) for bytes of shape (length, sequences)."""
        out = self.weights["out"]
        return self._run(text, 0) @ out[0] + self._run(text, 1) @ out[1] + self.weights["bias"]

    def gradients(self, text: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean loss when each position has its text's class."""
        n, w = self.hidden, self.weights
        kept: tuple[list, list] = ([], [])
        states = [self._run(text, way, kept[way]) for way in (0, 1)]
        wrong = softmax(states[0] @ w["out"][0] + states[1] @ w["out"][1] + w["bias"])
        wrong[:, np.arange(text.shape[1]), classes] -= 1
        wrong /= wrong.shape[0] * wrong.shape[1]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        used, which = np.unique(text, return_inverse=True)
        one_hot = np.eye(len(used), dtype=np.float32)[which.ravel()]
        grads["bias"] = wrong.sum(axis=(0, 1))
        for way in (0, 1):
            grads["out"][way] = np.tensordot(states[way], wrong, ((0, 1), (0, 1)))
            back = wrong @ w["out"][way].T
            carry = np.zeros_like(back[0])
            inner = np.empty((*text.shape, 3 * n), np.float32)
            for t, before, z, r, new, u in reversed(kept[way]):
                total = back[t] + carry
                d_new = total * (1 - z) * (1 - new * new)
                d_z, d_r = total * (before - new) * z * (1 - z), d_new * u * r * (1 - r)
                inner[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                recurrent = np.concatenate([d_z, d_r, d_new * r], axis=1)
                grads["states"][way] += before.T @ recurrent
                carry = total * z + recurrent @ w["states"][way].T
            grads["inputs"][way][used] = one_hot.T @ inner.reshape(-1, 3 * n)
        return grads

    def train(self, text: np.ndarray, classes: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02,
              seed: int = 0) -> None:
        """Adam on random batches of the given sequences (length, sequences)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, text.shape[1], batch)
            for k, g in self.gradients(text[:, at], classes[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7
                slower = rate * (1 - step / (steps + 1))
                self.weights[k] -= (slower * mean[k] / (1 - 0.9 ** step) / size).astype(np.float32)
