"""A small bidirectional LSTM, in numpy, that tells a page's main text from the rest.

It reads the page's blocks in order, both ways, so each is judged by all others.
A block is the sum of random vectors of its path's names, the mean of random
vectors of its words, its length and its share of links. The model is trained on
page layouts put together at random, which the code below describes.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa

from larder.llm.tokens import word_hashes

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 24, 20
Block = tuple[tuple[str, ...], str, float]


_WORDS = np.random.default_rng(11).normal(size=(1 << 14, WORD_SIZE)).astype(np.float32)
_NAMES = np.random.default_rng(12).normal(size=(1 << 13, PATH_SIZE)).astype(np.float32) * 3 / np.float32(PATH_SIZE**0.5)


@lru_cache(20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """The sum of fixed random vectors of a path's names."""
    return _NAMES[[crc32(name.encode()) % len(_NAMES) for name in set(path)]].sum(axis=0)


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    paths = np.array([_path_vector(b[0]) for b in blocks])
    hashes, words = word_hashes(pa.array([b[1] for b in blocks]))
    sums = np.add.reduceat(_WORDS[hashes >> np.uint64(50)], words[:-1])
    counts = np.diff(words)[:, None].astype(np.float32)
    links = np.array([[b[2]] for b in blocks], dtype=np.float32)
    return np.hstack([paths, sums / counts, np.log(counts) - 2, links * 2 - 1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """Weights: per direction of input, of state and bias, then those of the output."""

    def __init__(self, seed: int = 1) -> None:
        rng, width = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 2
        scale = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = []
        for _ in range(2):
            bias = np.zeros(4 * HIDDEN, dtype=np.float32)
            bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
            self.weights += [scale(width, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN), bias]
        self.weights += [scale(2 * HIDDEN, 1), np.zeros(1, dtype=np.float32)]

    @staticmethod
    def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, which of their places are blocks, and the order that turns each page round."""
        sizes = np.array([len(p) for p in pages])
        inputs = np.zeros((len(pages), sizes.max(), pages[0].shape[1]), dtype=np.float32)
        for row, page in zip(inputs, pages, strict=True):
            row[: len(page)] = page
        place = np.arange(sizes.max())
        real = place < sizes[:, None]
        return inputs, real, np.where(real, sizes[:, None] - 1 - place, place)

    @staticmethod
    def _run(inputs: np.ndarray, w: np.ndarray, u: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list]:
        gates = inputs @ w + bias
        state = memory = np.zeros((len(inputs), HIDDEN), dtype=np.float32)
        states, steps = np.zeros((*inputs.shape[:2], HIDDEN), dtype=np.float32), []
        for t in range(inputs.shape[1]):
            z = gates[:, t] + state @ u
            take, keep, show = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            new, old = np.tanh(z[:, 3 * HIDDEN :]), memory
            memory = keep * old + take * new
            shown = np.tanh(memory)
            steps.append((take, keep, show, new, old, shown))
            states[:, t] = state = show * shown
        return states, steps

    def _forward(self, inputs: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, tuple]:
        turned = np.take_along_axis(inputs, turn[:, :, None], axis=1)
        there, steps = self._run(inputs, *self.weights[:3])
        back, back_steps = self._run(turned, *self.weights[3:6])
        both = np.concatenate([there, np.take_along_axis(back, turn[:, :, None], axis=1)], axis=2)
        logits = (both @ self.weights[6])[:, :, 0] + self.weights[7]
        return logits, (turned, there, steps, back, back_steps, both)

    @staticmethod
    def _backward(inputs: np.ndarray, states: np.ndarray, steps: list, u: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of one direction, back through time."""
        dz = np.zeros((*inputs.shape[:2], 4 * HIDDEN), dtype=np.float32)
        d_state = d_memory = np.zeros((len(inputs), HIDDEN), dtype=np.float32)
        for t in range(inputs.shape[1] - 1, -1, -1):
            take, keep, show, new, old, shown = steps[t]
            d_state = d_state + error[:, t]
            d_memory = d_memory + d_state * show * (1 - shown**2)
            parts = d_memory * new * take * (1 - take), d_memory * old * keep * (1 - keep)
            parts += d_state * shown * show * (1 - show), d_memory * take * (1 - new**2)
            dz[:, t] = np.concatenate(parts, axis=1)
            d_state, d_memory = dz[:, t] @ u.T, d_memory * keep
        flat = dz.reshape(-1, dz.shape[2])
        before = np.concatenate([np.zeros_like(states[:, :1]), states[:, :-1]], axis=1)
        return [inputs.reshape(len(flat), -1).T @ flat, before.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 32, rate: float = 0.01) -> None:
        """Train by Adam on the cross entropy of each block, on pages of like length at a time."""
        rng = np.random.default_rng(5)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        steps = epochs * -(-len(pages) // batch)
        for step in range(steps):
            if step * batch % len(pages) < batch:
                order = rng.permutation(len(pages))
                order = [sorted(order[k : k + 8 * batch], key=lambda p: len(pages[p])) for k in range(0, len(pages), 8 * batch)]
                order = np.concatenate(order)
            rows = order[np.arange(step * batch, (step + 1) * batch) % len(pages)]
            inputs, real, turn = self._pad([pages[k] for k in rows])
            wanted = self._pad([labels[k][:, None] for k in rows])[0][:, :, 0]
            logits, (turned, there, there_steps, back, back_steps, both) = self._forward(inputs, turn)
            error = ((_sigmoid(logits) - wanted) * real / real.sum())[:, :, None].astype(np.float32)
            spread = error @ self.weights[6].T
            spread_back = np.take_along_axis(spread[:, :, HIDDEN:], turn[:, :, None], axis=1)
            slopes = self._backward(inputs, there, there_steps, self.weights[1], spread[:, :, :HIDDEN])
            slopes += self._backward(turned, back, back_steps, self.weights[4], spread_back)
            slopes += [both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), error.sum(axis=(0, 1))]
            pace = rate * min(1, 3 * (1 - step / steps))
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                gain = pace * np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
                self.weights[k] = self.weights[k] - np.float32(gain) * first[k] / (np.sqrt(second[k]) + np.float32(1e-6))

    def predict(self, pages: list[np.ndarray], at_once: int = 20_000) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of like length run together."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k]))
        while order:
            count = max(1, min(len(order), at_once // len(pages[order[-1]])))
            rows, order = order[-count:], order[:-count]
            inputs, _, turn = self._pad([pages[k] for k in rows])
            logits, _ = self._forward(inputs, turn)
            for k, row in zip(rows, logits, strict=True):
                found[k] = row[: len(pages[k])] > 0
        return found
