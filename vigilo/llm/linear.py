"""Linear models over hashed word and character n-grams of whole texts.

A text is described by how often each hashed n-gram occurs among all its n-grams, per kind of
n-gram. Tasks describe a bounded sample of labelled texts; the driver fits weights on these
sparse rows, whose size doesn't depend on the length of a text; tasks then score every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilo.llm.words import hash_spans, run_hashes, slices, text_bytes, text_column, word_spans

BITS = 16

#: Number of each feature of some texts together, then the first and the end feature of each text.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]


def character_features(data: np.ndarray, cuts: np.ndarray, size: int, kind: int) -> Features:
    """Byte n-grams of up to 4 bytes; a shorter text has none."""
    code = np.zeros(len(data), np.uint32)
    for k in range(size):
        code[: len(data) - k] += data[k:].astype(np.uint32) << np.uint32(8 * k)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)) + np.uint32(kind << BITS), cuts[:-1], np.maximum(cuts[1:] - size + 1, cuts[:-1])


def word_features(words: np.ndarray, firsts: np.ndarray, size: int, kind: int) -> Features:
    runs, out = run_hashes(words, firsts, size, short=False)
    return (runs >> np.uint64(64 - BITS)).astype(np.uint32) + np.uint32(kind << BITS), out[:-1], out[1:]


def text_features(texts: pa.Array) -> list[Features]:
    """Byte 3-grams and 4-grams, words and word pairs."""
    data, cuts = text_bytes(texts)
    starts, ends, firsts = word_spans(data, cuts)
    words = hash_spans(data, starts, ends)
    return [character_features(data, cuts, 3, 0), character_features(data, cuts, 4, 1), word_features(words, firsts, 1, 2), word_features(words, firsts, 2, 3)]


def describe(rows: DataFrame, features: Callable[[pa.Array], list[Features]]) -> DataFrame:
    """``label, at, value`` of rows ``label, text``: the distinct features of each text and their shares."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts):
                kinds = features(texts.slice(first, last - first))
                at, value = [], []
                for i in range(last - first):
                    parts = [np.unique(f[a[i] : b[i]], return_counts=True) for f, a, b in kinds]
                    at.append(np.concatenate([p for p, _ in parts]).astype(np.uint32).tobytes())
                    value.append(np.concatenate([n / max(n.sum(), 1) for _, n in parts]).astype(np.float32).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, last - first), pa.array(at, pa.binary()), pa.array(value, pa.binary())], ["label", "at", "value"])

    return rows.select("label", "text").mapInArrow(described, "label string, at binary, value binary")


class Sample:
    """Sparse rows of a bounded sample, in the driver's memory. They are read a few hundred at a time."""

    def __init__(self, rows: list):
        rows.sort(key=lambda r: (r["label"], zlib.crc32(r["at"]), zlib.crc32(r["value"])))
        self.labels = np.array([r["label"] for r in rows])
        self.at = [np.frombuffer(r["at"], np.uint32) for r in rows]
        self.value = [np.frombuffer(r["value"], np.float32) for r in rows]

    def parts(self, held: np.ndarray, size: int = 256) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For some of the rows at a time: their place among ``held``, and the features, values and owners of these."""
        for low in range(0, len(held), size):
            rows = held[low : low + size]
            owner = np.repeat(np.arange(len(rows)), [len(self.at[i]) for i in rows])
            yield slice(low, low + len(rows)), np.concatenate([self.at[i] for i in rows]), np.concatenate([self.value[i] for i in rows]), owner

    def scores(self, weights: np.ndarray, which: np.ndarray) -> np.ndarray:
        out = np.zeros(int(which.sum()))
        for place, at, value, owner in self.parts(np.flatnonzero(which)):
            out[place] = np.bincount(owner, weights[at] * value, minlength=place.stop - place.start)
        return out


def fit(sample: Sample, which: np.ndarray, positive: np.ndarray, hinge: bool = False, kinds: int = 4, rounds: int = 60) -> np.ndarray:
    """Weights that tell positive rows from the others, each class counting the same in total.

    Minimises logistic loss, or squared hinge loss (a support vector machine), plus a small
    square penalty, by full gradients with a step per weight.
    """
    held = np.flatnonzero(which)
    sign = np.where(positive[which], 1.0, -1.0)
    each = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1))
    weights, seen = np.zeros(kinds << BITS), np.full(kinds << BITS, 1e-12)
    for _ in range(rounds):
        gradient = 1e-7 * weights
        for place, at, value, owner in sample.parts(held):
            margin = sign[place] * np.bincount(owner, weights[at] * value, minlength=place.stop - place.start)
            slope = -2 * np.maximum(0, 1 - margin) if hinge else -1 / (1 + np.exp(np.clip(margin, -30, 30)))
            gradient += np.bincount(at, (slope * sign[place] * each[place])[owner] * value, minlength=len(weights))
        seen += gradient**2
        weights -= gradient / np.sqrt(seen)
    return weights.astype(np.float32)


def calibrate(scores: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt), fitted with softened labels.

    Newton steps are halved until the loss falls, so separable or constant scores are safe too.
    """
    up, down = positive.sum(), (~positive).sum()
    want = np.where(positive, (up + 1) / (up + 2), 1 / (down + 2))
    x = np.stack((scores, np.ones(len(scores))), axis=1)
    loss = lambda w: np.logaddexp(0, x @ w).sum() - want @ (x @ w) + 1e-3 * w[0] ** 2
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - want) + np.array([2e-3 * w[0], 0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([2e-3, 1e-6]), gradient)
        size = 1.0
        while size > 1e-4 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_texts(features: list[Features], weights: np.ndarray) -> np.ndarray:
    """The linear score of each text."""
    total = 0
    for numbers, first, end in features:
        sums = np.concatenate(([0.0], np.cumsum(weights[numbers], dtype=np.float64)))
        total = total + (sums[end] - sums[first]) / np.maximum(end - first, 1)
    return total


