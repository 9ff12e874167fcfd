"""Words and lines of whole texts as flat numpy arrays, one Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled as UTF-8 bytes: every function works on all texts of a
slice at once, so the cost per text stays small and no per-word Python object is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64 bits (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash factor, modulo 2**64."""
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(max(n - 1, 0), FACTOR))), dtype=np.uint64)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as text with 64-bit offsets; null becomes the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each; a longer text forms a range of its own."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + most_bytes, side="right")), first + 1)
        yield first, last
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and where each text starts (one entry more than texts)."""
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[cuts[0] : cuts[-1]], cuts - cuts[0]


def word_spans(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of each word, and the number of the first word of each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = cuts[(cuts > 0) & (cuts < len(data))]
    begins[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, cuts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    reach = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, reach)
    terms = np.zeros(len(data) + 1, np.uint64)
    terms[starts[0] + 1 :] = (data[starts[0] :].astype(np.uint64) + np.uint64(1)) * powers(int(reach.max()))[place]
    sums = np.cumsum(terms, dtype=np.uint64)
    return mixed(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64) * FACTOR)


def run_hashes(items: np.ndarray, firsts: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring items inside each text, and where each text's runs start.

    With ``short``, a text of fewer items, but at least one, has a single run: all its items.
    """
    counts = np.diff(firsts)
    runs = np.maximum(counts - size + 1, (counts > 0) if short else 0)
    out = np.concatenate(([0], np.cumsum(runs)))
    begin = np.repeat(firsts[:-1] - out[:-1], runs) + np.arange(out[-1])
    left = np.repeat(firsts[1:], runs) - begin
    padded = np.concatenate((items, np.zeros(size, np.uint64)))
    total = np.zeros(out[-1], np.uint64)
    for k, power in enumerate(powers(size + 1)[1:]):
        total += np.where(left > k, padded[begin + k] * power, np.uint64(0))
    return mixed(total), out


def sum_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    sums = np.concatenate((np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values)))
    return sums[firsts[1:]] - sums[firsts[:-1]]
