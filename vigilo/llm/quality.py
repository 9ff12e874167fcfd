"""Quality rules: fixed repetition and length rules, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams. It learns from
documents with a quality label. Each third of them is scored by a model that has not seen it; these
scores show how to turn a score into a probability, and the three models' mean weights judge new texts. A document is kept if it passes the fixed rules and its probability of being
good reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.linear import Sample, calibrate, describe, fit, score_texts, text_features
from vigilo.llm.tables import quote, text_or_empty
from vigilo.llm.words import hash_spans, mixed, run_hashes, slices, sum_by_text, text_bytes, text_column, word_spans

#: At most so many labelled documents of either class are used for fitting.
LABELLED = 1500
FOLDS = 3
#: A document is rejected only when the model is 90% sure that it is bad.
KEEP_FROM = 0.1
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"


@dataclass
class QualityModel:
    """Weights of the n-grams and the calibration of their sum. Without weights, all texts score 1."""

    weights: np.ndarray | None
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.ones(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * score_texts(text_features(texts), self.weights) + self.shift, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> QualityModel:
    """Fit on at most ``most`` good and ``most`` bad documents of those that ``labels`` covers.

    ``labels`` has ``doc_id, quality`` (1: good, 0: bad); other values and null are ignored. If one
    class is missing there is nothing to learn, and the model accepts every text.
    """
    chosen = [labels.where(F.col("quality") == q).select("doc_id", F.lit(str(q)).alias("label")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for q in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    sample = Sample(describe(docs.select("doc_id", text_or_empty().alias("text")).join(few, "doc_id"), text_features).collect())
    good = sample.labels == "1"
    if good.all() or not good.any():
        return QualityModel(None)
    part = np.zeros(len(good), int)
    for one in (True, False):
        part[good == one] = np.arange((good == one).sum()) % FOLDS
    if min(good.sum(), (~good).sum()) < FOLDS:
        weights = fit(sample, np.ones(len(good), bool), good)
        return QualityModel(weights, *calibrate(sample.scores(weights, np.ones(len(good), bool)), good))
    scores, every = np.zeros(len(good)), []
    for k in range(FOLDS):
        every.append(fit(sample, part != k, good))
        scores[part == k] = sample.scores(every[-1], part == k)
    return QualityModel(np.mean(every, axis=0), *calibrate(scores, good))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts over each whole text that the fixed rules and reports use."""
    data, cuts = text_bytes(texts)
    starts, ends, firsts = word_spans(data, cuts)
    words = hash_spans(data, starts, ends)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    return {
        "n_words": np.diff(firsts),
        "word_chars": sum_by_text(begins[ends] - begins[starts], firsts),
        "n_symbols": sum_by_text(symbols, cuts),
        "n_dup_lines": repeated_lines(data, cuts, starts),
        "n_repeat_words": repeated_words(words, firsts),
    }


def repeated_lines(data: np.ndarray, cuts: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((cuts[:-1], breaks + 1)))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - ((end > begin) & (data[end - 1] == 10)) if len(begin) else end
    has_word = np.searchsorted(word_starts, end) > np.searchsorted(word_starts, begin)
    begin, end = begin[has_word], end[has_word]
    owner = np.searchsorted(cuts, begin, side="right") - 1
    key = mixed(hash_spans(data, begin, end) + mixed(owner.astype(np.uint64)))
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    return np.bincount(owner[again], minlength=len(cuts) - 1)


def repeated_words(words: np.ndarray, firsts: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a run of ``size`` words found more than once in the text."""
    runs, out = run_hashes(words, firsts, size, short=False)
    counts = np.diff(out)
    key = runs + mixed(np.repeat(np.arange(len(counts), dtype=np.uint64), counts))
    order = np.argsort(key)
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), bool)
    again[order] = same[1:] | same[:-1]
    at = np.flatnonzero(again) + np.repeat(firsts[:-1] - out[:-1], counts)[again]
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[at + k] = True
    return sum_by_text(covered, firsts)


SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double"


def judge(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with the counts of each whole text, its probability of being good, and the verdict.

    The fixed rules fail a text with fewer than 50 words, or with over half of its words in runs of
    three that occur again. A null text counts as empty. Columns of ``docs`` that have the name of
    a result column are replaced.
    """
    names = [field.split(" ")[0] for field in SCHEMA.split(", ")]
    others = [c for c in docs.columns if c not in names]
    plain = docs.select(*[F.col(quote(c)).alias(f"c{i}") for i, c in enumerate(others)])
    held = plain.columns
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, f"c{others.index('text')}")
            for first, last in slices(texts):
                part = texts.slice(first, last - first)
                counts = text_counts(part)
                n, repeated = counts["n_words"], counts["n_repeat_words"]
                failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
                good = spread.value.probability(part)
                results = [pa.array(v.astype(np.int64)) for v in counts.values()] + [pa.array(failed), pa.array(~failed & (good >= keep_from)), pa.array(good)]
                yield pa.RecordBatch.from_arrays(batch.slice(first, last - first).columns + results, held + names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    return plain.mapInArrow(judged, f"{fields}, {SCHEMA}").toDF(*others, *names)
