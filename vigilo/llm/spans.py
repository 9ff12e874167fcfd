"""Spans of text found by patterns and models, and their written forms."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tables import text_or_empty
from vigilo.llm.words import text_column


class Span(NamedTuple):
    """A finding: its kind, code points from start to end (exclusive), how sure it is, and whether a fixed rule made it."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    fixed: bool = True


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


class Placed:
    """Spans by place, so that those in a range are found without a look at all others."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans, key=lambda s: s.start)
        self.starts = [s.start for s in self.spans]
        self.reach = list(accumulate((s.end for s in self.spans), max))

    def within(self, start: int, end: int) -> Iterator[Span]:
        """The spans that overlap the range."""
        at = bisect_left(self.starts, end)
        while at and self.reach[at - 1] > start:
            at -= 1
            if self.spans[at].end > start:
                yield self.spans[at]


def apart(found: list[Span], more: Iterator[Span] | list[Span]) -> list[Span]:
    """``found`` and those of ``more`` that overlap nothing taken before them."""
    before, taken = Placed(found), []
    for span in more:
        at = bisect_left(taken, (span.end,))
        if not any(before.within(span.start, span.end)) and (not at or taken[at - 1][1] <= span.start):
            taken.insert(at, (span.start, span.end, span))
    return found + [span for *_, span in taken]


def replaced(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def report(docs: DataFrame, find: Callable[[list[str]], list[list[Span]]], kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, the number of fixed findings of each kind, ``base_sha256`` over these, and ``spans`` with all.

    ``find`` returns the findings of each of some texts, in the order in which they are written. A null text counts as empty.
    """
    names = ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"]

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find(text_column(batch, "text").to_pylist())
            fixed = [[s for s in spans if s.fixed] for spans in found]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in fixed], pa.int64()) for k in kinds]
            digests = pa.array([hashlib.sha256(written(spans).encode()).hexdigest() for spans in fixed], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, pa.array(list(map(written, found)), pa.string())], names)

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(reported, f"doc_id long, {', '.join(f'n_{k} long' for k in kinds)}, base_sha256 string, spans string")


def has_word_near(text: str, start: int, end: int, words: re.Pattern, reach: int = 40) -> bool:
    return bool(words.search(text[max(0, start - reach) : start]) or words.search(text[end : end + reach // 2]))
