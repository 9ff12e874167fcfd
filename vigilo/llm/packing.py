"""Pack documents into as few fixed-length sequences as possible with a grouping genetic algorithm.

Documents longer than a sequence are cut; nothing else is. Pieces are dealt into groups of a
few thousand, and each group is packed on several islands, each with a population of its own. A
solution is a set of bins. Crossover puts whole well-filled bins of one parent into a copy of the
other, drops the bins that hold the same pieces again, and fits the pieces which that displaces
where they leave the least space. Between two epochs, every island sends its best solution to
the next one. A group's best solution over all islands counts. Its emptiest bins then meet those
of other groups in new groups, until one group is left, so a table has no half-empty sequence
for each group.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tables import materialize, text_or_empty
from vigilo.llm.tokens import SLICE, encoder
from vigilo.llm.words import slices, text_column

CAPACITY = 4096
END_ID = 1
GROUP = 8192
ISLANDS, EPOCHS, POPULATION, CHILDREN = 2, 2, 4, 12
#: One in so many bins of a group, the emptiest, is packed again with those of other groups.
PASSED_ON = 64

#: Bins as lists of piece numbers.
Bins = list[list[int]]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's ids, closed by ``end_id`` and cut at ``capacity``.

    A null text counts as empty and has one piece with the end id alone. Repeated rows are
    documents of their own.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts, SLICE):
                ids, starts = encoder(tokenizer).encode(texts.slice(first, last - first), end_id)
                counts = -(-np.diff(starts) // capacity)
                owner = np.repeat(np.arange(len(counts)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(np.diff(starts)[owner] - start, capacity)
                begin = (starts[:-1][owner] + start).tolist()
                crc = [zlib.crc32(ids[b : b + n]) for b, n in zip(begin, length.tolist(), strict=True)]
                rows = batch.column("doc_id").slice(first, last - first).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([rows, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())], names)

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(bins: Bins, loose: list[int], lengths: list[int], capacity: int) -> Bins:
    """Put each loose piece, longest first, into the bin with the smallest gap that holds it, or a new one.

    Gaps in use are the bits of one number, so the smallest sufficient one is found at once.
    """
    by_gap: dict[int, Bins] = {}
    gaps = 0
    for one in bins:
        gap = capacity - sum([lengths[i] for i in one])
        by_gap.setdefault(gap, []).append(one)
        gaps |= 1 << gap
    for i in sorted(loose, key=lengths.__getitem__, reverse=True):
        need = lengths[i]
        wide = gaps >> need
        if wide:
            gap = need + (wide & -wide).bit_length() - 1
            one = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            one.append(i)
        else:
            gap, one = capacity, [i]
            bins.append(one)
        by_gap.setdefault(gap - need, []).append(one)
        gaps |= 1 << (gap - need)
    return bins


def closest_fit(loose: list[int], lengths: list[int], capacity: int) -> Bins:
    """New bins for loose pieces: the longest one left, then the one or two that leave the least space, until none fits."""
    left = np.array(sorted(loose, key=lengths.__getitem__), np.int64)
    size = np.array([lengths[i] for i in left.tolist()], np.int64)
    bins = []
    while len(left):
        one, gap = [int(left[-1])], capacity - int(size[-1])
        left, size = left[:-1], size[:-1]
        while len(left) and size[0] <= gap:
            fits = int(np.searchsorted(size, gap, side="right"))
            # Beside each piece, the longest shorter one that still fits.
            beside = np.minimum(np.searchsorted(size, gap - size[:fits], side="right"), np.arange(fits)) - 1
            pair = np.where(beside >= 0, size[:fits] + size[beside], 0)
            k = int(pair.argmax())
            take = [k, int(beside[k])] if pair[k] > size[fits - 1] else [fits - 1]
            one += left[take].tolist()
            gap -= int(size[take].sum())
            left, size = np.delete(left, take), np.delete(size, take)
        bins.append(one)
    return bins


def crossed(giver: Bins, taker: Bins, lengths: list[int], capacity: int, draw: np.random.Generator) -> Bins:
    """A copy of ``taker`` that holds some of the well-filled bins of ``giver`` whole.

    The pieces of bins that lost some to these, and of the emptiest others, are fitted again:
    most into new bins, those of the last and emptiest new bins into the smallest gaps anywhere.
    """
    filled = lambda bins: np.array([sum([lengths[i] for i in one]) for one in bins])
    fill = filled(giver)
    well = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    kept = [list(giver[k]) for k in well[draw.random(len(well)) < draw.uniform(0.2, 0.8)]]
    held = {i for one in kept for i in one}
    fill = filled(taker)
    least, loose = np.quantile(fill, draw.uniform(0, 0.5)), []
    for one, full in zip(taker, fill.tolist(), strict=True):
        if full > least and held.isdisjoint(one):
            kept.append(list(one))
        else:
            loose += [i for i in one if i not in held]
    new = closest_fit(loose, lengths, capacity)
    last = len(new) - -(-len(new) // 4)
    return best_fit(kept + new[:last], [i for one in new[last:] for i in one], lengths, capacity)


def fitness(bins: Bins, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, full and empty bins rather than evenly filled ones."""
    return -len(bins), sum((sum([lengths[i] for i in one]) / capacity) ** 2 for one in bins)


def evolve(lengths: list[int], elites: list[Bins], seed: list[int], capacity: int = CAPACITY) -> Bins:
    """One epoch of an island: the best solution it finds from elites and best-fit starts."""
    draw, least = np.random.default_rng(seed), -(-sum(lengths) // capacity)
    herd = elites + [best_fit([], list(range(len(lengths))), lengths, capacity)]
    while len(herd) < POPULATION:
        first = draw.permutation(len(lengths))[: len(lengths) // 4].tolist()
        late = set(first)
        herd.append(best_fit(best_fit([], first, lengths, capacity), [i for i in range(len(lengths)) if i not in late], lengths, capacity))
    rank = lambda bins: fitness(bins, lengths, capacity)
    herd.sort(key=rank, reverse=True)
    for _ in range(CHILDREN):
        if len(herd[0]) == least:
            break
        a, b = draw.choice(len(herd), 2, replace=False)
        herd[-1] = crossed(herd[a], herd[b], lengths, capacity, draw)
        herd.sort(key=rank, reverse=True)
    return herd[0]


def to_bytes(bins: Bins, count: int) -> bytes:
    """The bin number of every piece."""
    out = np.zeros(count, np.int32)
    for number, one in enumerate(bins):
        out[one] = number
    return out.tobytes()


def from_bytes(data: bytes) -> Bins:
    numbers = np.frombuffer(data, np.int32)
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)] if len(order) else []


def ordered(group: pd.DataFrame) -> pd.DataFrame:
    """The same order of a group's pieces in every task."""
    return group.sort_values(["length", "doc_id", "piece", "start", "ids_crc32", "sequence_id"], kind="stable", ignore_index=True)


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``: their sequence, and their place in it without gaps.

    ``parts`` has the columns of :func:`pieces`; lengths are from 1 to ``capacity``.
    """
    least = max(GROUP, 2 * capacity)
    left, level, done = materialize(parts.withColumn("sequence_id", F.lit(None).cast("long"))), 0, []
    while True:
        # A group has two bins or more on average and passes on one at least, so the bins left halve or better.
        groups = max(left.count() // least, 1)
        packed = packed_groups(left, groups, level, capacity)
        if groups == 1:
            done.append(packed.drop("passed_on"))
            return functools.reduce(DataFrame.unionByName, done)
        packed = materialize(packed)
        done.append(packed.where("NOT passed_on").drop("passed_on"))
        left, level = packed.where("passed_on").drop("passed_on", "offset"), level + 1


def packed_groups(parts: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    """Deal pieces into groups and pack each; ``passed_on`` marks the pieces of a group's emptiest bins.

    Pieces that have a ``sequence_id`` stay together when dealt, and their bins are a first solution.
    """
    apart = F.coalesce("sequence_id", F.xxhash64("doc_id", "piece", "ids_crc32"))
    dealt = parts.withColumn("group", F.pmod(F.xxhash64(apart, F.lit(level)), F.lit(groups)))
    islands = dealt.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
    state = "group long, island int, bins long, fill double, solution binary"

    def epoch(number: int):
        def evolved(key: tuple, group: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
            group = ordered(group)
            lengths, first = group["length"].tolist(), [from_bytes(s) for s in elites["solution"]]
            if level and not number:
                first.append(from_bytes(pd.factorize(group["sequence_id"])[0].astype(np.int32).tobytes()))
            best = evolve(lengths, first, [int(key[0]), int(key[1]), number, level], capacity)
            count, fill = fitness(best, lengths, capacity)
            send = pd.DataFrame({"group": key[0], "island": [key[1], (key[1] + 1) % ISLANDS], "bins": -count, "fill": fill, "solution": to_bytes(best, len(lengths))})
            return send.drop_duplicates("island")

        return evolved

    elites = parts.sparkSession.createDataFrame([], state)
    for number in range(EPOCHS):
        elites = islands.groupBy("group", "island").cogroup(elites.groupBy("group", "island")).applyInPandas(epoch(number), state)
    best = elites.groupBy("group").agg(F.min_by("solution", F.struct("bins", -F.col("fill"), "island")).alias("solution"))

    def placed(key: tuple, group: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        group = ordered(group)
        number = np.frombuffer(best["solution"][0], np.int32).astype(np.int64)
        fill = np.bincount(number, group["length"])
        emptiest = np.argsort(fill, kind="stable")[: max(len(fill) // PASSED_ON, 1)]
        group["sequence_id"] = level * 2**56 + int(key[0]) * 2**32 + number
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        group["passed_on"] = np.isin(number, emptiest)
        return group.drop(columns="group")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, passed_on boolean"
    return dealt.groupBy("group").cogroup(best.groupBy("group")).applyInPandas(placed, schema)


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document of ``docs`` (``doc_id, text``) packed into sequences; an empty table gives none."""
    return pack(pieces(docs, tokenizer))
