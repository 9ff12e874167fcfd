"""Vector codes against a plain version without trees."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from vigilo.llm import vector_codes
from vigilo.llm.cover_trees import assign, grow, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


def plain_codes(rows):
    kept = [(i, v, label) for i, v, label, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    parts = [[tuple(math.floor(1024 * x) for x in v[k * len(v) // 4 : (k + 1) * len(v) // 4]) for _, v, _ in kept] for k in range(4)]
    start = sorted((n for n, r in enumerate(kept) if r[0] is not None), key=lambda n: (kept[n][0], kept[n][1]))[:256]
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for part in parts:
        book = [part[n] for n in start]
        away = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, e)), n) for n, e in enumerate(book))
        for _ in range(4):
            held = {}
            for p in part:
                held.setdefault(away(p)[1], []).append(p)
            book = [tuple(sum(c) // len(held[n]) for c in zip(*held[n])) if n in held else e for n, e in enumerate(book)]
        for n, p in enumerate(part):
            error, entry = away(p)
            codes[n], errors[n] = codes[n] + f"{entry:02x}", errors[n] + error
        books += [x for e in book for x in e]
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    return sorted(((i, c, e, by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, errors)), key=str)


def vectors(count, seed=1, groups=12):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, 8))
    return [(i, [float(np.float32(x)) for x in centres[i % groups] + draw.normal(size=8) * 0.02], (None, 1, 2)[i % 3], "x") for i in range(count)]


@pytest.mark.parametrize("count", [1, 5, 700])
def test_codes_match_the_plain_version(spark, count, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 200)
    rows = vectors(count)
    rows += [rows[0]] * 40 + [(9001, None, 1, None), (9002, [0.1] * 7 + [None], 1, None), (9003, [float("nan")] * 8, None, None), (9004, [float("-inf")] * 8, 2, None), (None, [0.5] * 8, None, None)]
    found = vector_codes.codes_and_errors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == plain_codes(rows)


def test_no_vectors(spark):
    assert vector_codes.codes_and_errors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.codes_and_errors(spark.createDataFrame([(1, None, 1, "")], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="multiple of 4"):
        vector_codes.codes_and_errors(spark.createDataFrame([(1, [0.5] * 6, 1, "")], SCHEMA)).count()


def test_close_rows_are_assigned_as_whole_nodes():
    draw = np.random.default_rng(2)
    entries = draw.integers(-1000, 1000, (20, 16))
    rows = np.repeat(entries, 40, axis=0) + draw.integers(-3, 4, (800, 16))
    tree = grow(rows)
    first, end, entry = assign(tree, rows, entries)
    assert len(first) < 100 and first[0] == 0 and end[-1] == 800 and (end[:-1] == first[1:]).all()
    assert (squared_distances(rows[tree.order], entries).argmin(axis=1) == np.repeat(entry, end - first)).all()


@pytest.mark.parametrize("size", [3, 1 << 24])
def test_ties_go_to_the_lowest_entry(size):
    draw = np.random.default_rng(3)
    rows, entries = draw.integers(-size, size, (300, 3)), draw.integers(-size, size, (30, 3))
    tree = grow(rows)
    first, end, entry = assign(tree, rows, entries)
    plain = ((rows[tree.order][:, None] - entries) ** 2).sum(axis=2)
    assert (plain.argmin(axis=1) == np.repeat(entry, end - first)).all()
