"""Removal of repeated passages against a plain version, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from vigilo.llm import repeats
from vigilo.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, words string"


def plain_removal(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    first = {}
    for (doc_id, _, _), words in zip(rows, split):
        for i in range(len(words) - 12):
            if doc_id is not None:
                window = tuple(words[i : i + 13])
                first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for (doc_id, _, _), words in zip(rows, split):
        gone = {i + k for i in range(len(words) - 12) for k in range(13) if doc_id is not None and first[tuple(words[i : i + 13])] < doc_id}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [2000, repeats.SHARD_BYTES])
def test_removal_matches_the_plain_version(spark, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    draw = random.Random(7)
    passages = [[f"w{draw.randrange(900)}" for _ in range(n)] for n in (5, 12, 13, 14, 30, 80)]
    line = [f"common{n}" for n in range(9)]
    rows = []
    for i in range(300):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([0, 4, 60]))]
        for passage in draw.sample(passages, 2):
            at = draw.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((draw.randrange(10**6), draw.choice([" ", "\n ", "\t"]).join(words + line + [f"x{i % 50}"] * 6), "x"))
    rows += [(5, None, None), (6, "", None), (7, " \n", None), (None, rows[3][1], None), rows[4], (rows[5][0], rows[4][1], ""), (2 * 10**6, "same " * 40, None), (3 * 10**6, "same " * 90, None)]
    rows += [(4 * 10**6, " ".join(f"long{n % 7001}" for n in range(40000)), None), (4 * 10**6 + 1, "a\x85b c \x1c é\x00 " * 9, None)]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == plain_removal(rows)
    assert sum(r.n_removed for r in found) > 10000


def test_no_texts(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("depth", [2, 3, 5, 13])
def test_index_finds_the_first_owner_of_each_run(depth):
    draw = np.random.default_rng(depth)
    for alphabet in (2, 9, 500):
        cuts = np.concatenate(([0], np.cumsum(draw.integers(1, 25, 60))))
        words = draw.integers(0, alphabet, cuts[-1])
        words[cuts[40] :] = words[: cuts[-1] - cuts[40]]
        values = draw.integers(0, 100, 60)
        runs = {(int(i + k)): tuple(words[i : i + depth]) for k in range(60) for i in range(cuts[k], cuts[k + 1] - depth + 1)}
        least = {}
        for place, run in runs.items():
            owner = np.searchsorted(cuts + np.arange(61), place, side="right") - 1
            least[run] = min(least.get(run, 100), values[owner])
        index = FMIndex(words, cuts, depth)
        places, blocks = index.matches()
        assert dict(zip(places.tolist(), index.least(values)[blocks].tolist())) == {p: least[r] for p, r in runs.items()}
