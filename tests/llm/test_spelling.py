"""Spelling variants against a plain comparison of every two words, on texts made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from vigilo.llm import spelling, tries

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for w, n in words.items():
        near = [o for o in words if one_edit(w, o)]
        best = min(near, key=lambda o: (-words[o], o), default=None)
        form = best if best and words[best] >= 5 * n else None
        out[w] = [form, n, len(near), words.get(form)]
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return sorted((w, f or "", root(w), n, near, fn or 0) for w, (f, n, near, fn) in out.items())


def test_variants_match_the_plain_version(spark):
    draw = random.Random(4)
    stems = ["aabbcc", "Garden", "garten", "Étésàlas", "letter", "aaaaaaa", "window", "running"]
    words = []
    for stem in stems:
        words += [stem] * 400
        for _ in range(25):
            at, c = draw.randrange(len(stem)), draw.choice("abersté")
            variant = draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + c + stem[at:], stem[:at] + c + stem[at + 1 :]])
            words += [variant] * draw.choice([3, 5, 9, 79, 80, 81])
    words += ["chained"] * 500 + ["chainer"] * 85 + ["chaiser"] * 14
    draw.shuffle(words)
    rows = [(i, " ".join(words[k : k + 50]), "x", 1) for i, k in enumerate(range(0, len(words), 50))]
    rows += [rows[0], (None, "Garden, garden! 12window_running", None, None), (5000, None, None, None), (5001, "", None, None), (5002, "letter" * 3000 + " letters", None, None)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == plain_variants(rows)
    assert any(r.form and r.root != r.form for r in found)
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nodes_are_shared_by_equal_prefixes_only(spark):
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(0, 9))) for _ in range(900)})
    node_of = {}
    for r in tries.trie_nodes(spark.createDataFrame([(w,) for w in words], "word string").repartition(5)).collect():
        for n, node in enumerate(r.nodes):
            assert node_of.setdefault(r.word[:n], node) == node
    assert len(set(node_of.values())) == len(node_of) and set(words) <= set(node_of)
