"""Document fingerprints from spot signatures.

Common words such as "the" or "der" are spread over all running text but rare in menus and
other furniture. Each of them anchors a signature: the anchor and the chain of the next content
words after it. The set of a text's signatures is its fingerprint, and the Jaccard similarity
of two sets is their likeness. Pairs whose set sizes alone rule out the wanted likeness are
never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import BLANK, hash_spans, mixed, powers, slices, text_bytes, text_column, word_spans

#: Very common words of English, German, French and Spanish, in lower case.
ANCHORS = (
    "a an the and or of to in is are was were be by for from with that this it as on at "
    "der die das den dem des und oder ist im ein eine von zu mit auf für nicht sich "
    "le la les de du et est un une dans pour par sur que qui pas au aux "
    "el los las y en es una del se con por para su lo al como"
).split()
CHAIN = 2

#: Upper-case ASCII letters become lower case, ASCII punctuation becomes a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def anchor_hashes() -> np.ndarray:
    data, cuts = text_bytes(pa.array([" ".join(ANCHORS)], pa.large_string()))
    starts, ends, _ = word_spans(data, cuts)
    return np.unique(hash_spans(data, starts, ends))


def signature_sets(texts: pa.Array, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit signatures of each text, ascending, and where each text's signatures start.

    In a text without any anchor every word is one. A text of punctuation alone has one signature,
    its hash; an empty or blank text has none.
    """
    raw, cuts = text_bytes(texts)
    data = PLAIN[raw]
    starts, ends, firsts = word_spans(data, cuts)
    words = hash_spans(data, starts, ends)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    anchor = np.isin(words, anchor_hashes())
    bare = np.bincount(owner[anchor], minlength=len(counts)) == 0
    at = np.flatnonzero(anchor | bare[owner])
    content = np.flatnonzero(~anchor)
    place = np.searchsorted(content, at, side="right")
    total = words[at].copy()
    padded = np.append(content, np.full(chain, len(words)))
    for k, power in enumerate(powers(chain + 1)[1:]):
        follow = padded[place + k]
        inside = follow < firsts[owner[at] + 1]
        total += np.where(inside, words[np.minimum(follow, len(words) - 1)] * power, np.uint64(0))
    keys = (owner[at].astype(np.uint64) << np.uint64(32)) | (mixed(total) >> np.uint64(32))
    odd = np.flatnonzero((counts == 0) & (np.diff(cuts) > 0))
    if len(odd):
        whole = hash_spans(raw, cuts[odd], cuts[odd + 1])
        odd, whole = (x[[not BLANK[raw[cuts[i] : cuts[i + 1]]].all() for i in odd]] for x in (odd, whole))
        keys = np.append(keys, (odd.astype(np.uint64) << np.uint64(32)) | (whole >> np.uint64(32)))
    keys = np.unique(keys)
    return keys & np.uint64(0xFFFFFFFF), np.searchsorted(keys >> np.uint64(32), np.arange(len(counts) + 1, dtype=np.uint64))


def jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], least: float = 0.0) -> np.ndarray:
    """Likeness of the sets at equal places; 0 where it can't reach ``least``, which sizes may show.

    Two empty sets are alike (1).
    """
    a, b = np.diff(left[1]), np.diff(right[1])
    worth = np.minimum(a, b) >= least * np.maximum(a, b)
    keys = []
    for values, firsts in (left, right):
        owner = np.repeat(np.arange(len(worth), dtype=np.uint64), np.diff(firsts))
        keys.append(((owner << np.uint64(32)) | values)[worth[owner.astype(np.int64)]])
    both = np.intersect1d(*keys, assume_unique=True) >> np.uint64(32)
    shared = np.bincount(both.astype(np.int64), minlength=len(worth))
    value = np.where(a + b == 0, 1.0, shared / np.maximum(a + b - shared, 1))
    return np.where(value >= least, value, 0.0)


def written(values: np.ndarray, firsts: np.ndarray) -> list[str]:
    """Each set as text: eight hexadecimal digits a signature."""
    digits = values.astype(">u4").tobytes().hex()
    return [digits[8 * i : 8 * j] for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]


def fingerprint(rows: DataFrame, text: str, others: dict[str, str], keep: list[str], least: float = 0.0) -> DataFrame:
    """Fingerprint the column ``text`` and compare it with other text columns of the same row.

    ``others`` names, for each other text column, the column that gets its likeness. The result
    has the columns in ``keep``, ``fingerprint``, then for each other column ``<name>_fingerprint``
    and the likeness. A null text counts as empty.
    """
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(keep).schema] + ["fingerprint string"] + [f"{c}_fingerprint string, {name} double" for c, name in others.items()])
    names = [*keep, "fingerprint", *[n for c, name in others.items() for n in (f"{c}_fingerprint", name)]]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: text_column(batch, c) for c in (text, *others)}
            for first, last in slices(columns[text]):
                own = signature_sets(columns[text].slice(first, last - first))
                out = [*(batch.column(c).slice(first, last - first) for c in keep), pa.array(written(*own), pa.string())]
                for c in others:
                    other = signature_sets(columns[c].slice(first, last - first))
                    out += [pa.array(written(*other), pa.string()), pa.array(jaccard(own, other, least))]
                yield pa.RecordBatch.from_arrays(out, names)

    return rows.select(*keep, *[F.col(c) for c in (text, *others) if c not in keep]).mapInArrow(compared, schema)
