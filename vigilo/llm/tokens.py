"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

Meant for tokenizers that treat ASCII white space as a border and drop it, so that a text's ids
are those of its words in a row. Each distinct word is encoded once; a bounded number of
words is remembered between batches.
"""

from __future__ import annotations

import os
from collections import ChainMap
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 600_000
#: Texts are encoded in slices of about so many bytes; in larger ones fewer words are met anew.
SLICE = 8 << 20
#: New words go to the tokenizer in lots of so many, as its notes on each token take far more memory than the ids.
LOT = 1 << 13
#: Between letters and one of these every tokenizer of this kind cuts.
PUNCTUATION = ".,;:!?#$%&*()"


def strings(values: pa.Array) -> list[str]:
    """Python strings, made in one go; ``to_pylist`` makes a scalar of each first."""
    return values.to_numpy(zero_copy_only=False).tolist()


def cores_and_tails(words: pa.Array) -> tuple[list[str], list[str]]:
    """Each word as letters in lower case and the punctuation after them; any other word whole, with no tail."""
    core = pc.ascii_rtrim(words, characters=PUNCTUATION)
    # The lower case of İ ends in a mark, which isn't a letter and stays with the punctuation.
    plain = pc.and_not(pc.utf8_is_alpha(core), pc.ends_with(core, "İ"))
    tails = [""] * len(words)
    cut = np.flatnonzero(pc.and_(plain, pc.not_equal(pc.binary_length(core), pc.binary_length(words))).to_numpy(zero_copy_only=False))
    for i, word, letters in zip(cut.tolist(), strings(words.take(pa.array(cut))), strings(core.take(pa.array(cut))), strict=True):
        tails[i] = word[len(letters) :]
    return strings(pc.if_else(plain, pc.ascii_lower(core), words)), tails


class WordEncoder:
    """Encodes texts word by word with one tokenizer."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is all there is
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(names.values()) + 1, bool)
        self.closes[[i for name, i in names.items() if suffix and name.endswith(suffix)]] = True

    def fresh(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words. Those of letters alone go as one text, as the vocabulary marks where a word ends."""
        plain = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(plain):
            ends, plain = ends[:0], []
        data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        out = {w: data[a:b] for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True)}
        rest = [w for w in words if w not in out]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        return out | {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(rest, encoded, strict=True)}

    def words(self, words: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        cores, tails = cores_and_tails(words)
        known = self.known
        new = {*cores, *tails} - known.keys()
        found, fresh = {}, list(new)
        for k in range(0, len(fresh), LOT):
            found |= self.fresh(fresh[k : k + LOT])
        if len(known) + len(found) <= REMEMBERED:
            known.update(found)
        else:
            known = ChainMap(found, known)
        return [known[a] + known[b] if b else known[a] for a, b in zip(cores, tails, strict=True)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by ``end_id``, and where each text starts."""
        lists = pc.ascii_split_whitespace(texts)
        offsets = lists.offsets.to_numpy()
        coded = lists.flatten().dictionary_encode()
        ids = self.words(coded.dictionary)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, begins = np.frombuffer(b"".join(ids), "<u4"), np.concatenate(([0], np.cumsum(sizes)))
        index = coded.indices.to_numpy()
        lengths = sizes[index]
        before = np.concatenate(([0], np.cumsum(lengths)))
        starts = before[offsets - offsets[0]] + np.arange(len(offsets))
        out = np.full(starts[-1], end_id, np.uint32)
        place = np.ones(starts[-1], bool)
        place[starts[1:] - 1] = False
        out[place] = flat[np.repeat(begins[index] - before[:-1], lengths) + np.arange(before[-1])]
        # The pool would keep what the words took, beside the memory of whatever the process does next.
        del lists, coded, index
        pa.default_memory_pool().release_unused()
        return out, starts


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
