"""Removal of passages that an earlier document has too: runs of 13 or more equal words.

1. Every window of 13 words picks one of its five-word runs, its anchor, by a fixed order in which
   frequent runs come last. Neighbouring windows with the same anchor form a piece of text. Equal
   windows pick equal anchors, so a passage only has to be searched for among pieces of its anchor.
2. Pieces whose anchor only one document has are left out. A bitmap of the other anchors does this
   before texts are shuffled. It has a bounded size: on very large inputs it passes more pieces than
   needed, which costs time and never a result.
3. Equal pieces become one row with the least and greatest doc_id, first inside each task, then
   overall. A passage that stands in a third of all documents is then a few rows.
4. Anchors are dealt out in shards. Each shard has an FM-index over its pieces, and a backward
   search of the same pieces finds the first document of every window.
5. The answers go back to the documents by the pieces' hashes, and covered words are removed.

Words are told apart by 64-bit hashes, pieces by their anchor's hash and one of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.bitmaps import BLOCK_BITS, bit_map, is_set
from vigilo.llm.fm_index import FMIndex
from vigilo.llm.tables import materialize, text_or_empty
from vigilo.llm.words import FACTOR, hash_spans, mixed, powers, run_hashes, slices, text_bytes, text_column, word_spans

WINDOW = 13
ANCHOR = 5
#: A run of words is frequent when it makes up this share of all runs or more, so there are few of them.
SHARE = 1 / 100_000
#: Bits of the map for each anchor in it, and the most bits a map has (64 MB).
BITS_EACH, MOST_BITS = 16, 1 << 29
#: Texts are cut into pieces so many bytes at a time.
SLICE = 4 << 20
#: Equal pieces are joined in one task over so many bytes of text.
TOGETHER = 32 << 20
#: A shard takes whole anchors until it has so many bytes of text.
SHARD_BYTES = 16 << 20


def frequent_runs(docs: DataFrame, share: float = SHARE) -> np.ndarray:
    """Ascending hashes of five-word runs that are frequent over all texts; at most ``2 / share`` of them.

    A run that is frequent overall is frequent in some batch, so each batch passes on few rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts, SLICE):
                data, cuts = text_bytes(texts.slice(first, last - first))
                starts, ends, firsts = word_spans(data, cuts)
                runs, _ = run_hashes(hash_spans(data, starts, ends), firsts, ANCHOR, short=False)
                found, n = np.unique(runs, return_counts=True)
                often = (n >= len(runs) * share) & (n > 1)
                rows = [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(n[often], len(runs)))]
                total = pa.array(np.append(np.zeros(often.sum(), bool), True))
                yield pa.RecordBatch.from_arrays([*rows, total], ["run", "n", "total"])

    counts = materialize(docs.select("text").mapInArrow(counted, "run long, n long, total boolean").groupBy("total", "run").agg(F.sum("n").alias("n")))
    every = counts.where("total").agg(F.sum("n")).first()[0] or 0
    often = counts.where(~F.col("total") & (F.col("n") >= every * share / 2)).select("run").toArrow()["run"].to_numpy()
    return np.sort(often.astype(np.int64).view(np.uint64))


def backwards(count: int) -> np.ndarray:
    """The first ``count`` powers of the inverse of the hash factor, modulo 2**64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(max(count - 1, 0), inverse))), dtype=np.uint64)


def span_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each span of words; spans may overlap."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)))
    return mixed((sums[end] - sums[begin]) * backwards(len(words) + 1)[begin] + (end - begin).astype(np.uint64))


class Pieces:
    """The pieces of some texts: words ``begin`` to ``end``, hashes ``key`` of the anchor and ``whole`` of all words."""

    def __init__(self, texts: pa.Array, frequent: np.ndarray):
        self.data, cuts = text_bytes(texts)
        self.starts, self.ends, self.firsts = word_spans(self.data, cuts)
        words = hash_spans(self.data, self.starts, self.ends)
        runs, run_firsts = run_hashes(words, self.firsts, ANCHOR, short=False)
        at = np.minimum(np.searchsorted(frequent, runs), max(len(frequent) - 1, 0))
        late = frequent[at] == runs if len(frequent) else np.zeros(len(runs), bool)
        rank = runs >> np.uint64(1) | late.astype(np.uint64) << np.uint64(63)
        windows = np.maximum(np.diff(self.firsts) - WINDOW + 1, 0)
        text = np.repeat(np.arange(len(windows)), windows)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = run_firsts[text] + inside
        best, anchor = rank[place] if len(place) else np.zeros(0, np.uint64), place
        for k in range(1, WINDOW - ANCHOR + 1):
            other = rank[place + k]
            better = other < best
            best, anchor = np.where(better, other, best), np.where(better, place + k, anchor)
        heads = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(anchor) else np.zeros(0, np.int64)
        lengths = np.diff(np.append(heads, len(anchor)))
        self.text, self.begin = text[heads], self.firsts[text[heads]] + inside[heads]
        self.end = self.begin + lengths + WINDOW - 1
        self.key = best[heads].view(np.int64)
        self.whole = span_hashes(words, self.begin, self.end).view(np.int64)

    def known(self, shared: np.ndarray) -> np.ndarray:
        """Whether each piece's anchor is in a map of shared anchors."""
        return is_set(shared, self.key & (8 * len(shared) - 1))

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        """The words of the chosen pieces, each followed by one space."""
        begin, count = self.begin[chosen], self.end[chosen] - self.begin[chosen]
        word = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
        size = self.ends[word] - self.starts[word] + 1
        ends = np.cumsum(size)
        source = np.repeat(self.starts[word] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        letters = np.append(self.data, np.uint8(32))[np.minimum(source, len(self.data))]
        letters[ends - 1] = 32
        cuts = np.concatenate(([0], ends[np.cumsum(count) - 1])) if len(count) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(letters)]).cast(pa.binary())


def shared_anchors(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """A bitmap of the anchors that stand in more than one row of ``docs``, and of few others."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts, SLICE):
                found = Pieces(texts.slice(first, last - first), frequent)
                order = np.lexsort((found.text, found.key))
                key, text = found.key[order], found.text[order]
                heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
                several = np.maximum.reduceat(text, heads) > np.minimum.reduceat(text, heads) if len(key) else np.zeros(0, bool)
                yield pa.RecordBatch.from_arrays([pa.array(key[heads]), pa.array(several)], ["key", "several"])

    anchors = docs.select("text").mapInArrow(cut, "key long, several boolean").groupBy("key").agg((F.max("several") | (F.count("*") > 1)).alias("shared"))
    shared = materialize(anchors.where("shared").select("key"))
    size = min(max(1 << (BITS_EACH * shared.count()).bit_length(), BLOCK_BITS), MOST_BITS)
    return bit_map(shared.select(F.col("key").bitwiseAND(F.lit(size - 1)).alias("bit")), size)


def distinct_pieces(docs: DataFrame, frequent: np.ndarray, shared: Broadcast) -> DataFrame:
    """``key, whole, words, least, most``: each different piece of a shared anchor with the least and greatest doc_id that has it."""

    def joined(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(held)
        key, whole, owner = (rows[c].to_numpy() for c in ("key", "whole", "owner"))
        order = np.lexsort((whole, key))
        key, whole, owner = key[order], whole[order], owner[order]
        heads = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1]))[: len(key)])
        if len(heads):
            columns = [key[heads], whole[heads], rows["words"].take(pa.array(order[heads])).combine_chunks(), np.minimum.reduceat(owner, heads), np.maximum.reduceat(owner, heads)]
            yield from pa.table([pa.array(c) for c in columns], ["key", "whole", "words", "least", "most"]).to_batches(max_chunksize=50_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts, ids = text_column(batch, "text"), batch.column("doc_id").to_numpy()
            for first, last in slices(texts, SLICE):
                found = Pieces(texts.slice(first, last - first), frequent)
                chosen = np.flatnonzero(found.known(shared.value))
                spelled = found.spelled(chosen)
                held.append(pa.table([pa.array(c) for c in (found.key[chosen], found.whole[chosen], spelled, ids[first:last][found.text[chosen]])], ["key", "whole", "words", "owner"]))
                size += spelled.nbytes
                if size > TOGETHER:
                    yield from joined(held)
                    held, size = [], 0
        if held:
            yield from joined(held)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(cut, "key long, whole long, words binary, least long, most long")
    return pieces.repartition("key").groupBy("key", "whole", "words").agg(F.min("least").alias("least"), F.max("most").alias("most"))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, in shards of whole anchors; anchors that only one document has are left out."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("words").nbytes
        if size > SHARD_BYTES:
            rows = pa.Table.from_batches(held)
            key = rows["key"].to_numpy()
            done = int(np.searchsorted(key, key[-1]))
            if done:
                yield rows.slice(0, done)
            held = rows.slice(done).to_batches()
            size = sum(b.column("words").nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def first_documents(pieces: DataFrame) -> DataFrame:
    """``key, whole, firsts``: for each window of a piece, the least doc_id of all documents that have its words.

    Pieces whose windows are all new in every document that has them are left out.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            key, least, most = (shard[c].to_numpy() for c in ("key", "least", "most"))
            _, number, n = np.unique(key, return_inverse=True, return_counts=True)
            keep = (n[number] > 1) | (least < most)
            if not keep.any():
                continue
            shard, least, most = shard.filter(pa.array(keep)), least[keep], most[keep]
            data, cuts = text_bytes(shard["words"].cast(pa.large_binary()).combine_chunks())
            starts, ends, firsts = word_spans(data, cuts)
            index = FMIndex(hash_spans(data, starts, ends), firsts, WINDOW)
            place, block = index.matches()
            order = np.argsort(place)
            owner, first = index.owner[place[order]], index.least(least)[block[order]]
            windows = np.diff(firsts) - WINDOW + 1
            repeated = np.minimum.reduceat(first, np.cumsum(windows) - windows) < most
            chosen = repeated[owner]
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(windows[repeated]))).astype(np.int32), pa.array(first[chosen]))
            answers = shard.filter(pa.array(repeated)).combine_chunks()
            yield pa.RecordBatch.from_arrays([answers["key"].combine_chunks(), answers["whole"].combine_chunks(), lists], ["key", "whole", "firsts"])

    return pieces.sortWithinPartitions("key").mapInArrow(searched, "key long, whole long, firsts array<long>")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, windows``: for each document with repeated windows, the numbers of their first words.

    ``copy`` is a key of the whole text, so documents that share a doc_id stay apart.
    """
    frequent = frequent_runs(docs)
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, frequent))
    answers = materialize(first_documents(distinct_pieces(docs, frequent, shared)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts, SLICE):
                found = Pieces(texts.slice(first, last - first), frequent)
                chosen = found.known(shared.value)
                text = found.text[chosen]
                part = batch.slice(first, last - first).select(["doc_id", "copy"]).take(pa.array(text))
                begin = (found.begin[chosen] - found.firsts[text]).astype(np.int32)
                columns = [*part.columns, pa.array(begin), pa.array(found.key[chosen]), pa.array(found.whole[chosen])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "begin", "key", "whole"])

    pieces = with_copy(docs).where("doc_id IS NOT NULL").mapInArrow(cut, "doc_id long, copy long, begin int, key long, whole long")
    hit = pieces.join(answers, ["key", "whole"]).select("doc_id", "copy", "begin", F.posexplode("firsts").alias("k", "first")).where("first < doc_id")
    return hit.groupBy("doc_id", "copy").agg(F.collect_set(F.col("begin") + F.col("k")).alias("windows"))


def with_copy(docs: DataFrame) -> DataFrame:
    """``doc_id, text, copy``, where ``copy`` tells texts apart that share a doc_id."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).withColumn("copy", F.xxhash64("text"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``doc_id, text``.

    A word is removed if it lies in a window of 13 words that a document with a smaller doc_id has too;
    windows are looked up in the given texts, not in what is left of them. ``kept`` has the other words,
    joined by single spaces. Null and empty texts have no words. Rows that share a doc_id don't count as
    earlier than each other. Rows without doc_id are returned whole and make no other row shorter. Other
    columns are ignored.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            for text, windows in zip(batch.column("text"), batch.column("windows"), strict=True):
                words = text.as_py().encode().split()
                n_words.append(len(words))
                if windows.is_valid:
                    begin = windows.values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + WINDOW, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    found = materialize(repeated_windows(docs))
    return with_copy(docs).join(found, ["doc_id", "copy"], "left").select("doc_id", "text", "windows").mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept string")
