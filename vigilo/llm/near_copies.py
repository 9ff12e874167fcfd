"""Classes of near copies: a MinHash LSH forest finds candidates, exact Jaccard verifies them.

A text is the set of its five-word runs (a text of fewer words is one run). Two texts are
linked when the Jaccard similarity of their sets is at least the threshold.

1. Equal texts collapse into one representative, so thousands of copies cost one row each.
2. Every representative gets one label of MinHash values per tree. In a tree, texts that share
   a prefix of their labels sit under one trie node. Prefixes start at full length and are
   shortened until pairs at the threshold meet in some tree with the target probability.
3. Under each node, from the shortened prefix down to the full label, texts are tied to the
   node's texts of least and greatest number if their signatures agree loosely. Two close texts
   among many that share only a passage with them meet under a deeper node, where fewer others
   are. Nodes that hold the same texts in several trees have the same ends, so a text in a large
   group of copies has few ties; the connected components of the ties are the candidate groups.
4. Inside each candidate group all sets are compared exactly. A large group is dealt out as
   pairs of tiles, so one task holds two tiles at most and no row per pair is ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.bitmaps import bit_map, is_set
from vigilo.llm.components import components
from vigilo.llm.tables import materialize, text_or_empty
from vigilo.llm.words import hash_spans, mixed, run_hashes, slices, text_bytes, text_column, word_spans

WORDS = 5
SIMILARITY = 0.8
TREES, LABEL = 20, 6
TARGET_RECALL = 0.9999
#: A tie needs this share of equal MinHash values, far below the threshold of a link: with 120
#: values, texts at similarity 0.8 practically never fall under it.
LOOSE = 0.5
TILE = 1024
#: Bits of the map that marks candidates; it takes 8 MB at any number of documents.
BITS = 1 << 26


def prefix_length(similarity: float, trees: int = TREES, label: int = LABEL, recall: float = TARGET_RECALL) -> int:
    """Shorten the prefix until pairs at ``similarity`` meet in some tree often enough."""
    length = label
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def rest_bits(length: int) -> int:
    """Bits that each value after a prefix of this length has in a number of 64 bits."""
    return min(32, 64 // max(LABEL - length, 1))


def text_runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of each text, repeats included, and where each text's runs start."""
    data, cuts = text_bytes(texts)
    starts, ends, firsts = word_spans(data, cuts)
    return run_hashes(hash_spans(data, starts, ends), firsts, size)


def signatures(runs: np.ndarray, firsts: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of 32 bits for each text that has runs; 0 for the others."""
    out = np.zeros((len(firsts) - 1, count), np.uint32)
    full = np.flatnonzero(np.diff(firsts))
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(count if len(full) else 0):
        out[full, k] = np.minimum.reduceat((runs * factors[k]) >> np.uint64(32), firsts[full])
    return out


def sign(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """Forest labels of every text.

    ``copy`` is a key of the whole text. For each tree, ``prefixes`` holds the label's shortened
    prefix as one number and ``rests`` the values after it, which lead to the deeper nodes: each
    value's last bits, as many as fit (see :func:`rest_bits`), the first value on top.
    ``sketch`` has one byte of every MinHash value. A text without words has null in all three.
    """
    length = prefix_length(similarity)
    bits = rest_bits(length)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts):
                runs, firsts = text_runs(texts.slice(first, last - first), words)
                values = signatures(runs, firsts, TREES * LABEL)
                none = pa.array(np.diff(firsts) == 0)
                labels = values.reshape(-1, TREES, LABEL).astype(np.uint64)
                prefix = labels[:, :, 0]
                for k in range(1, length):
                    prefix = mixed(prefix) + labels[:, :, k]
                rest = np.zeros_like(prefix)
                for k in range(length, LABEL):
                    rest |= (labels[:, :, k] & np.uint64((1 << bits) - 1)) << np.uint64(64 - bits * (k - length + 1))
                sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(TREES * LABEL), len(values), [None, pa.py_buffer(np.ascontiguousarray(values.astype(np.uint8)))])
                part = batch.slice(first, last - first)
                columns = [part.column("doc_id"), part.column("copy")]
                for numbers in (mixed(prefix), rest):
                    each = pa.ListArray.from_arrays(np.arange(0, numbers.size + 1, TREES, dtype=np.int32), pa.array(numbers.view(np.int64).ravel()))
                    columns.append(pc.if_else(none, None, each))
                columns.append(pc.if_else(none, None, sketch.cast(pa.binary())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "prefixes", "rests", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5(text_or_empty().cast("binary"))).alias("copy"), text_or_empty().alias("text"))
    return texts.mapInArrow(signed, "doc_id long, copy binary, prefixes array<long>, rests array<long>, sketch binary")


def loosely_alike(pairs: DataFrame, least: float = LOOSE) -> DataFrame:
    """The pairs ``a, b`` whose sketches ``left`` and ``right`` agree in at least this share of values."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("left", "right"))
                yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return pairs.select("a", "b", "left", "right").mapInArrow(kept, "a long, b long")


def under_nodes(leaves: DataFrame, node: list[str]) -> DataFrame:
    """The leaves that share a node with others, with the node's texts of least and greatest number, ``low`` and ``high``."""
    nodes = leaves.groupBy(node).agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    return leaves.join(nodes, node)


def forest_ties(reps: DataFrame, length: int) -> DataFrame:
    """Candidate ties ``a, b`` between representatives ``rep, prefixes, rests, sketch`` with prefixes of this length."""
    leaves = reps.select("rep", F.posexplode(F.arrays_zip("prefixes", "rests")).alias("tree", "leaf")).select("rep", "tree", "leaf.prefixes", "leaf.rests")
    met = materialize(under_nodes(leaves, ["tree", "prefixes"]))
    ends = met.select("rep", "low", "high")
    for depth in range(1, LABEL - length + 1):
        deeper = met.drop("low", "high").withColumn("way", F.shiftrightunsigned("rests", 64 - depth * rest_bits(length)))
        ends = ends.unionByName(under_nodes(deeper, ["tree", "prefixes", "way"]).select("rep", "low", "high"))
    met = ends.select("rep", F.explode(F.array("low", "high")).alias("end"))
    ties = met.where("rep <> end").select(F.least("rep", "end").alias("a"), F.greatest("rep", "end").alias("b")).distinct()
    left = reps.select(F.col("rep").alias("a"), F.col("sketch").alias("left"))
    right = reps.select(F.col("rep").alias("b"), F.col("sketch").alias("right"))
    return loosely_alike(ties.join(left, "a").join(right, "b"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share; what only one set has is left out from the start."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    use = count[number] > 1
    owner, number = owner[use], (np.cumsum(count > 1) - 1)[number[use]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        i, j = np.searchsorted(number, (low, low + width))
        held = np.zeros((len(sets), int(number[j - 1]) - low + 1), np.float32)
        held[owner[i:j], number[i:j] - low] = 1
        total += held @ held.T
    return total


def compare(reps: np.ndarray, tile: np.ndarray, across: bool, texts: pa.Array, words: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each text here, and the least text that it is linked with directly or through others.

    With ``across``, only pairs from different tiles count; those inside a tile have their own task.
    """
    runs, firsts = text_runs(texts, words)
    sets = [np.unique(runs[i:j]) for i, j in zip(firsts[:-1], firsts[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.float64)
    linked = overlaps(sets) * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6
    np.fill_diagonal(linked, False)
    if across:
        linked &= tile[:, None] != tile
    root = reps
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return linked.sum(axis=1), root
        root = lower


def verify(groups: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """``rep, class_id, links`` of candidate groups ``rep, root`` over texts ``rep, text``, by exact comparison."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = groups.join(sizes, "root").withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles"))
    dealt = placed.join(texts, "rep").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("root", "rep", "text", "tiles", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def compared(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        reps, tile = group["rep"].to_numpy(), group["tile"].to_numpy()
        links, least = compare(reps, tile, key[1].as_py() != key[2].as_py(), group["text"].cast(pa.large_string()).combine_chunks(), words, similarity)
        return pa.table({"rep": reps, "least": least, "tiles": group["tiles"], "links": links})

    found = materialize(dealt.groupBy("root", "low", "high").applyInArrow(compared, "rep long, least long, tiles long, links long"))
    whole = found.where("tiles = 1").select("rep", F.col("least").alias("class_id"), "links")
    parts = found.where("tiles > 1")
    joined = components(parts.select(F.col("rep").alias("a"), F.col("least").alias("b"))).select(F.col("node").alias("rep"), F.col("root").alias("class_id"))
    return whole.unionByName(parts.groupBy("rep").agg(F.sum("links").alias("links")).join(joined, "rep"))


def marked(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test that holds for every value of ``key`` and for few other ones, unless there are very many keys.

    It spares a shuffle the rows that a join would drop; the join must still follow.
    """
    def bit(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(BITS))

    shared = keys.sparkSession.sparkContext.broadcast(bit_map(keys.select(bit(F.col(key)).alias("bit")), BITS))

    @F.pandas_udf("boolean")
    def test(bits: pd.Series) -> pd.Series:
        return pd.Series(is_set(shared.value, bits.to_numpy()))

    return lambda value: test(bit(value))


def classes(docs: DataFrame, similarity: float, words: int) -> DataFrame:
    """``doc_id, copy, class_id, class_copy, n_links, n_copies`` for each row of ``docs``.

    ``copy`` is a key of the row's text; ``class_id`` and ``class_copy`` name the document that stands for its class.
    """
    signed = materialize(sign(docs, similarity, words))
    filled = signed.where("sketch IS NOT NULL AND doc_id IS NOT NULL")
    first = [F.first(c).alias(c) for c in ("prefixes", "rests", "sketch")]
    reps = filled.groupBy("copy").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), *first)
    reps = materialize(reps.withColumn("rep", F.monotonically_increasing_id()))
    groups = components(forest_ties(reps, prefix_length(similarity))).withColumnRenamed("node", "rep")
    wanted = materialize(groups.join(reps.select("rep", "first_id", "copy"), "rep"))
    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), text_or_empty().alias("text")).where(marked(wanted, "first_id")(F.col("first_id")))
    texts = texts.withColumn("copy", F.unhex(F.md5(F.col("text").cast("binary")))).join(wanted.select("rep", "first_id", "copy"), ["first_id", "copy"]).dropDuplicates(["rep"])
    found = materialize(verify(wanted.select("rep", "root"), texts.select("rep", "text"), similarity, words))
    known = reps.select("rep", "copy", "first_id", "n_copies").join(found, "rep", "left").withColumn("class", F.coalesce("class_id", "rep")).drop("class_id")
    heads = known.groupBy("class").agg(F.min(F.struct("first_id", "copy")).alias("head"))
    known = known.join(heads, "class").select("copy", F.col("head.first_id").alias("class_id"), F.col("head.copy").alias("class_copy"), F.coalesce("links", F.lit(0)).alias("n_links"), "n_copies")
    alone = signed.where("sketch IS NULL OR doc_id IS NULL").select("doc_id", "copy", F.col("doc_id").alias("class_id"), F.col("copy").alias("class_copy"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    return filled.select("doc_id", "copy").join(known, "copy").select(alone.columns).unionByName(alone)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): its class of near copies.

    ``class_id`` is the least doc_id of the class, ``n_links`` the number of different texts that
    reach the similarity with this one, ``n_copies`` the number of rows with exactly this text.
    Chains count: texts belong to one class when links connect them. A null, empty or blank text
    is alone in its class. Rows that share a doc_id are told apart by their texts. A row without doc_id
    has a null class. Other columns are ignored.
    """
    return classes(docs, similarity, words).select("doc_id", "class_id", "n_links", "n_copies")


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """The rows of ``docs`` with one document left of each class of near copies, all columns kept.

    The document with the least doc_id stays. Of rows with equal doc_id and text one stays. Rows without
    doc_id all stay.
    """
    found = materialize(classes(docs, similarity, words).where("doc_id IS NOT NULL"))
    gone = found.where("doc_id <> class_id OR copy <> class_copy").select("doc_id", "copy")
    again = found.where("doc_id = class_id AND copy = class_copy").groupBy("doc_id", "copy").count().where("count > 1").select("doc_id", "copy")

    def same(keys: DataFrame) -> Column:
        return (docs["doc_id"].cast("long") == keys["doc_id"]) & (F.unhex(F.md5(F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary"))) == keys["copy"])

    out = materialize(gone.unionByName(again).distinct())
    once = docs.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(out, same(out), "left_anti").unionByName(once)
