"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Lloyd's rounds refine the codebooks on all vectors. Every block of vectors keeps one cover tree
a part, so close vectors are assigned together (see :mod:`vigilo.llm.cover_trees`). A task returns
only sums and counts for each entry, so a round moves a few thousand numbers a task whatever the
number of vectors. All arithmetic is on integers: results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.cover_trees import assign, grow
from vigilo.llm.tables import materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
#: Vectors in one tree; a tree is built from all distances inside its block.
BLOCK = 1024
#: Larger components would overflow sums of squares; such a vector raises an error.
LARGEST = 1 << 26


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` without null vectors and those with null, NaN or infinite components."""
    numbers = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "label", numbers.alias("vector")).where(F.col("vector").isNotNull() & good)


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors as rows of integers; they must have one length that the parts divide."""
    lengths = pc.unique(pc.list_value_length(column)).to_pylist()
    if len(lengths) != 1 or lengths[0] % PARTS:
        raise ValueError(f"vectors need one length that is a multiple of {PARTS}, found {lengths}")
    rows = np.floor(column.flatten().to_numpy() * SCALE).reshape(len(column), lengths[0])
    if np.abs(rows).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return rows.astype(np.int64)


def parts_of(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, PARTS, axis=1)


def plant(vectors: DataFrame) -> DataFrame:
    """One row for each block of vectors: their ids, labels and integer rows, and a tree for each part."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                rows = whole_numbers(part.column("vector"))
                trees = pickle.dumps([grow(p) for p in parts_of(rows)])
                packed = [pa.array([x], pa.binary()) for x in (rows.astype(np.int32).tobytes(), trees)]
                ids = [pa.ListArray.from_arrays([0, len(part)], part.column(c).cast(pa.int64())) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*ids, *packed], ["ids", "labels", "rows", "trees"])

    return vectors.mapInArrow(planted, "ids array<long>, labels array<long>, rows binary, trees binary")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, list[np.ndarray]]]:
    """Each planted block with its trees and the parts of its rows."""
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            count = pc.list_value_length(row.column("ids"))[0].as_py()
            rows = np.frombuffer(row.column("rows")[0].as_buffer(), np.int32).reshape(count, -1).astype(np.int64)
            yield row, pickle.loads(row.column("trees")[0].as_buffer()), parts_of(rows)


def refine(forest: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry becomes the rounded-down mean of the parts nearest to it; unused ones stay."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = codebooks[0].shape[1] + 1
        sums = [np.zeros((len(book), width), np.int64) for book in codebooks]
        for _, trees, parts in blocks(batches):
            for tree, rows, book, total in zip(trees, parts, codebooks, sums, strict=True):
                first, end, entry = assign(tree, rows, book)
                running = np.vstack((np.zeros((1, width), np.int64), np.cumsum(np.insert(rows[tree.order], 0, 1, axis=1), axis=0)))
                np.add.at(total, entry, running[end] - running[first])
        for part, total in enumerate(sums):
            used = np.flatnonzero(total[:, 0])
            wide = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * width, total[used].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), part)), pa.array(used), wide], ["part", "entry", "total"])

    width = codebooks[0].shape[1] + 1
    sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]
    fresh = [book.copy() for book in codebooks]
    for row in forest.mapInArrow(totals, "part long, entry long, total array<long>").groupBy("part", "entry").agg(*sums).collect():
        fresh[row.part][row.entry] = np.array(row[3:]) // row.s0
    return fresh


def first_entries(vectors: DataFrame) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids; rows that share an id are ordered by their components."""
    rows = vectors.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(ENTRIES).select("vector").toArrow()
    return parts_of(whole_numbers(rows["vector"].combine_chunks())) if len(rows) else []


def encode(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` for each usable row of ``vec_id, embedding, label``.

    ``code`` has two hexadecimal digits a part: the number of the nearest entry. ``error`` is the squared
    distance between the vector and its entries. Null vectors and those with null or non-finite
    components are left out. Repeated rows each count and come back. Rows without vec_id are encoded,
    but never start a codebook; if no row has one, the result is empty. Other columns are ignored.
    """
    good = usable(vectors)
    codebooks = first_entries(good)
    if codebooks:
        forest = materialize(plant(good))
        for _ in range(ROUNDS):
            codebooks = refine(forest, codebooks)
    else:
        forest = plant(good.limit(0))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, trees, parts in blocks(batches):
            codes, errors = np.zeros((len(parts[0]), PARTS), np.uint8), np.zeros(len(parts[0]), np.int64)
            for k, (tree, rows, book) in enumerate(zip(trees, parts, codebooks, strict=True)):
                first, end, entry = assign(tree, rows, book)
                codes[tree.order, k] = np.repeat(entry, end - first)
                errors += ((rows - book[codes[:, k]]) ** 2).sum(axis=1)
            digits = codes.tobytes().hex()
            text = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([row.column("ids").flatten(), row.column("labels").flatten(), pa.array(text, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return forest.mapInArrow(coded, "vec_id long, label long, code string, error long").withColumn("codebooks_sha256", F.lit(digest))


def codes_and_errors(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors, with ``label_error``: the error summed over the vectors of the same label."""
    codes = materialize(encode(vectors))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
