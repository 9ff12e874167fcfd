"""Token-id files: ids of documents in compressed, checksummed blocks, in ascending doc_id order.

A file holds a range of documents. After eight bytes of magic comes the length of the header, the header, and
the blocks. The header (JSON, then its arrays, deflated) lists the documents with their numbers of
ids, the ids that occur with their frequencies, and each block's size and checksum. Every block
holds 2048 ids, the last one what is left, and can be decoded without the others.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.range_coder import decode, encode, frequencies
from vigilo.llm.tables import file_system, materialize, text_or_empty
from vigilo.llm.tokens import SLICE, encoder
from vigilo.llm.words import slices, text_column

MAGIC = b"TOKENS1\n"
BLOCK = 2048
END_ID = 2
#: Files hold about so many ids at most, unless a single text has more.
FILE_IDS = 8 << 20


def to_file(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's bytes. ``ids`` must not be empty; each document's ids follow those before it."""
    values, shares = frequencies(ids)
    place_of = np.zeros(int(values[-1]) + 1, np.int32)
    place_of[values] = np.arange(len(values))
    lengths = np.minimum(len(ids) - np.arange(0, len(ids), BLOCK), BLOCK)
    rows = np.zeros(len(lengths) * BLOCK, np.int32)
    rows[: len(ids)] = place_of[ids]
    blocks = encode(rows.reshape(-1, BLOCK), lengths, shares)
    arrays = [doc_ids.astype("<i8"), sizes.astype("<i8"), values.astype("<u4"), shares.astype("<u4"), np.array([len(b) for b in blocks], "<u4"), np.array([zlib.crc32(b) for b in blocks], "<u4")]
    head = json.dumps({"ids": len(ids), "block": BLOCK, "arrays": [[a.dtype.str, len(a)] for a in arrays]}).encode()
    packed = zlib.compress(struct.pack("<I", len(head)) + head + b"".join(a.tobytes() for a in arrays))
    return MAGIC + struct.pack("<Q", len(packed)) + packed + b"".join(blocks)


def from_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arguments of :func:`to_file`; damage of any part is an error."""
    if not data.startswith(MAGIC):
        raise ValueError("not a token file")
    (size,) = struct.unpack_from("<Q", data, len(MAGIC))
    at = len(MAGIC) + 8
    header = zlib.decompress(data[at : at + size])
    (length,) = struct.unpack_from("<I", header)
    about, place, arrays = json.loads(header[4 : 4 + length]), 4 + length, []
    for kind, count in about["arrays"]:
        arrays.append(np.frombuffer(header, kind, count, place))
        place += arrays[-1].nbytes
    doc_ids, sizes, values, shares, bytes_each, checks = arrays
    cuts = at + size + np.concatenate(([0], np.cumsum(bytes_each, dtype=np.int64)))
    blocks = [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    for number, (block, check) in enumerate(zip(blocks, checks.tolist(), strict=True)):
        if zlib.crc32(block) != check:
            raise ValueError(f"block {number} is damaged")
    lengths = np.minimum(about["ids"] - np.arange(len(blocks)) * about["block"], about["block"])
    places = decode(blocks, lengths, shares).ravel()[: about["ids"]]
    return doc_ids, sizes, values[places]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id, text``) to files in ``folder``; return ``path, first_doc, ids``.

    Each text's ids are followed by ``end_id``; a null text counts as empty. Rows without doc_id come
    first, rows that repeat stand side by side. A task that runs again writes new files; only
    files in the returned table belong to the result.
    """
    names = ["path", "first_doc", "ids"]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            name = f"tokens-{uuid.uuid4().hex}.bin"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_file(doc_ids, sizes, ids))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_doc": [int(doc_ids[0])], "ids": [len(ids)]})

        for batch in batches:
            texts, doc_ids = text_column(batch, "text"), batch.column("doc_id").to_numpy()
            for first, last in slices(texts, SLICE):
                ids, starts = encoder(tokenizer).encode(texts.slice(first, last - first), end_id)
                held.append((doc_ids[first:last], np.diff(starts), ids))
                if sum(len(x[2]) for x in held) > FILE_IDS:
                    yield flush()
        if held:
            yield flush()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC)).alias("doc_id"), text_or_empty().alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(written, "path string, first_doc long, ids long").select(names))


#: Stands for a missing doc_id in files.
NO_DOC = -(2**63)


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` (little-endian 32-bit) of every document in files ``path, first_doc, ids``.

    ``start`` is the number of ids of all documents before it.
    """
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0))).repartition(max(files.count(), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                store, place = file_system(path)
                with store.open_input_stream(place, compression=None) as file:
                    doc_ids, sizes, ids = from_file(file.read())
                ends = np.cumsum(sizes)
                for low in range(0, len(sizes), 2048):
                    part = slice(low, low + 2048)
                    start = ends[part] - sizes[part]
                    each = [ids[a:b].tobytes() for a, b in zip(start.tolist(), ends[part].tolist(), strict=True)]
                    known = pa.array(doc_ids[part], mask=doc_ids[part] == NO_DOC)
                    yield pa.RecordBatch.from_arrays([known, pa.array(before + start), pa.array(sizes[part]), pa.array(each, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.select("path", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
