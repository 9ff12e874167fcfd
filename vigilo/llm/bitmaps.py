"""Bitmaps of a bounded size, put together by Spark, that spare a shuffle most rows it has no use for."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A map is put together in blocks of so many bits, 4 KB each.
BLOCK_BITS = 1 << 15


def bit_blocks(places: DataFrame) -> DataFrame:
    """``block, bits``: the set bits ``bit`` of the map as blocks of bytes, lowest bit first; blocks without any are left out."""

    def packed(key: tuple, group: pa.Table) -> pa.Table:
        held = np.zeros(BLOCK_BITS, bool)
        held[group["bit"].to_numpy() % BLOCK_BITS] = True
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())})

    blocks = places.distinct().withColumn("block", F.floor(F.col("bit") / BLOCK_BITS))
    return blocks.groupBy("block").applyInArrow(packed, "block long, bits binary")


def bit_map(places: DataFrame, size: int) -> np.ndarray:
    """A map of ``size`` bits, a multiple of ``BLOCK_BITS``, with the bits ``bit`` set."""
    bitmap = np.zeros((size // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in bit_blocks(places).collect():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def is_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7)) & 1 == 1
