"""Bitmaps of fixed size that tell tasks which numbers a table may hold.

A bitmap says no only for numbers that the table lacks, so it can keep tasks from
working on most others; what it lets through is settled by a join or by exact counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIECE_BYTES = 4096


def bitmap_of(numbers: DataFrame, column: Column, bits: int) -> np.ndarray:
    """The bitmap of a column of 64-bit numbers, built by the cluster; only its bits reach the driver."""
    bit = F.pmod(column, F.lit(bits)) + 1
    pieces = numbers.groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator()
    bitmap = np.zeros(-(-bits // (8 * _PIECE_BYTES)) * _PIECE_BYTES, dtype=np.uint8)
    for piece in pieces:
        at = (piece.piece - 1) * _PIECE_BYTES
        bitmap[at:at + len(piece.bits)] = np.frombuffer(bytes(piece.bits), dtype=np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, bits: int, numbers: np.ndarray) -> np.ndarray:
    """Which of some signed 64-bit numbers the table of the bitmap may hold."""
    at = np.mod(numbers, bits)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
