"""A bitmap of fixed size that tells which hashes may be in a set, to filter rows before a
shuffle. A larger set lets more rows pass, never fewer, so an exact join must follow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^26 bits: 8 MB on the driver and each worker, whatever the size of the set.
BITS = 26


def bitmap_of(df: DataFrame, column: str) -> np.ndarray:
    """Bit b is set if the leading bits of a long in ``column`` are b."""
    bit = F.shiftrightunsigned(column, 64 - BITS)
    groups = (df.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))))
    bitmap = np.zeros((1 << BITS) >> 3, np.uint8)
    for bucket, bits in groups.collect():
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
