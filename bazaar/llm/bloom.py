"""Bloom filters over 64-bit hashes, built and probed with DataFrame functions.

A filter is a table of at most 8192 bitmaps of 4 KB (32 MB in all), whatever
the number of rows, so it may always be broadcast.  A hash picks one bitmap and
two bits in it.  Past some hundred million distinct hashes it lets more rows
through; results stay exact, since those that pass are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _block(h: Column) -> Column:
    return F.shiftrightunsigned(h, 51)


def _bits(h: Column) -> list[Column]:
    return [h.bitwiseAND(32767), F.shiftright(h, 15).bitwiseAND(32767)]


def build(hashes: DataFrame, column: str, seen: int = 1) -> DataFrame:
    """The filter of hashes whose two bits were set ``seen`` times or more.

    With ``seen=2`` every hash that occurs twice passes, and few others."""
    h = F.col(column)
    set_bits = hashes.select(_block(h).alias("bloom_block"), F.explode(F.array_distinct(F.array(*_bits(h)))).alias("bloom_bit"))
    counted = set_bits.groupBy("bloom_block", "bloom_bit").agg(F.count("*").alias("bloom_seen"))
    return (counted.where(F.col("bloom_seen") >= seen)
            .groupBy("bloom_block").agg(F.bitmap_construct_agg("bloom_bit").alias("bloom_bitmap")))


def passes(rows: DataFrame, column: str, bloom: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: false if the filter surely lacks the hash."""
    def bit_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bloom_bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        return F.getbit(byte, bit.bitwiseAND(7)) == 1

    h = F.col(column)
    joined = rows.join(F.broadcast(bloom), _block(h) == F.col("bloom_block"), "left")
    first, second = _bits(h)
    return joined.withColumn(flag, F.coalesce(bit_set(first) & bit_set(second), F.lit(False))).drop("bloom_block", "bloom_bitmap")
