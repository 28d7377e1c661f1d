"""Tests whether a large table may hold a key, in the place where the key's row is read.

Rows with large values, such as whole objects, shouldn't be shuffled to look up their
keys. A Bloom filter of the table's keys is small enough to go to every task instead: it
never misses a key that the table holds, and rarely takes another for one. Each key sets
its bits in one bucket, so that the filter is a table as well, of at most
``MOST_BUCKETS`` bitmaps of 4 KB. Beyond that size it errs more often, which its users
have to bear: they check the rows that it finds by their keys alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32768
#: Bits of the filter for each key, while it may still grow.
KEY_BITS = 24
MOST_BUCKETS = 16384


def _bucket(key: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), *key), F.lit(buckets))


def _bits(key: list[Column]) -> list[Column]:
    """Eight places in a bucket, from 15 bits of a hash each."""
    return [F.shiftright(F.xxhash64(F.lit(seed), *key), 15 * i).bitwiseAND(F.lit(BUCKET_BITS - 1)) for seed in (1, 2) for i in range(4)]


@dataclass(frozen=True)
class KeyFilter:
    """The keys of a table as bitmaps by bucket."""

    bitmaps: DataFrame
    buckets: int

    def may_hold(self, rows: DataFrame, *key: str, name: str) -> DataFrame:
        """Add the column ``name``: false where the table surely lacks the row's key."""
        columns = [F.col(k) for k in key]

        def is_set(bit: Column) -> Column:
            byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (bit % 8).cast("int")) == 1

        found = F.lit(True)
        for bit in _bits(columns):
            found = found & is_set(bit)
        met = rows.withColumn("_bucket", _bucket(columns, self.buckets)).join(F.broadcast(self.bitmaps), "_bucket", "left")
        return met.withColumn(name, F.coalesce(found, F.lit(False))).drop("_bucket", "_bitmap")


def key_filter(table: DataFrame, *key: str) -> KeyFilter:
    """Build the filter of a table's keys; all columns of a key count together."""
    columns = [F.col(k) for k in key]
    buckets = min(MOST_BUCKETS, max(1, -(-table.count() * KEY_BITS // BUCKET_BITS)))
    bits = table.select(_bucket(columns, buckets).alias("_bucket"), F.explode(F.array(*_bits(columns))).alias("bit"))
    return KeyFilter(bits.groupBy("_bucket").agg(F.bitmap_construct_agg("bit").alias("_bitmap")), buckets)
