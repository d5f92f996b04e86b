"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.session import workspace


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder of the shared checkpoint directory and read them back.

    Cuts the lineage and lets several branches read one computation; the files
    outlive any executor.
    """
    path = f"{workspace(rows.sparkSession, name)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def same(left: Column, right: Column) -> Column:
    """Equality for joins in which NULL matches NULL."""
    return left.eqNullSafe(right)


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


#: Size of a bit table. It marks a set of fingerprints of any size in 8 MB, so every task can pass over what is surely not in the set.
TABLE_BITS = 1 << 26
_BUCKET_BITS = 1 << 15


def bit_places(codes: np.ndarray) -> np.ndarray:
    """Places of 64-bit fingerprints in a bit table."""
    return (codes >> np.uint64(38)).astype(np.int64)


def bit_table(places: DataFrame) -> np.ndarray:
    """The bit table with every ``place`` marked; one bit each is all that reaches the driver."""
    buckets = places.groupBy(F.floor(F.col("place") / _BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % _BUCKET_BITS).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        table[bucket * _BUCKET_BITS // 8 : (bucket + 1) * _BUCKET_BITS // 8] = np.frombuffer(bits, np.uint8)
    return table


def is_marked(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """1 for each fingerprint that may be in the set, 0 for each that is not."""
    places = bit_places(codes)
    return (table[places >> 3] >> (places & 7).astype(np.uint8)) & 1
