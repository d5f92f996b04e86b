"""Ordered scans along a key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; when one producer source or one listing holds a third of the rows
that task holds a third of the data. These helpers window within
``(key, bucket)`` instead, where the bucket is a coarse slice of the order
(an hour or a day of the stamp), and carry the state across buckets through
a per-bucket summary. The summary has one row per (key, bucket), so its own
window is small, and the result equals the unbucketed scan exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def hour_bucket(ts: str | Column) -> Column:
    """Bucket of a timestamp: the epoch hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(3_600_000_000))


def day_bucket(ts: str | Column) -> Column:
    """Bucket of a timestamp: the epoch day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000))


def _attach(d: DataFrame, carry: DataFrame, keys) -> DataFrame:
    """Left-join the per-bucket carry onto the rows, matching NULL keys too."""
    renamed = carry.select(*[F.col(k).alias("_seq_k_" + k) for k in keys], F.col(_B).alias("_seq_kb"), "_seq_carry")
    cond = F.col(_B) == F.col("_seq_kb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_seq_k_" + k))
    out = d.join(renamed, cond, "left")
    return out.drop("_seq_kb", *["_seq_k_" + k for k in keys])


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<col>``: the value of ``col`` on the previous row of the same key.

    Rows are ordered by ``order`` (which must be a total order within a key
    and agree with ``bucket``). The first row of a key gets NULLs.
    """
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumn("_seq_rn", F.row_number().over(w))
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    order_key = F.struct(*order)
    last = d.groupBy(*keys, _B).agg(F.max_by(F.struct(*cols), order_key).alias("_seq_last"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_seq_last").over(wb).alias("_seq_carry"))
    d = _attach(d, carry, keys)
    first = F.col("_seq_rn") == 1
    d = d.withColumns({prefix + c: F.when(first, F.col("_seq_carry")[c]).otherwise(F.col(prefix + c)) for c in cols})
    return d.drop("_seq_rn", "_seq_carry", _B)


def with_last_seen(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, bucket: Column) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` at or before each row, per key.

    This labels segments: with ``value`` set only on rows that start a
    segment, every row gets the label of the segment it belongs to.
    """
    d = df.withColumn(_B, bucket).withColumn("_seq_val", value)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_seq_within", F.last("_seq_val", ignorenulls=True).over(w))
    order_key = F.when(F.col("_seq_val").isNotNull(), F.struct(*order))
    last = d.groupBy(*keys, _B).agg(F.max_by("_seq_val", order_key).alias("_seq_blast"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, _B, F.last("_seq_blast", ignorenulls=True).over(wb).alias("_seq_carry"))
    d = _attach(d, carry, keys)
    d = d.withColumn(name, F.coalesce(F.col("_seq_within"), F.col("_seq_carry")))
    return d.drop("_seq_val", "_seq_within", "_seq_carry", _B)


def with_next(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<col>``: the value of ``col`` on the following row of the same key.

    The mirror of ``with_previous``: the last row of a bucket takes the first
    row of the next non-empty bucket of its key. The last row of a key gets NULLs.
    """
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).desc() for c in order])
    d = d.withColumn("_seq_rn", F.row_number().over(w))
    wa = Window.partitionBy(*keys, _B).orderBy(*order)
    for c in cols:
        d = d.withColumn(prefix + c, F.lead(c).over(wa))
    order_key = F.struct(*order)
    first = d.groupBy(*keys, _B).agg(F.min_by(F.struct(*cols), order_key).alias("_seq_first"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry = first.select(*keys, _B, F.lead("_seq_first").over(wb).alias("_seq_carry"))
    d = _attach(d, carry, keys)
    last = F.col("_seq_rn") == 1
    d = d.withColumns({prefix + c: F.when(last, F.col("_seq_carry")[c]).otherwise(F.col(prefix + c)) for c in cols})
    return d.drop("_seq_rn", "_seq_carry", _B)


def with_least_ahead(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, bucket: Column) -> DataFrame:
    """Add ``name``: the least non-NULL ``value`` on this or any later row of the same key."""
    d = df.withColumn(_B, bucket).withColumn("_seq_val", value)
    ahead = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    d = d.withColumn("_seq_within", F.min("_seq_val").over(ahead))
    later = Window.partitionBy(*keys).orderBy(_B).rowsBetween(1, Window.unboundedFollowing)
    carry = d.groupBy(*keys, _B).agg(F.min("_seq_val").alias("_seq_least")).select(*keys, _B, F.min("_seq_least").over(later).alias("_seq_carry"))
    d = _attach(d, carry, keys).withColumn(name, F.least("_seq_within", "_seq_carry"))
    return d.drop("_seq_val", "_seq_within", "_seq_carry", _B)


def in_reach(df: DataFrame, at: str, reach: int) -> DataFrame:
    """Put each row in its time bucket (``own`` true) and, as context, in the next one.

    All rows at most ``reach`` before a row then share its ``bucket``, and no
    bucket holds more than two reaches of time.
    """
    b = F.floor(F.col(at) / reach)
    places = F.array(F.struct(b.alias("bucket"), F.lit(True).alias("own")), F.struct((b + 1).alias("bucket"), F.lit(False).alias("own")))
    return df.select("*", F.inline(places))
