"""Near copies of documents by their SimHash fingerprints.

Two fingerprints that differ in at most four of 64 bits differ in at most one
bit of one of three segments. Each segment is therefore indexed once for each
of its bits, with that bit left out; fingerprints that share such an entry are
compared in full.

Where very many fingerprints share an entry, they are not compared in pairs.
They are linked through the values within two bits of them: two fingerprints
have such a value in common exactly when they differ in at most four bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.frames import stored
from brewline.llm.text import in_parts
from brewline.operators.components import connected_components

SHINGLE_WORDS = 4
#: Fingerprints are linked when they differ in at most this many bits.
NEAR_BITS = 4
#: First bit and size of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints that share an index entry are compared in pairs up to this many.
CROWD = 200

_BLOCK = 1 << 14


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in more than half of the text's shingle hashes; 0 for a text without words.

    Shingles are runs of four words, in lower case (A-Z) with single blanks, counted as often as they
    occur; a text of fewer words is one shingle.
    """
    plain = b" ".join(text.lower().split())
    if not plain:
        return 0
    blanks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
    start, end = np.concatenate(([0], blanks + 1)), np.concatenate((blanks, [len(plain)]))
    count = max(1, len(start) - SHINGLE_WORDS + 1)
    ends = end[-count:]
    ones = np.zeros(64, np.int64)
    for k in range(0, count, _BLOCK):
        spans = zip(start[k : min(count, k + _BLOCK)].tolist(), ends[k : k + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(plain[i:j], 42) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        found = np.array([fingerprint(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "print"])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _entries():
    """Index entries of a fingerprint: for each bit, its segment without that bit, and the bit's number on top."""
    out = []
    for first, size in SEGMENTS:
        for bit in range(first, first + size):
            rest = ((1 << size) - 1 << first) & ~(1 << bit)
            out.append(F.shiftrightunsigned(F.col("print").bitwiseAND(F.lit(_signed(rest))), first).bitwiseOR(F.lit(bit << 32)))
    return F.array(*out)


def _first_shared(apart: Column, bit: Column) -> Column:
    """True for the entry without ``bit`` if it is the first that two fingerprints share, given the bits in which they differ."""
    first, unshared = F.lit(False), F.lit(True)
    for start, size in SEGMENTS:
        part = apart.bitwiseAND(F.lit(_signed((1 << size) - 1 << start)))
        first = first | (unshared & bit.between(start, start + size - 1) & ((part != 0) | (bit == start)))
        unshared = unshared & (F.bit_count(part) > 1)
    return first


def _common_points(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints with a value within half of ``NEAR_BITS`` in common."""
    masks = [sum(1 << b for b in bits) for n in range(NEAR_BITS // 2 + 1) for bits in combinations(range(64), n)]
    around = F.transform(F.array(*[F.lit(_signed(m)) for m in masks]), lambda m: F.col("print").bitwiseXOR(m))
    points = prints.select("print", F.explode(around).alias("point"))
    least = F.min("print").over(Window.partitionBy("point"))
    return points.select(least.alias("a"), F.col("print").alias("b")).where("a != b").distinct()


def links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that connect all that differ in few bits."""
    entries = prints.select("print", F.explode(_entries()).alias("entry"))
    shared = stored(entries.withColumn("n", F.count("*").over(Window.partitionBy("entry"))).where("n > 1"), "simhash_entries")
    few = shared.where(F.col("n") <= crowd)
    one, two = few.select("entry", F.col("print").alias("a")), few.select("entry", F.col("print").alias("b"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.bit_count(apart) <= NEAR_BITS) & _first_shared(apart, F.shiftright(one["entry"], 32))
    pairs = one.join(two, (one["entry"] == two["entry"]) & (F.col("a") < F.col("b")) & near).select("a", "b")
    return pairs.union(_common_points(shared.where(F.col("n") > crowd).select("print").distinct()))


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Per document: id, fingerprint (16 hex digits) and component_id, the least id it can reach through near copies, itself included.

    NULL, empty and blank texts have the fingerprint 0 and are near copies of
    each other, and of any text whose fingerprint has few bits. Rows that repeat
    an id are each reported; other columns are ignored; an empty table gives an
    empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    printed = stored(named.mapInArrow(_fingerprints, f"id {id_type}, print long"), "simhash")
    classes = printed.groupBy("print").agg(F.min("id").alias("least"))
    reached = connected_components(links(classes.select("print"), crowd)).withColumnRenamed("id", "print")
    grouped = classes.join(reached, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = printed.join(grouped.join(least, "component").select("print", "component_id"), "print")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
