"""Exact deduplication by composable polynomial fingerprints.

A text is read as the coefficients of a polynomial, evaluated at a fixed point
modulo two primes. The fingerprint of two joined chunks follows from the
fingerprints of the chunks and the length of the second, so a huge text is
fingerprinted chunk by chunk, in any order. Texts with equal fingerprints are
then compared in full, chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.frames import same, stored
from brewline.llm.text import column_bytes

CHUNK = 1 << 16
PRIMES = (2_147_483_647, 2_147_483_629)
POINTS = (1_000_003, 998_244_353)
WHITE = b" \t\n\v\f\r"
#: Copies compared by one task with the copy that stays.
BLOCK_COPIES = 200


def _falling_powers(point: int, prime: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * point % prime)
    return np.array(out[::-1], dtype=np.uint64)


_POWERS = [_falling_powers(x, p) for x, p in zip(POINTS, PRIMES)]


def chunk_fingerprint(chunk: bytes) -> tuple[int, int, int]:
    """(value modulo each prime, length) of at most ``CHUNK`` bytes."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    first, second = (int((values * w[CHUNK - len(values) :]).sum()) % p for w, p in zip(_POWERS, PRIMES))
    return first, second, len(chunk)


def joined(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """Fingerprint of two texts, one after the other: the left one is shifted by the length of the right one."""
    first, second = ((a * pow(x, right[2], p) + b) % p for a, b, x, p in zip(left, right, POINTS, PRIMES))
    return first, second, left[2] + right[2]


def fingerprint(text: bytes) -> tuple[int, int, int]:
    """Fingerprint of a whole text, one chunk at a time."""
    total = (0, 0, 0)
    for i in range(0, len(text), CHUNK):
        total = joined(total, chunk_fingerprint(text[i : i + CHUNK]))
    return total


def equal_without_white_space(left: bytes, right: bytes) -> bool:
    """Compare two texts a chunk at a time, passing over white space."""
    a = b = b""
    i = j = 0
    while True:
        while not a and i < len(left):
            a, i = left[i : i + CHUNK].translate(None, WHITE), i + CHUNK
        while not b and j < len(right):
            b, j = right[j : j + CHUNK].translate(None, WHITE), j + CHUNK
        n = min(len(a), len(b))
        if n == 0:
            return not a and not b
        if a[:n] != b[:n]:
            return False
        a, b = a[n:], b[n:]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = column_bytes(batch.column(2))
        prints, hashes = [], []
        for i in range(batch.num_rows):
            text = texts.text(i).translate(None, WHITE)
            first, second, length = fingerprint(text)
            prints.append((first << 32 | second, length))
            hashes.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([p for p, _ in prints], pa.int64()), pa.array([n for _, n in prints], pa.int64()), pa.array(hashes, pa.string())],
            names=["id", "points", "print", "length", "text_sha256"],
        )


def _unequal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids whose text differs from the first text of their block; blocks arrive one after another, the text that stays first."""
    block, head = None, b""
    for batch in batches:
        texts, keys, found = column_bytes(batch.column(4)), list(zip(*(batch.column(k).to_pylist() for k in range(3)))), []
        for i, key in enumerate(keys):
            if key != block:
                block, head = key, texts.text(i)
            elif not equal_without_white_space(head, texts.text(i)):
                found.append(i)
        yield pa.RecordBatch.from_arrays([batch.column(3).take(pa.array(found, pa.int64()))], names=["id"])


def _with_groups(prints: DataFrame, key: list[str]) -> DataFrame:
    """Add to each row its group's size and the id that stays: most code points, then smallest id."""
    groups = prints.groupBy(*key).agg(
        F.count("*").alias("group_size"), F.min(F.struct((-F.col("points")).alias("less"), "id")).alias("first"))
    groups = groups.select(*[F.col(k).alias(f"group_{k}") for k in key], "group_size", F.col("first.id").alias("keep_id"))
    match = F.lit(True)
    for k in key:
        match &= same(F.col(k), F.col(f"group_{k}"))
    return prints.join(groups, match).drop(*[f"group_{k}" for k in key])


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal apart from white space.

    Returns one row per document: id, keep_id (the row of its group that
    stays: most code points, then smallest id), group_size, kept, and the
    SHA-256 of the text without white space.

    NULL counts as an empty text, and empty texts are equal. Rows that repeat
    an id count as copies of each other and are all reported; ``kept`` is then
    true for each row with the id that stays. An empty table gives an empty
    result. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = stored(
        texts.select("id", F.length("text").cast("long").alias("points"), "text")
        .mapInArrow(_fingerprints, f"id {id_type}, points long, print long, length long, text_sha256 string"),
        "fingerprints",
    )
    copies = _with_groups(prints, ["print", "length"]).where("group_size > 1 AND length > 0")
    blocks = F.ceil(F.col("group_size") / BLOCK_COPIES).cast("int")
    heads = F.col("id") == F.col("keep_id")
    placed = copies.select(
        F.col("id").alias("copy_id"), "print", "length", heads.alias("head"),
        F.explode(F.when(heads, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks).cast("int")))).alias("block"),
    )
    unequal = (
        texts.join(placed, F.col("id") == F.col("copy_id"))
        .select("print", "length", "block", "id", "text", "head")
        .repartition("print", "length", "block")
        .sortWithinPartitions("print", "length", "block", F.desc("head"))
        .mapInArrow(_unequal, f"id {id_type}")
        .select(F.col("id").alias("unequal_id")).distinct()
    )
    # Texts that only share a fingerprint are told apart by their SHA-256.
    exact = prints.join(unequal, F.col("id") == F.col("unequal_id"), "left").withColumn(
        "other", F.when(F.col("unequal_id").isNotNull(), F.col("text_sha256")))
    return _with_groups(exact.drop("unequal_id"), ["print", "length", "other"]).select(
        F.col("id").alias(id_col), F.col("keep_id"), "group_size", same(F.col("id"), F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of copies, with all its columns; of rows that repeat an id, one stays."""
    kept = find_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id"))
    rows = docs.select(F.struct("*").alias("row")).join(kept, same(F.col(f"row.{id_col}"), F.col("kept_id")), "left_semi")
    return rows.select("row.*").dropDuplicates([id_col])
