"""Word boundaries and fingerprints of many texts at once, on the UTF-8 bytes of an Arrow column.

Words are maximal runs of bytes of one class; both classes used here hold every
non-ASCII byte or none of the separators, so cutting bytes never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Words end at blanks, tabs and line ends only.
SPACED = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Words are runs of digits, ASCII letters and non-ASCII characters.
ALNUM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Byte values after lower-casing A-Z, and unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
SAME = np.arange(256, dtype=np.uint8)

#: Bytes fingerprinted at a time; bounds memory whatever the length of a text.
BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Bytes:
    """The texts of one Arrow column: all bytes, and where each text starts and ends. NULL is an empty text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def column_bytes(column: pa.Array) -> Bytes:
    """View an Arrow string or binary column as bytes, without a copy."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers, n = column.buffers(), len(column)
    if not n or buffers[2] is None:
        return Bytes(np.zeros(0, np.uint8), np.zeros(n, np.int64), np.zeros(n, np.int64))
    at = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    ends = np.where(column.is_valid().to_numpy(zero_copy_only=False), at[1:], at[:-1])
    return Bytes(data, at[:-1], ends)


@dataclass
class Words:
    """All words of the texts in order: byte ranges and fingerprints; text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def find_words(texts: Bytes, kind: np.ndarray, fold: np.ndarray = SAME, codes: bool = True) -> Words:
    """Find every word of every text; equal words get equal 64-bit fingerprints."""
    inside = kind[texts.data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
    before[texts.starts[texts.starts < texts.ends]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
    after[texts.ends[texts.starts < texts.ends] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, np.concatenate((texts.starts, [len(inside)])))
    return Words(start, end, word_codes(texts.data, start, end, fold) if codes else np.zeros(0, np.uint64), first)


def word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """Polynomial fingerprints of byte ranges in ascending order, a block of bytes at a time."""
    table, out, i = BYTE_CODES[fold], np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, side="right")))
        low, high = int(start[i]), int(end[j - 1])
        if high - low > BLOCK_BYTES:  # one huge word
            total = np.uint64(0)
            for k in range(low, high, BLOCK_BYTES):
                part = table[data[k : min(high, k + BLOCK_BYTES)]]
                total = mix(np.array([total + (part * _UP[: len(part)]).sum(dtype=np.uint64)]))[0]
            out[i] = total
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(table[data[low:high]] * _UP[: high - low], out=sums[1:])
            s = start[i:j] - low
            out[i:j] = (sums[end[i:j] - low] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def run_codes(code: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` codes, by its first place; runs may cross texts.

    Fingerprints of runs of 1, 2, 4, ... codes are joined in pairs; the last pair may overlap.
    """
    n, length = len(code) - size + 1, 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    while length < size:
        step = min(length, size - length)
        left, right = code[: len(code) - step], code[step:]
        code = left * np.uint64(0x9FB21C651E98DF25) + (right ^ (right >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93 + 2 * step)
        length += step
    return mix(code)


def runs_inside(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, first place) of every run of ``size`` places that lies inside one text; text i has places first[i] to first[i + 1]."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]


def anchors(code: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` fingerprints, the place of its least one, the first of equals.

    Runs with the same content choose the same place in them, wherever they stand.
    """
    n, length = len(code) - width + 1, 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 28) - 1)
    least = (code & ~low) | np.arange(len(code), dtype=np.uint64)
    while length < width:
        step = min(length, width - length)
        least = np.minimum(least[: len(least) - step], least[step:])
        length += step
    return (least & low).astype(np.int64)


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 20, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of few rows and about ``most`` bytes of text, so arrays made from them stay small."""
    for batch in batches:
        texts, i = column_bytes(batch.column(batch.schema.get_field_index(column))), 0
        while i < batch.num_rows:
            j = min(i + rows, max(i + 1, int(np.searchsorted(texts.ends, texts.starts[i] + most))))
            yield batch.slice(i, j - i)
            i = j
