"""Removal of byte strings that stand at several places, by sorting suffixes one bucket at a time.

Suffixes that could share ``MATCH_BYTES`` bytes meet in one bucket: equal
strings choose equal anchors in them, and a bucket holds the surroundings of
one anchor wherever it stands. In a bucket, suffixes are told apart by their
first bytes and, for ties, by the rank of the suffix at the next place of a
cover, whose ranks are worked out first. Two suffixes that may tie start
equally far from the anchor, so every eighth place is a cover of all
differences that occur. Memory is bounded by the different surroundings of one
anchor, not by the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.places import marked_places, merged, numbered, original_id, repeated_anchors, spans_by_text
from brewline.llm.text import BYTE_CODES, anchors, column_bytes, in_parts, mix, run_codes, runs_inside

MATCH_BYTES = 400
ANCHOR_BYTES = 64
#: Bytes worked on at a time; small enough for a processor's cache.
PART_BYTES = 1 << 17
#: Distance of the places whose suffixes are ranked.
STEP = 8
#: Bytes before an anchor, rounded up to whole steps, and width of an anchor's surroundings.
BEFORE = -(-(MATCH_BYTES - ANCHOR_BYTES) // STEP) * STEP
WIDTH = BEFORE + MATCH_BYTES
#: Different surroundings sorted together, unless one bucket has more.
BUCKET_ROWS = 1000
#: Bytes that a run has before or after its anchor at least.
SIDE = (MATCH_BYTES - ANCHOR_BYTES) // 2


def _anchored(batch: pa.RecordBatch):
    """Bytes, their bounds, anchor fingerprints, and (text, start, anchor) of every run of ``MATCH_BYTES``."""
    texts = column_bytes(batch.column(1))
    first = np.concatenate((texts.starts, [len(texts.data)]))
    codes = run_codes(BYTE_CODES[texts.data], ANCHOR_BYTES)
    text, start = runs_inside(first, MATCH_BYTES)
    return texts, first, codes, text, start, anchors(codes, MATCH_BYTES - ANCHOR_BYTES + 1)[start]


def _turns(at: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else np.zeros(0, np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, most=PART_BYTES):
        _, first, codes, text, _, at = _anchored(batch)
        new = _turns(at)
        text, at = text[new], at[new]
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes[at].view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(at - first[text])], names=["code", "id", "at"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated anchor, the bytes of all runs that choose it; ``before`` of them stand before the anchor."""
    for batch in in_parts(batches, most=PART_BYTES):
        texts, first, codes, text, start, at = _anchored(batch)
        keep = marked_places(batch.column(2), first)[at]
        text, start, at = text[keep], start[keep], at[keep]
        new = _turns(at)
        low, high = start[new], start[np.concatenate((new[1:], [len(at)])) - 1 if len(new) else new] + MATCH_BYTES
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(codes[at[new]].view(np.int64)), pa.array((at[new] - low).astype(np.int32)),
                pa.array([texts.data[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                batch.column(0).take(pa.array(text[new])), pa.array(low - first[text[new]]),
            ],
            names=["code", "before", "bytes", "id", "start"],
        )


def _eight(values: np.ndarray) -> np.ndarray:
    """Eight bytes along the last axis as one number."""
    return np.ascontiguousarray(values).view(np.uint64)[..., 0]


def _dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].reshape(values.shape)


def matched_spans(bucket: np.ndarray, before: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each string, the first and last start of a run of ``MATCH_BYTES`` that another string of its bucket has too, or -1.

    Strings are lined up at their anchors, ``before`` bytes after they start.
    """
    n = len(strings)
    rows = np.zeros((n, WIDTH + STEP), np.uint8)
    for i, (b, s) in enumerate(zip(before, strings)):
        rows[i, BEFORE - b : BEFORE - b + len(s)] = np.frombuffer(s, np.uint8)
    # Ranks of the suffixes at the cover, by their first 384 bytes: ranks of 8, 16, 32, ... bytes are paired.
    rank, length, goal = _dense(_eight(rows[:, :WIDTH].reshape(n, -1, STEP))), 1, MATCH_BYTES // STEP - 2
    while length < goal:
        step = min(length, goal - length)
        rank = _dense(rank[:, : rank.shape[1] - step] * (int(rank.max()) + 1) + rank[:, step:])
        length += step
    low = BEFORE - before
    high = low + np.array([len(s) for s in strings]) - MATCH_BYTES
    first, last = np.full(n, -1), np.full(n, -1)
    for k in range(rank.shape[1]):
        # A run that starts up to seven bytes before a place of the cover holds its whole suffix, so equal runs tie there.
        near = np.flatnonzero((low <= k * STEP) & (high > (k - 1) * STEP))
        _, group, ties = np.unique(rank[near, k] * (int(bucket[-1]) + 1) + bucket[near], return_inverse=True, return_counts=True)
        tied = ties[group] > 1
        near, group = near[tied], group[tied].astype(np.uint64)
        for place in range(max(0, (k - 1) * STEP + 1), k * STEP + 1) if len(near) else ():
            inside = (low[near] <= place) & (place <= high[near])
            row = near[inside]
            key = mix(group[inside] + np.uint64(1))
            for edge in (place, place + MATCH_BYTES - 2 * STEP, place + MATCH_BYTES - STEP):
                key = mix(key ^ _eight(rows[row, edge : edge + STEP]))
            _, same, uses = np.unique(key, return_inverse=True, return_counts=True)
            found = row[uses[same] > 1]
            first[found] = np.where(first[found] < 0, place - low[found], first[found])
            last[found] = place - low[found]
    return first, last


class _Bucket:
    """Different surroundings of anchors, with one place for each that stands at one place only."""

    def __init__(self) -> None:
        self.number, self.bucket, self.before, self.strings, self.places = 0, [], [], [], []

    def spans(self) -> list[tuple[int, int, int]]:
        """(id, start, end) of what the single ones share with others; empties the bucket."""
        bucket, out = np.array(self.bucket, np.int64), []
        # A run reaches far beyond its anchor on one side at least; strings that share neither side with another have no match.
        left = [(b, 0, s[at - SIDE : at]) if at >= SIDE else None for b, at, s in zip(self.bucket, self.before, self.strings)]
        right = [(b, 1, s[at + ANCHOR_BYTES :][:SIDE]) for b, at, s in zip(self.bucket, self.before, self.strings)]
        uses = Counter(left) + Counter(right)
        uses[None] = 0
        several = [i for i, (x, y) in enumerate(zip(left, right)) if uses[x] > 1 or uses[y] > 1]
        if len(several):
            first, last = matched_spans(bucket[several], np.array(self.before)[several], [self.strings[i] for i in several])
            for i, a, b in zip(several, first, last):
                if a >= 0 and self.places[i] is not None:
                    doc, start = self.places[i]
                    out.append((doc, start + int(a), start + int(b) + MATCH_BYTES))
        self.__init__()
        return out


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, end) of all repeated bytes, from surroundings in order of anchor and content."""
    held, code, last, place = _Bucket(), None, None, None

    def rows(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], names=["id", "start", "end"])

    for batch in batches:
        out = []
        for key, before, string, doc, start in zip(*(c.to_pylist() for c in batch.columns)):
            if key != code:
                if len(held.strings) >= BUCKET_ROWS:
                    out += held.spans()
                held.number, code, last = held.number + 1, key, None
            if (before, string) == last:
                if (doc, start) == place:
                    continue
                if held.places[-1] is not None:  # the first of several equal ones
                    out.append((*held.places[-1], held.places[-1][1] + len(string)))
                    held.places[-1] = None
                out.append((doc, start, start + len(string)))
            else:
                held.bucket.append(held.number)
                held.before.append(before)
                held.strings.append(string)
                held.places.append((doc, start))
                last = (before, string)
            place = (doc, start)
        yield rows(out)
    yield rows(held.spans())


def find_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end) of byte ranges that are covered by strings of ``MATCH_BYTES`` which also start elsewhere; ranges may overlap."""
    texts = numbered(docs, id_col, text_col)
    marks = repeated_anchors(texts.mapInArrow(_anchors, "code long, id long, at long")).withColumnRenamed("id", "marked_id")
    around = texts.join(marks, F.col("id") == F.col("marked_id"), "left").select("id", "text", "marks").mapInArrow(
        _surroundings, "code long, before int, bytes binary, id long, start long")
    ordered = around.repartition("code").sortWithinPartitions("code", "before", "bytes", "id", "start")
    return ordered.mapInArrow(_matches, "id long, start long, end long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, most=PART_BYTES):
        texts, out = column_bytes(batch.column(1)), []
        for i, found in enumerate(batch.column(2).to_pylist()):
            text, spans = texts.text(i), merged(found)
            ends = [0, *(end for _, end in spans)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)]))
            out.append((len(text), len(text) - len(kept), len(spans), kept))
        total, removed, count, kept = zip(*out)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (total, removed, count)), pa.array(kept, pa.binary())],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_removed, n_spans (removed runs) and kept, the bytes that stay.

    All copies of a repeated string go, the first one too; copies may overlap
    and may stand in one text. A cut may fall inside a character, so ``kept``
    is binary. NULL counts as an empty text. Rows that repeat an id count as
    one document and are each reported. Ids are whole numbers; an empty table
    gives an empty result; other columns are ignored.
    """
    texts, spans = numbered(docs, id_col, text_col), spans_by_text(find_repeated_bytes(docs, id_col, text_col))
    cut = texts.join(spans, F.col("id") == F.col("span_id"), "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(original_id(docs, id_col), "n_bytes", "n_removed", "n_spans", "kept")
