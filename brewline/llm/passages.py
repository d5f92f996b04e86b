"""Removal of repeated passages of words over a compacted de Bruijn graph.

Every run of ``WINDOW_WORDS`` words is an edge of the graph. An edge that
stands at several places leads back to its first one. Edges that follow each
other in a document while their first places follow each other too form a path
without branches; each path becomes one span with the place it repeats.

Only edges that can repeat are made: equal runs choose equal anchors, so runs
whose anchor stands nowhere else are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.places import marked_places, merged, numbered, original_id, repeated_anchors, spans_by_text
from brewline.llm.text import SPACED, anchors, column_bytes, find_words, in_parts, run_codes, runs_inside

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def _anchored(batch: pa.RecordBatch):
    """Words, their anchor fingerprints, and (text, start, anchor) of every window."""
    words = find_words(column_bytes(batch.column(1)), SPACED)
    codes = run_codes(words.code, ANCHOR_WORDS)
    text, start = runs_inside(words.first, WINDOW_WORDS)
    return words, codes, text, start, anchors(codes, WINDOW_WORDS - ANCHOR_WORDS + 1)[start]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        words, codes, text, _, at = _anchored(batch)
        new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else np.zeros(0, np.int64)
        text, at = text[new], at[new]
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes[at].view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(at - words.first[text])], names=["code", "id", "at"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated anchor, the windows that choose it: their first start and, in order, their fingerprints of 96 bits."""
    for batch in in_parts(batches):
        words, codes, text, start, at = _anchored(batch)
        keep = marked_places(batch.column(2), words.first)[at]
        text, start, at = text[keep], start[keep], at[keep]
        new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else np.zeros(0, np.int64)
        code = run_codes(words.code, WINDOW_WORDS)[start].view(np.int64)
        check = (run_codes(words.code[::-1], WINDOW_WORDS)[::-1][start] >> np.uint64(33)).astype(np.int32)
        offsets = pa.array(np.append(new, len(at)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(codes[at[new]].view(np.int64)), batch.column(0).take(pa.array(text[new])), pa.array((start[new] - words.first[text[new]]).astype(np.int32)),
                pa.ListArray.from_arrays(offsets, pa.array(code)), pa.ListArray.from_arrays(offsets, pa.array(check)),
            ],
            names=["anchor", "id", "from", "codes", "checks"],
        )


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows (code, check, id, start, from) in order, those after the first with their fingerprint, and where that one stands."""
    source = np.zeros((5, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((source, [c.to_numpy().astype(np.int64) for c in batch.columns]), axis=1)
        if rows.shape[1] == 0:
            continue
        new = np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(0)))
        first = rows[:, np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = (rows[2:4] != first[2:4]).any(0)
        source = first[:, -1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (*rows[2:, later], first[2, later], rows[3, later] - first[3, later])], names=["id", "start", "from", "source_id", "shift"])


def find_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeated passages: id, start, end (words), source_id and source_start, where the passage stands first.

    "First" is by id, then by place; a missing id comes before all others.
    """
    texts = numbered(docs, id_col, text_col)
    marks = repeated_anchors(texts.mapInArrow(_anchors, "code long, id long, at long")).withColumnRenamed("id", "marked_id")
    edges = (
        texts.join(marks, F.col("id") == F.col("marked_id"), "left").select("id", "text", "marks")
        .mapInArrow(_edges, "anchor long, id long, from int, codes array<long>, checks array<int>")
        .repartition("anchor")
        .select("id", "from", F.posexplode(F.arrays_zip("codes", "checks")).alias("step", "edge"))
        .select("edge.codes", "edge.checks", "id", (F.col("from") + F.col("step")).alias("start"), "from")
        .sortWithinPartitions("codes", "checks", "id", "start")
    )
    # Windows of one anchor that lead to one source at one shift follow each other: these pieces are joined here,
    # then pieces that go on where the one before ends.
    pieces = (
        edges.mapInArrow(_later, "id long, start long, from long, source_id long, shift long")
        .groupBy("id", "from", "source_id", "shift").agg(F.min("start").alias("start"), F.max("start").alias("last"))
    )
    in_order = Window.partitionBy("id").orderBy("start", "last", "source_id", "shift")
    follows = (F.lag("last").over(in_order) + 1 == F.col("start")) & (F.lag("source_id").over(in_order) == F.col("source_id")) & (
        F.lag("shift").over(in_order) == F.col("shift"))
    paths = pieces.withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("begins").over(in_order))
    return paths.groupBy("id", "path").agg(
        F.min("start").alias("start"), (F.max("last") + WINDOW_WORDS).alias("end"),
        F.min("source_id").alias("source_id"), F.min(F.col("start") - F.col("shift")).alias("source_start"),
    ).drop("path")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        texts, spans = column_bytes(batch.column(1)), batch.column(2).to_pylist()
        total, removed, kept = [], [], []
        for i, found in enumerate(spans):
            words = texts.text(i).split()  # bytes split at ASCII white space only
            total.append(len(words))
            for start, end in reversed(merged(found)):
                del words[start:end]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         names=["id", "n_words", "n_removed", "kept_text"])


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_words, n_removed and kept_text, the words that stay, joined by blanks.

    A word goes if a window that covers it also starts earlier. Windows are
    judged on the texts as given. NULL and empty texts have no words. Rows that
    repeat an id count as one document and are each reported. Ids are whole
    numbers; an empty table gives an empty result; other columns are ignored.
    """
    texts, spans = numbered(docs, id_col, text_col), spans_by_text(find_passages(docs, id_col, text_col))
    cut = texts.join(spans, F.col("id") == F.col("span_id"), "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_words long, n_removed long, kept_text string")
    return cut.select(original_id(docs, id_col), "n_words", "n_removed", "kept_text")
