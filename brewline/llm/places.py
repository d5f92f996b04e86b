"""Finding and cutting out repeated stretches of texts: the steps that words and bytes share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing id while ids are compared.
NO_ID = -(1 << 63)


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) with whole-number ids and without NULL."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def original_id(docs: DataFrame, id_col: str) -> Column:
    return F.when(F.col("id") != NO_ID, F.col("id")).cast(docs.schema[id_col].dataType).alias(id_col)


def _several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, at) of rows (code, id, at), in order, whose code stands at more than one place."""
    held, matched = np.zeros((3, 0), np.int64), False
    for batch in batches:
        rows = np.concatenate((held, [c.to_numpy() for c in batch.columns]), axis=1)
        if rows.shape[1] == 0:
            continue
        new = np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(0)))
        rows = rows[:, new]
        again = rows[0, 1:] == rows[0, :-1]
        found = np.concatenate(([matched], again)) | np.concatenate((again, [False]))
        held, matched = rows[:, -1:], bool(found[-1])
        done = rows[:, :-1][:, found[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(done[1]), pa.array(done[2])], names=["id", "at"])
    if matched:
        yield pa.RecordBatch.from_arrays([pa.array(held[1]), pa.array(held[2])], names=["id", "at"])


def repeated_anchors(found: DataFrame) -> DataFrame:
    """(id, marks): per text, the places of its anchors that other places have too, from rows (code, id, at)."""
    ordered = found.repartition("code").sortWithinPartitions("code", "id", "at")
    return ordered.mapInArrow(_several, "id long, at long").groupBy("id").agg(F.collect_list("at").alias("marks"))


def marked_places(marks: pa.Array, first: np.ndarray) -> np.ndarray:
    """True at the marked places of all texts."""
    out = np.zeros(int(first[-1]) + 1, bool)
    counts = marks.value_lengths().fill_null(0).to_numpy()
    out[marks.flatten().to_numpy() + np.repeat(first[:-1], counts)] = True
    return out


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def spans_by_text(spans: DataFrame) -> DataFrame:
    """(span_id, spans) from rows (id, start, end)."""
    return spans.groupBy(F.col("id").alias("span_id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
