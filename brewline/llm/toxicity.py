"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

Words and word beginnings that are much more frequent in toxic documents are
found by counting all labelled documents. One weight per such feature, shared
by all grades, and one threshold per grade give the probability that a
document reaches each grade; their sum is its expected severity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.frames import stored
from brewline.llm.linear import drawn, label_counts, sigmoid
from brewline.llm.text import ALNUM, LOWER, Bytes, column_bytes, find_words, in_parts, word_codes

PLACE_BITS = 17
#: Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (5, 6, 7)
GRADES = 3
#: Most labelled documents that the regression is fitted on.
SAMPLE_ROWS = 6000
#: A marker is at least this many times as frequent in toxic documents, by this many standard errors.
TIMES, ERRORS = 4.0, 3.0

_SEEN = pa.schema([("place", pa.int32()), ("toxic", pa.int64()), ("clean", pa.int64()), ("id", pa.int64()), ("uses", pa.int64())])


def features(texts: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hashed feature, uses) of every feature of every text."""
    words = find_words(texts, ALNUM, LOWER)
    row = np.repeat(np.arange(len(texts.starts)), np.diff(words.first))
    keys = [row << PLACE_BITS | (words.code >> np.uint64(64 - PLACE_BITS)).astype(np.int64)]
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        code = word_codes(texts.data, words.start[longer], words.start[longer] + n, LOWER)
        keys.append(row[longer] << PLACE_BITS | (code >> np.uint64(64 - PLACE_BITS)).astype(np.int64))
    found, uses = np.unique(np.concatenate(keys), return_counts=True)
    return found >> PLACE_BITS, found & ((1 << PLACE_BITS) - 1), uses


def fit_ordinal(x: np.ndarray, grade: np.ndarray, weight: np.ndarray, grades: int = GRADES, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative-link model: P(grade > k) = sigmoid(x @ weights - thresholds[k])."""
    beta = np.concatenate((np.zeros(x.shape[1]), [2.0], np.zeros(grades - 1)))  # later thresholds by the log of their distance
    first, second = np.zeros_like(beta), np.zeros_like(beta)
    n = x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(beta[n + 1 :])
        thresholds = beta[n] + np.concatenate(([0.0], np.cumsum(gaps)))
        above = np.concatenate((np.ones((len(x), 1)), sigmoid((x @ beta[:n].astype(x.dtype))[:, None] - thresholds), np.zeros((len(x), 1))), 1)
        slope = above * (1 - above)
        rows = np.arange(len(x))
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-9)
        low, high = weight * slope[rows, grade] / chance, weight * slope[rows, grade + 1] / chance
        by_threshold = np.array([low[grade == k + 1].sum() - high[grade == k].sum() for k in range(grades)]) / len(x)
        gradient = np.concatenate((
            -(x.T @ (low - high).astype(x.dtype)) / len(x) + 1e-4 * beta[:n],
            [by_threshold.sum()], [by_threshold[k + 1 :].sum() * gaps[k] for k in range(grades - 1)],
        ))
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        beta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return beta[:n], beta[n] + np.concatenate(([0.0], np.cumsum(np.exp(beta[n + 1 :]))))


def _length(size: np.ndarray) -> np.ndarray:
    """The feature that stands for a text's length: a long text holds a marker by chance more easily."""
    return np.log1p(size) - 7


@dataclass
class SeverityModel:
    """``column`` maps a hashed feature to its weight's place, or -1; the last weight is that of the length."""

    column: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, texts: Bytes) -> np.ndarray:
        """Probability of each text to reach each grade from 1 on."""
        row, place, uses = features(texts)
        known = self.column[place] >= 0
        pull = np.bincount(row[known], self.weights[self.column[place[known]]] * np.log1p(uses[known]), minlength=len(texts.starts))
        pull = pull + self.weights[-1] * _length(texts.ends - texts.starts)  # counts without any marker are whole numbers
        return sigmoid(pull[:, None] - self.thresholds)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: toxic and clean documents with each feature, and the features of the drawn documents."""
    counts = np.zeros((2, 1 << PLACE_BITS), np.int64)
    for batch in in_parts(batches):
        row, place, uses = features(column_bytes(batch.column(1)))
        toxic, chosen = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3))
        for k in (0, 1):
            counts[k] += np.bincount(place[toxic[row] == k], minlength=1 << PLACE_BITS)
        keep = chosen[row]
        ids = batch.column(0).to_numpy(zero_copy_only=False)[row[keep]]
        none = pa.nulls(int(keep.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(place[keep], pa.int32()), none, none, pa.array(ids, pa.int64()), pa.array(uses[keep])], schema=_SEEN)
    used = np.flatnonzero(counts[1])
    none = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[1, used]), pa.array(counts[0, used]), none, none], schema=_SEEN)
    rest = np.flatnonzero((counts[0] > 0) & (counts[1] == 0))
    none = pa.nulls(len(rest), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(rest, pa.int32()), pa.array(np.zeros(len(rest), np.int64)), pa.array(counts[0, rest]), none, none], schema=_SEEN)


def fit_severity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on rows with columns id, text and label (1 toxic, 0 clean).

    Grade 0 is clean; toxic documents are graded 1 to 3 by thirds of how much
    of the vocabulary that marks toxic documents they use. All labelled rows
    are counted; about ``sample_rows`` of them, evenly from both labels, fit
    the regression. Rows without a label are left out; NULL counts as an empty
    text. If one label is missing, every document is clean.
    """
    known = labelled.select(
        F.xxhash64("id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("long").alias("label")).where("label IN (0, 1)")
    totals = label_counts(known.select("label"), "label")
    nothing = SeverityModel(np.full(1 << PLACE_BITS, -1), np.zeros(1), np.full(GRADES, 30.0))
    if len(totals) < 2:
        return nothing
    known = known.withColumn("drawn", drawn(F.col("id"), F.col("label"), totals, sample_rows))
    seen = stored(known.select("id", "text", "label", "drawn").mapInArrow(_count, "place int, toxic long, clean long, id long, uses long"), "toxicity_counts")
    sums = seen.where("id IS NULL").groupBy("place").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 0.5) / totals[1]) - F.log((F.col("clean") + 0.5) / totals[0])
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    markers = stored(sums.where((ratio > float(np.log(TIMES))) & (ratio > ERRORS * error)).select("place"), "toxicity_markers")
    column = np.full(1 << PLACE_BITS, -1)
    places = [r.place for r in markers.orderBy("place").collect()]
    if not places:
        return nothing
    column[places] = np.arange(len(places))
    marked = seen.where("id IS NOT NULL").join(markers, "place").groupBy("id").agg(F.collect_list("place").alias("places"), F.collect_list("uses").alias("uses"))
    sample = known.where("drawn").select("id", "label", F.octet_length("text").alias("size")).join(marked, "id", "left").orderBy("id").collect()
    x, toxic = np.zeros((len(sample), len(places) + 1), np.float32), np.array([r.label for r in sample])
    for i, r in enumerate(sample):
        if r.places:
            x[i, column[r.places]] = np.log1p(r.uses)
    dose = x.sum(1)
    x[:, -1] = _length(np.array([r.size for r in sample]))
    cuts = np.quantile(dose[toxic == 1], [k / GRADES for k in range(1, GRADES)])
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, dose), 0)
    share = np.array([totals[k] / max(1, int((toxic == k).sum())) for k in (0, 1)])[toxic]
    return SeverityModel(column, *fit_ordinal(x, grade, share / share.mean()))


def _scorer(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            reach = model.value.reach(column_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(reach.sum(1)), pa.array((reach >= 0.5).sum(1), pa.int32()), pa.array(reach[:, 0] >= 0.5)],
                names=["id", "severity", "grade", "toxic"],
            )

    return score


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, severity (expected grade, 0 to 3), grade (the highest one that is likelier than not) and toxic (grade above 0).

    NULL counts as an empty text, which is clean. Every row is reported, also
    one that repeats an id; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scorer(sent), f"id {id_type}, severity double, grade int, toxic boolean")
    return rows.withColumnRenamed("id", id_col)
