"""Quality classifier: a support vector machine on n-gram indicators scaled by naive Bayes.

Each indicator is multiplied by the log ratio of its rates in good and in bad
documents, counted over all labelled documents; a hinge-loss model is then
fitted on a bounded sample by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.frames import stored
from brewline.llm.linear import drawn, fit_logistic, fit_svm, label_counts, sigmoid
from brewline.llm.text import SPACED, Bytes, column_bytes, find_words, in_parts

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
#: Places at the end of the feature range for length and repetition.
LAYOUT = 512
#: Most labelled documents that the support vector machine is fitted on.
SAMPLE_ROWS = 6000
GOOD = 0.7


def indicators(texts: Bytes) -> np.ndarray:
    """One row of zeros and ones per text: its hashed three-byte sequences, its length class, and how often its words repeat."""
    data = np.concatenate((texts.data, np.zeros(2, np.uint8))).astype(np.uint32)
    places = (((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(FEATURES - LAYOUT)
    words, out = find_words(texts, SPACED), np.zeros((len(texts.starts), FEATURES), np.uint8)
    for i, (a, b) in enumerate(zip(texts.starts, texts.ends)):
        out[i, places[a : max(a, b - 2)]] = 1
        codes = words.code[words.first[i] : words.first[i + 1]]
        length = min(15, int(np.log2(len(codes) + 1)))
        distinct = len(np.unique(codes)) * 15 // max(1, len(codes))
        out[i, FEATURES - LAYOUT + length] = 1
        out[i, FEATURES - LAYOUT + 16 + 16 * length + distinct] = 1
        out[i, FEATURES - LAYOUT + 272 + distinct] = 1
    return out


@dataclass
class QualityModel:
    """``ratio`` scales the indicators; ``weights`` (the last one is the bias) give margins, the line turns them into probabilities."""

    ratio: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, present: np.ndarray) -> np.ndarray:
        both = present.astype(np.float32) @ np.stack([self.ratio * self.weights[:-1], self.ratio**2], 1).astype(np.float32)
        return both[:, 0] / np.sqrt(np.maximum(both[:, 1], 1e-9)) + self.weights[-1]

    def score(self, texts: Bytes) -> np.ndarray:
        """Probability that a text is good."""
        return sigmoid(self.slope * self.margins(indicators(texts)) + self.offset)


def _counts_and_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many good and bad documents have each feature (rows with a place), and the drawn documents (rows with bits)."""
    schema = pa.schema([("place", pa.int32()), ("good", pa.int64()), ("bad", pa.int64()), ("bits", pa.binary())])
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in in_parts(batches):
        present, label = indicators(column_bytes(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)
        for k in (0, 1):
            counts[k] += present[label == k].sum(0, dtype=np.int64)
        rows = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
        if len(rows):
            packed = [np.packbits(present[i]).tobytes() for i in rows]
            yield pa.RecordBatch.from_pydict({"place": [None] * len(rows), "good": label[rows], "bad": 1 - label[rows], "bits": packed}, schema)
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[1, used]), pa.array(counts[0, used]), pa.nulls(len(used), pa.binary())], schema=schema)


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on rows with columns id, text and label (1 good, 0 bad).

    All labelled rows are counted; about ``sample_rows`` of them, evenly from
    both labels, fit the support vector machine, and every fourth of those only
    its probabilities. Rows without a label are left out; NULL counts as an
    empty text. If one label is missing, every score is one half.
    """
    known = labelled.select("id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("long").alias("label")).where("label IN (0, 1)")
    totals = label_counts(known.select("label"), "label")
    if len(totals) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, 0.0)
    seen = stored(
        known.select("text", "label", drawn(F.col("id"), F.col("label"), totals, sample_rows).alias("drawn"))
        .mapInArrow(_counts_and_sample, "place int, good long, bad long, bits binary"),
        "quality_counts",
    )
    counts = np.ones((2, FEATURES))
    for place, good, bad in seen.where("place IS NOT NULL").groupBy("place").agg(F.sum("good"), F.sum("bad")).toLocalIterator():
        counts[:, place] += bad, good
    ratio = np.log(counts[1] / (totals[1] + 2)) - np.log(counts[0] / (totals[0] + 2))
    sample = seen.where("bits IS NOT NULL").select("bits", "good").orderBy(F.xxhash64("bits"), "good").collect()
    rows = []
    for r in sample:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(r.bits, np.uint8)))
        rows.append((places, ratio[places] / max(1e-9, float(np.sqrt((ratio[places] ** 2).sum())))))
    good = np.array([r.good for r in sample])
    fitted = np.arange(len(rows)) % 4 > 0
    weights = fit_svm([r for r, f in zip(rows, fitted) if f], np.where(good[fitted] == 1, 1, -1), FEATURES)
    held = [(float(weights[p] @ v + weights[-1]), g) for (p, v), g, f in zip(rows, good, fitted) if not f]
    margins, positive = np.array([m for m, _ in held]), np.array([g for _, g in held])
    share = np.array([totals[int(g)] / max(1, int((positive == g).sum())) for g in positive])
    return QualityModel(ratio, weights, *fit_logistic(margins, positive, share / max(1e-9, share.sum()) * len(share)))


def _scorer(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(column_bytes(batch.column(1))), pa.float64())], names=["id", "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and score (0 to 1, the probability that it is good).

    NULL counts as an empty text, and empty texts are scored too. Every row is
    reported, also one that repeats an id; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_scorer(sent), f"id {id_type}, score double")
    return rows.withColumnRenamed("id", id_col)
