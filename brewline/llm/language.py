"""Language identification in two steps: the family first, then the languages within it.

Linear support vector machines, one per pair of families and one per pair of
languages of a family, see how often each three-byte sequence occurs in a
text. Telling close languages apart is left to models that see only those.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.frames import same
from brewline.llm.linear import drawn, fit_svm, label_counts, sigmoid
from brewline.llm.text import LOWER, Bytes, column_bytes, in_parts

PROFILE_BITS = 12
#: Most labelled documents that a model is fitted on, shared evenly between languages.
SAMPLE_ROWS = 3000
UNKNOWN = "und"

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk tr uz",
    "semitic": "ar he mt",
}
_FAMILY_OF = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
_LETTER = re.compile(rb"[A-Za-z]")


def family(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def has_letter(text: bytes) -> bool:
    """True if the text holds a letter of any script."""
    return bool(_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


def profiles(texts: Bytes) -> np.ndarray:
    """One unit vector per text: square roots of the shares of its hashed three-byte sequences."""
    data = np.concatenate((LOWER[texts.data], [32, 32])).astype(np.uint32)
    places = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(32 - PROFILE_BITS)
    out = np.zeros((len(texts.starts), 1 << PROFILE_BITS), np.float32)
    for i, (a, b) in enumerate(zip(texts.starts, texts.ends)):
        if b - a > 2:
            out[i] = np.sqrt(np.bincount(places[a : b - 2], minlength=1 << PROFILE_BITS) / (b - a - 2))
    return out


@dataclass
class PairwiseModel:
    """One support vector machine per pair of classes; the class that wins most clearly is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: np.ndarray) -> PairwiseModel:
        classes, columns = sorted(set(labels)), []
        for a, b in combinations(classes, 2):
            rows = np.flatnonzero((labels == a) | (labels == b))
            examples = [(slice(0, vectors.shape[1]), vectors[i].astype(float)) for i in rows]
            columns.append(fit_svm(examples, np.where(labels[rows] == a, 1, -1), vectors.shape[1], cost=10.0))
        return cls(classes, np.array(columns, np.float32).reshape(len(columns), vectors.shape[1] + 1).T)

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the chosen class, and its share of the votes, from 0 to 1."""
        votes = np.zeros((len(vectors), len(self.classes)))
        wins = sigmoid(4 * (vectors @ self.weights[:-1] + self.weights[-1]))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, a] += wins[:, k]
            votes[:, b] += 1 - wins[:, k]
        best = votes.argmax(1)
        return best, votes[np.arange(len(vectors)), best] / max(1, len(self.classes) - 1) if len(self.classes) > 1 else np.ones(len(vectors))


@dataclass
class LanguageModel:
    families: PairwiseModel
    languages: dict[str, PairwiseModel]

    def predict(self, texts: Bytes) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; a text without a letter is ``und`` with score 0, and so is every text if no language is known."""
        if not self.families.classes:
            return [UNKNOWN] * len(texts.starts), np.zeros(len(texts.starts))
        vectors = profiles(texts)
        place, score = self.families.predict(vectors)
        names = np.full(len(vectors), UNKNOWN, object)
        for k, name in enumerate(self.families.classes):
            rows, model = np.flatnonzero(place == k), self.languages[name]
            if len(rows):
                best, sure = model.predict(vectors[rows])
                names[rows] = np.array(model.classes, object)[best]
                score[rows] *= sure
        for i in range(len(vectors)):
            if not has_letter(texts.text(i)):
                names[i], score[i] = UNKNOWN, 0.0
        return names.tolist(), score


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        vectors = profiles(column_bytes(batch.column(1))).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], names=["lang", "vector"])


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Fit on about ``sample_rows`` whole documents that have a text and a language, drawn evenly from all languages.

    Without any such document the model knows no language and every text is ``und``.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = known.where(drawn(F.col("id"), F.col("lang"), label_counts(known, "lang"), sample_rows))
    rows = chosen.select("lang", "text").mapInArrow(_vectors, "lang string, vector binary").collect()
    vectors = np.array([np.frombuffer(r.vector, np.float16) for r in rows], np.float32).reshape(len(rows), 1 << PROFILE_BITS)
    langs = np.array([r.lang for r in rows], object)
    groups = np.array([family(x) for x in langs], object)
    return LanguageModel(
        PairwiseModel.fit(vectors, groups), {g: PairwiseModel.fit(vectors[groups == g], langs[groups == g]) for g in set(groups)})


def _predictor(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            names, score = model.value.predict(column_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())], names=["id", "lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, lang_pred and score (0 to 1).

    NULL, empty and letterless texts are ``und`` with score 0. Every row is
    reported, also one that repeats an id; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_predictor(sent), f"id {id_type}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sure: float = 0.95,
) -> DataFrame:
    """The documents, with all their columns, without those in no known language or surely not in the one they are filed under."""
    found = predict_languages(docs, model, id_col, text_col).withColumnRenamed(id_col, "found_id")
    filed = docs.select(F.col(id_col).alias("filed_id"), F.col(lang_col).alias("filed"))
    wrong = found.join(filed, same(F.col("found_id"), F.col("filed_id"))).where(
        (F.col("lang_pred") == UNKNOWN) | ((F.col("filed") != F.col("lang_pred")) & (F.col("score") >= sure)))
    rows = docs.select(F.struct("*").alias("row")).join(wrong.select("found_id"), same(F.col(f"row.{id_col}"), F.col("found_id")), "left_anti")
    return rows.select("row.*")
