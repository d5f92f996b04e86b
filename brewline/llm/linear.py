"""Linear classifiers fitted in memory on a bounded sample, and the draw of such samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier learns from.
LABELLED_ROWS = 200_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_svm(rows: Sequence[tuple], signs: np.ndarray, size: int, cost: float = 1.0, epochs: int = 20, seed: int = 0) -> np.ndarray:
    """Weights of a hinge-loss model by dual coordinate descent; the last one is the bias.

    Each row is (places, values) of its features; ``signs`` are 1 and -1, and
    both classes weigh the same whatever their sizes.
    """
    share = {s: max(1, int((signs == s).sum())) for s in (1, -1)}
    upper = np.array([cost * len(signs) / (2 * share[int(s)]) for s in signs])
    weights, alpha = np.zeros(size + 1), np.zeros(len(signs))
    norms = np.array([1 + float(np.dot(v, v)) for _, v in rows])
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(signs)):
            places, values = rows[i]
            gradient = signs[i] * (np.dot(weights[places], values) + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[places] += step * values
                weights[-1] += step
                alpha[i] = new
    return weights


def fit_logistic(margins: np.ndarray, positive: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps."""
    x, beta = np.stack([margins, np.ones_like(margins)], 1), np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weight * (p - positive)) + 1e-3 * beta
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def some_rows(id_col: Column, share: float | Column, salt: int) -> Column:
    """True for about this share of the ids; the same ids each time, other ones for each salt."""
    return F.pmod(F.xxhash64(id_col, F.lit(salt)), F.lit(1 << 40)) < share * F.lit(1 << 40)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = LABELLED_ROWS) -> DataFrame:
    """(id, text, label) of the documents that ``labels`` (id, label) names, or of about ``most`` of them where there are more.

    The ids of the labels, a few MB at most, go to every task, so no text is shuffled.
    """
    chosen = labels.where(some_rows(F.col("id"), min(1.0, most / max(1, labels.count())), 23))
    return docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("own_id") == F.col("id")).select("id", "text", "label")


def drawn(id_col: Column, label: Column, counts: dict, most: int) -> Column:
    """True for about ``most`` rows, shared evenly between the labels; the same rows each time."""
    each = most / max(1, len(counts))
    if not counts:
        return F.lit(False)
    shares = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, each / n)))])
    return some_rows(id_col, F.element_at(shares, label), 17)


def label_counts(rows: DataFrame, label: str) -> dict:
    """Number of rows per label that is not NULL; labels are few."""
    return {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(label).toLocalIterator()}
