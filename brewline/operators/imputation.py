"""Brewery type imputation for listings whose type is missing.

The type predicted for a listing is the most frequent one among the training
listings of its state, the smallest of equals; a state without training
listings takes the most frequent type overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.session import checkpoint_root


def _majority(train: DataFrame, keys: list[str]) -> DataFrame:
    counts = train.groupBy(*keys, "brewery_type").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("neg"), F.col("brewery_type"))
    return counts.groupBy(*keys).agg(F.min_by("brewery_type", order).alias("pred"))


def impute_types(latest: DataFrame) -> DataFrame:
    """Predicted type per id with a missing type, and per held-out labelled id.

    ``latest`` has one standardized row per id. Labelled ids whose last
    character is '0' are held out of training and predicted as a check.
    """
    # one row per listing, read by every count below: computed once
    checkpoint_root(latest.sparkSession)
    rows = latest.select("id", "state", "brewery_type").checkpoint()
    known, held = F.col("brewery_type").isNotNull(), F.col("id").endswith("0")
    train = rows.where(known & ~held)
    overall = _majority(train, []).first()
    targets = rows.where(~known | held).join(_majority(train, ["state"]), "state", "left")
    return targets.select("id", F.coalesce("pred", F.lit(overall["pred"] if overall else None)).alias("predicted_type"), known.alias("held_out"))
