"""Mixing sources to target weights by systematic sampling.

Each source gets a target volume in words. A document's expected number of
copies is its source's target over its source's size; walking through the
source, the expected copies add up, a random offset is added once, and a copy
is taken whenever the sum passes a whole number. So every source comes within
about one document of its target, and no document is taken more often than
its expected copies rounded up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.frames import same, stored, word_count

#: Documents that are ordered together; a source is walked in parts of about this many.
PART_ROWS = 100_000


def source_targets(sized: DataFrame, weights: Sequence[float], volume: float, most: float) -> DataFrame:
    """Per source: its size in words and its target.

    Sources in code point order, NULL last, take the weights in turn. Together
    they get ``volume`` times all words; a target stops at ``most`` times its
    source's size and the rest is shared again by weight. That sharing ends at
    one level per unit of weight, found here by walking the sources in the
    order in which they fill up. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns({"weight": weight, "total": F.sum("source_size").over(Window.partitionBy())})
        .withColumns({"limit": most * F.col("source_size"), "full_at": most * F.col("source_size") / F.col("weight")})
        .withColumns({
            "spent": F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "open": F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        })
        .withColumn("level", (volume * F.col("total") - F.col("spent")) / F.col("open"))
    )
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return rows.select(
        "source", "source_size",
        F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"),
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, most: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns id, source, size, source_size, target, copies (whole) and taken
    (copies times size). The same input and seed give the same plan.

    A source is walked from large to small documents, so that a copy more of
    one is evened out by a copy less of the next; it is walked in parts, whose
    starting ranks come from their row counts, so no task orders a whole source.

    NULL text has size 0; documents without a source form a source of their
    own; an id that repeats counts once, with its largest row; an empty table
    gives an empty plan. Other columns are ignored.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.struct(word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("source")).alias("row"))
        .groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"),
        "mix_sizes",
    )
    parts = sized.count() // PART_ROWS + 1
    placed = sized.withColumns({
        "band": F.floor(4 * F.log2(F.col("size") + 1)),
        "part": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)),
    })
    starts = (
        placed.groupBy("source", "band", "part").agg(F.count("*").alias("rows"))
        .withColumn("before", F.coalesce(
            F.sum("rows").over(Window.partitionBy("source").orderBy(F.desc("band"), "part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(F.col("source").alias("s"), F.col("band").alias("b"), F.col("part").alias("p"), "before")
    )
    targets = source_targets(sized, weights, volume, most).withColumnRenamed("source", "t")
    in_part = Window.partitionBy("source", "band", "part").orderBy(F.desc("size"), F.xxhash64("id", F.lit(seed)), "id")
    ranked = (
        placed.withColumn("rank", F.row_number().over(in_part))
        .join(starts, same(F.col("source"), F.col("s")) & (F.col("band") == F.col("b")) & (F.col("part") == F.col("p")))
        .join(targets, same(F.col("source"), F.col("t")))
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rank") * each + offset) - F.floor((F.col("rank") - 1) * each + offset)
    return ranked.withColumn("copies", F.least(copies, F.ceil(each))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` takes it, with all its columns and ``copy`` from 1.

    Every row of a repeated id follows the decision on that id; a column named ``copy`` is replaced.
    """
    plan = plan_mix(docs, id_col=id_col, **options).select(F.col(id_col).alias("planned_id"), "copies").where("copies > 0")
    rows = docs.select(F.struct("*").alias("row")).join(plan, same(F.col(f"row.{id_col}"), F.col("planned_id")))
    copied = rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return copied.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"], "copy")
