"""Group the spellings of a word: each rare word leads to the frequent word that is one letter away.

One edit leaves one of a word's two halves whole, and half of the other one.
So each word is indexed by either half with half of the rest, since very many
words may share a half alone. It is looked up by the letters of other words that
stand at the same places, or one place on. Words that meet are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.frames import stored
from brewline.llm.text import in_parts

#: Letters of the shortest words that are grouped; fewer say too little.
SHORTEST = 7
#: A word is taken for a misspelling of one that is at least this many times as frequent.
TIMES = 10


def _find(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    run = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = Counter(run.findall((text or b"").lower().decode("utf-8", "replace")))
                rows += [(key, word, n) for word, n in words.items()]
            keys, words, uses = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.schema.field(0).type), pa.array(words, pa.string()), pa.array(uses, pa.int64())], names=["id", "word", "uses"])

    return find


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(id, word, uses): the words of at least ``shortest`` letters in each document.

    Words are runs of Latin letters up to U+00FF, with A-Z in lower case. NULL has none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(_find(shortest), f"id {id_type}, word string, uses long")


def near_words(counted: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): all pairs of words that differ by one inserted, deleted or replaced letter, from rows (word, n).

    ``a`` is the shorter word, or the first of two equally long ones.
    """
    size = F.length("word")

    def chunks(length: Column, more: int) -> Column:
        """Each half of a word of ``length`` letters with half of the rest, as they stand in ``word`` if that has ``more`` letters in between."""
        ends = [F.floor(length * k / 4).cast("int") for k in range(5)]
        left_out = zip(ends, ends[1:])
        return F.array(*[
            F.xxhash64(length, F.lit(k), F.substring("word", F.lit(1), low), F.substring("word", high + 1 + more, length))
            for k, (low, high) in enumerate(left_out)])

    halves = counted.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(chunks(size, 0)).alias("chunk"))
    grams = counted.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.concat(chunks(size, 0), chunks(size - 1, 1))).alias("gram"))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    near = halves.join(grams, (F.col("chunk") == F.col("gram")) & ordered & (F.levenshtein("a", "b", 1) == 1))
    return near.select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms end, from rows (word, form). Each round doubles the steps taken."""
    climbed, moving = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots"), True
    while moving:
        above = climbed.select(F.col("word").alias("root"), F.col("root").alias("above"))
        step = climbed.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved"))
        climbed = stored(step, "spelling_roots")
        moving = not climbed.where("moved").isEmpty()
        climbed = climbed.drop("moved")
    return climbed


def group_spellings(words: DataFrame, shortest: int = SHORTEST, least: int = 2, times: int = TIMES) -> DataFrame:
    """Per word: form, root, n, n_near and form_n, from rows (word, uses).

    ``n`` counts a word's uses; words with fewer than ``shortest`` letters or
    ``least`` uses, and NULL, are left out. ``n_near`` counts the words one
    letter away. The most frequent of them (the first in code-point order of
    equals) is the word's ``form`` if it is ``times`` times as frequent, with
    ``form_n`` uses; else both are NULL. ``root`` is where the forms of forms
    end, the word itself if it has none. An empty table gives an empty result.
    """
    used = words.groupBy("word").agg(F.sum("uses").alias("n")).where((F.length("word") >= shortest) & (F.col("n") >= least))
    counted = stored(used, "spelling_words")
    pairs = stored(near_words(counted), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    formed = stored(counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "spelling_forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
