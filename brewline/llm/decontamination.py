"""Benchmark decontamination: find the words of documents that also stand in benchmark items.

A prefix-filtered set join. An item is cut into windows of consecutive words,
a window into shorter shingles. A document can hold a window only if it holds
all its shingles, so joining on the rarest one is enough; its place in the
window says where the window would start and end in the document, and the
words there are then compared.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.frames import bit_places, bit_table, is_marked, same, stored
from brewline.llm.text import ALNUM, LOWER, column_bytes, find_words, in_parts, run_codes

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

_PLAIN = bytes(int(LOWER[b]) if ALNUM[b] else 32 for b in range(256))
_SPANS = "n_words long, spans array<struct<start:long,text:string>>"


def _item_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit table places of the shingles of items; an item shorter than a shingle is one shingle."""
    for batch in in_parts(batches):
        words = find_words(column_bytes(batch.column(0)), ALNUM, LOWER)
        found = []
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b > a:
                found.append(bit_places(run_codes(words.code[a:b], min(int(b - a), SHINGLE_WORDS))))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))], names=["place"])


def _span_finder(table, least: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of documents whose every shingle may be one of an item's and that are long enough for a window.

    ``least`` maps each shingle size in use to the fewest words of a window with such shingles.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in in_parts(batches):
            texts = column_bytes(batch.column(1))
            words = find_words(texts, ALNUM, LOWER)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for size, fewest in least.items():
                marked = is_marked(bits, run_codes(words.code, size))
                for k in range(1, size):  # a shingle ends with its document
                    cut = words.first[1:] - k
                    marked[cut[(cut >= 0) & (cut < len(marked))]] = 0
                edges = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
                begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + size - 1
                if size == 1:  # single words may run on into the next document
                    inner = words.first[1:-1]
                    inner = inner[(inner > 0) & (inner < len(marked))]
                    inner = inner[(marked[inner - 1] & marked[inner]).astype(bool)]
                    begin, end = np.union1d(begin, inner), np.union1d(end, inner)
                long = end - begin >= fewest
                for a, b in zip(begin[long], end[long]):
                    row = int(np.searchsorted(words.first, a, side="right")) - 1
                    text = texts.data[words.start[a] : words.end[b - 1]].tobytes().translate(_PLAIN)
                    spans[row].append({"start": int(a - words.first[row]), "text": b" ".join(text.split()).decode()})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string())])))],
                names=["id", "n_words", "spans"],
            )

    return find


def _words(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"))


def item_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """One row per window of an item: item, window_no, words, size (of its shingles); no row for an item without words."""
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(text_col)).alias("all")).where("size(all) > 0")
    length = F.least(F.size("all"), F.lit(WINDOW_WORDS))
    return items.select("item", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("all") - length + 1), lambda i: F.slice("all", i, length)))).select(
        "item", F.col("pos").alias("window_no"), F.col("col").alias("words"), F.least(F.size("col"), F.lit(SHINGLE_WORDS)).alias("size"))


def _shingles(words: str, size: str) -> Column:
    """Texts of the shingles of an array of words, in order."""
    return F.expr(f"transform(sequence(1, size({words}) - {size} + 1), i -> array_join(slice({words}, i, {size}), ' '))")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per document: id, n_words, n_hit (words inside an occurrence of an item's window) and items (ids of the items with such windows).

    Words are runs of digits, letters and non-ASCII characters with A-Z in
    lower case. An item with fewer words than a window is one window.

    NULL and empty texts have no words; an item without words never occurs.
    Rows that repeat a document id are each reported, with the hits found in
    all of them. An empty table on either side gives no hits. Other columns are
    ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    windows = stored(item_windows(benchmark, item_col, item_text_col), "item_windows")
    least = {r["size"]: r["fewest"] for r in windows.groupBy("size").agg(F.min(F.size("words")).alias("fewest")).collect()}
    item_texts = benchmark.select(F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(bit_table(item_texts.mapInArrow(_item_places, "place long")))
    scanned = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_span_finder(table, least), f"id {id_type}, {_SPANS}"),
        "shared_spans",
    )
    spans = scanned.select("id", F.inline("spans")).select("id", "start", F.split("text", " ").alias("span"))
    sizes = F.array(*[F.lit(k) for k in sorted(least)]) if least else F.array().cast("array<int>")
    found = (
        spans.select("*", F.explode(sizes).alias("size")).where("size(span) >= size")
        .select("*", F.posexplode(_shingles("span", "size")).alias("at", "shingle"))
        .withColumn("from", F.greatest(F.lit(0), F.col("at") - WINDOW_WORDS))
        .select("id", "start", "size", "at", "shingle", "from", F.slice("span", F.col("from") + 1, F.lit(3 * WINDOW_WORDS)).alias("around"))
    )
    counts = found.groupBy("size", "shingle").agg(F.count("*").alias("count"))
    rarest = (
        windows.select("*", F.posexplode(_shingles("words", "size")).alias("offset", "shingle"))
        .join(counts, ["size", "shingle"], "left")
        .groupBy("item", "window_no")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "size", "words")).alias("first"))
        .select("item", "first.*").where("count > 0").drop("count")
    )
    first = F.col("at") - F.col("offset")
    hits = (
        found.join(rarest, ["size", "shingle"])
        .where((first >= 0) & (F.slice("around", F.greatest(first - F.col("from"), F.lit(0)) + 1, F.size("words")) == F.col("words")))
        .select("id", (F.col("start") + first).alias("first"), (F.col("start") + first + F.size("words")).alias("end"), "item")
    )
    hits = stored(hits.distinct(), "window_hits")
    earlier = Window.partitionBy("id").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("first"), F.coalesce(F.max("end").over(earlier), F.lit(0))))
    words = hits.select("id", "first", "end").distinct().select("id", covered.alias("new")).groupBy("id").agg(F.sum("new").alias("n_hit"))
    items = hits.groupBy("id").agg(F.collect_set("item").alias("items"))
    of_doc = words.withColumnRenamed("id", "w").join(items.withColumnRenamed("id", "i"), same(F.col("w"), F.col("i"))).drop("i")
    none = F.array().cast(of_doc.schema["items"].dataType)
    return scanned.join(of_doc, same(F.col("id"), F.col("w")), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def is_contaminated() -> Column:
    """At least one word in twenty stands in a benchmark item."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = find_contamination(docs, benchmark, id_col, **columns).where(is_contaminated()).select(F.col(id_col).alias("bad_id"))
    return docs.select(F.struct("*").alias("row")).join(bad, same(F.col(f"row.{id_col}"), F.col("bad_id")), "left_anti").select("row.*")
