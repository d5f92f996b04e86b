"""Exact Jaccard similarity join of documents on their word shingles, with PartEnum signatures.

Sets of nearly equal size differ in a bounded number of shingles when they are
similar enough. The shingle domain is cut into more parts than that, so two
similar sets agree on a whole part, and one signature per part finds them
(Arasu, Ganti, Kaushik, "Efficient Exact Set-Similarity Joins"). Sets that
share a signature are then compared in full. Where many share one, a first
pass links most of them through few comparisons. Similar sets share several
signatures, so only sets with that many crowded ones can lack a link; a second
pass finds all links between those by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.frames import bit_table, is_marked, same, stored
from brewline.llm.text import LOWER, SPACED, column_bytes, find_words, in_parts, mix, run_codes, runs_inside
from brewline.operators.components import connected_components

SHINGLE_WORDS = 5
#: Two sets are similar when 100 times their intersection is at least this many times their union.
PERCENT = 80
#: Ranges of the shingle domain whose least shingles make up a sketch of a set.
RANGES = 128


def size_bands(largest: int, percent: int = PERCENT) -> np.ndarray:
    """Largest set size of each band; similar sets lie in one band or in two that follow each other."""
    tops = [0]
    while tops[-1] <= largest:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array([*tops[1:], (tops[-1] + 1) * 100 // percent])


def difference_bound(top: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Most shingles in which two similar sets of at most ``top`` shingles each differ."""
    return 2 * top * (100 - percent) // (100 + percent)


def parts_of(bound: np.ndarray) -> np.ndarray:
    """Parts of the domain: one more than may differ, and some more since parts may be empty."""
    return bound + 1 + (bound + 7) // 8


def shingle_sets(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle) of each distinct shingle, sorted, and the set size per text.

    Words are runs without white space, A-Z in lower case; a text with fewer words than a shingle is one shingle.
    """
    words = find_words(column_bytes(batch.column(at)), SPACED, LOWER)
    count = np.diff(words.first)
    row, start = runs_inside(words.first, SHINGLE_WORDS)
    code = run_codes(words.code, SHINGLE_WORDS)[start]
    few = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = np.array([mix(run_codes(words.code[words.first[i] : words.first[i + 1]], int(count[i])) + np.uint64(count[i]))[0] for i in few], np.uint64)
    row, code = np.concatenate((row, few)), np.concatenate((code, whole))
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new], np.bincount(row[new], minlength=len(count))


def set_prints(row: np.ndarray, code: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One fingerprint per set; equal sets have equal ones."""
    starts = np.cumsum(size) - size
    total = np.zeros(len(size), np.uint64)
    if len(code):
        total[size > 0] = np.add.reduceat(mix(code + np.uint64(1)), starts[size > 0])
    return mix(total + size.astype(np.uint64)).view(np.int64)


def sketches(row: np.ndarray, code: np.ndarray, texts: int) -> np.ndarray:
    """64 bytes per set: four bits of its least shingle in each range of the domain."""
    place = row * RANGES + (code >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else np.zeros(0, np.int64)
    out = np.zeros(texts * RANGES, np.uint8)
    out[place[first]] = 1 + (code[first] % np.uint64(15)).astype(np.uint8)
    return out[::2] << 4 | out[1::2]


def _occupied(row: np.ndarray, code: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shingle of each part that is not empty, and the part of every shingle, given the number of parts for each text."""
    part = ((code >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)  # rises with the code, so a part's shingles stand together
    if not len(row):
        return np.zeros(0, np.int64), part
    return np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])))), part


def signatures(row: np.ndarray, code: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) pairs: similar sets share at least one.

    A set takes part in the search of its own band and of the next one; the
    last bit of a signature tells which. Parts that are empty in a set have no
    signature, unless the set has so many of them that its agreement with
    another set could lie in empty parts only.
    """
    tops = size_bands(int(size.max(initial=0)))
    bound, texts, found = difference_bound(tops), [], []
    for ahead in (0, 1):
        search = np.searchsorted(tops, size) + ahead
        every, odd = parts_of(bound)[search], (search & 1).astype(np.uint64)
        begin, part = _occupied(row, code, every)
        if len(begin):
            text = row[begin]
            total = np.add.reduceat(mix(code), begin)
            texts.append(text)
            found.append(mix(total ^ mix(search[text].astype(np.uint64) << np.uint64(32) | part[begin])) >> np.uint64(1) << np.uint64(1) | odd[text])
        used = np.bincount(row[begin], minlength=len(size))
        for i in np.flatnonzero((size > 0) & (used <= bound[search])):
            present = part[begin[row[begin] == i]]
            empty = np.setdiff1d(np.arange(every[i], dtype=np.uint64), present)
            texts.append(np.full(len(empty), i))
            found.append(mix(mix(np.uint64(search[i]) << np.uint64(32) | empty) + np.uint64(1)) >> np.uint64(1) << np.uint64(1) | odd[i])
    return (np.concatenate(texts), np.concatenate(found)) if texts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def shared_signatures(row: np.ndarray, code: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Fewest signatures that a set shares with any similar one: per text, in the search of the even and of the odd band.

    Each part in which two sets differ takes one shingle that only one of them has.
    """
    tops = size_bands(int(size.max(initial=0)))
    least, each = np.ones((len(size), 2), np.int64), np.arange(len(size))
    for ahead in (0, 1):
        search = np.searchsorted(tops, size) + ahead
        used = np.bincount(row[_occupied(row, code, parts_of(difference_bound(tops))[search])[0]], minlength=len(size))
        differ = (size + np.minimum(tops[search], size * 100 // PERCENT)) * (100 - PERCENT) // (100 + PERCENT)
        least[each, search & 1] = np.maximum(1, used - differ)
    return least


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        row, code, size = shingle_sets(batch, 1)
        sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(RANGES // 2), len(size), [None, pa.py_buffer(sketches(row, code, len(size)))]).cast(pa.binary())
        even, odd = shared_signatures(row, code, size).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size), pa.array(set_prints(row, code, size)), sketch, pa.array(even), pa.array(odd)],
            names=["id", "size", "print", "sketch", "even", "odd"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        row, code, size = shingle_sets(batch, 0)
        text, signature = signatures(row, code, size)
        yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(set_prints(row, code, size)[text])], names=["signature", "print"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets with one signature, from rows in order: each set with the first one and with the one before it.

    Pairs from the third set on carry the signature. They name all of its sets,
    some of which have not met each other if there are more than three.
    """
    last = head = before = None
    for batch in batches:
        signature, code = (batch.column(k).to_numpy() for k in (0, 1))
        if last is not None:
            signature, code = np.concatenate(([last], signature)), np.concatenate(([before], code))
        if not len(code):
            continue
        new = np.concatenate(([True], signature[1:] != signature[:-1]))
        begin = np.flatnonzero(new)
        first = code[begin][np.cumsum(new) - 1]
        if last is not None:
            first[signature == last] = head
        other = np.flatnonzero(~new & (np.concatenate(([code[0]], code[:-1])) != code))
        third = code[other - 1] != first[other]
        again = other[third]
        a, b = np.concatenate((first[other], code[again - 1])), np.concatenate((code[other], code[again]))
        alone = np.concatenate((~third, np.zeros(len(again), bool)))
        last, head, before = signature[-1], first[-1], code[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(signature[np.concatenate((other, again))], mask=alone)], names=["a", "b", "signature"])


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sketches differ too much for similar sets.

    A shingle that one set lacks changes one range at most, so similar sets
    cannot differ in more ranges than in shingles. Large sets may differ in
    more shingles than there are ranges; in each range they then differ with a
    chance of a fifth at most, and in half of all with one below 1e-13.
    """
    for batch in batches:
        left, right = (column_bytes(batch.column(k)).data.reshape(-1, RANGES // 2) for k in (4, 5))
        apart = left ^ right
        ranges = ((apart & 15) > 0).sum(1) + ((apart >> 4) > 0).sum(1)
        sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        keep = ranges <= np.minimum(sizes * (100 - PERCENT) // (100 + PERCENT), RANGES // 2)
        yield pa.RecordBatch.from_arrays(batch.columns[:4], names=["a", "b", "size_a", "size_b"]).filter(pa.array(keep))


def _sets(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of the sets that are marked in the table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            row, code, size = shingle_sets(batch, 0)
            prints = set_prints(row, code, size)
            marked = is_marked(table.value, prints.view(np.uint64)).astype(bool)
            offsets = np.concatenate(([0], np.cumsum(size[marked])))
            shingles = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(code[marked[row]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[marked]), shingles], names=["print", "shingles"])

    return read


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs with their sizes, without those whose sizes or sketches rule out that they are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("print").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    alike = pairs.where(100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b"))
    return alike.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(_promising, "a long, b long, size_a long, size_b long")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar by the shingles of both sets."""
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("print").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("print").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * both >= PERCENT * (F.col("size_a") + F.col("size_b") - both)).select("a", "b")
    )


def _read_sets(texts: DataFrame, prints: DataFrame) -> DataFrame:
    """The shingles of each set in ``prints``, and of few others."""
    places = prints.select(F.shiftrightunsigned("print", 38).alias("place"))
    table = texts.sparkSession.sparkContext.broadcast(bit_table(places))
    return texts.mapInArrow(_sets(table), "print long, shingles array<long>").dropDuplicates(["print"])


def _groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(print, size, component) of each set."""
    reached = connected_components(links).withColumnRenamed("id", "print")
    return classes.select("print", "size").join(reached, "print", "left").select("print", "size", F.coalesce("component", "print").alias("component"))


def _links_between(texts: DataFrame, classes: DataFrame, opened: DataFrame) -> DataFrame:
    """All pairs of similar sets in different components of ``opened``.

    Only shingles that occur in several components can be common to such a
    pair. With the others first and then the rarest, the first common shingle
    of two similar sets stands so early in both that enough may follow it.
    Sets are told apart by size and place of a shingle before any two of them
    meet, so a passage that many share brings no pairs by itself.
    """
    sets = stored(_read_sets(texts, opened).join(opened, "print"), "open_sets")
    each = sets.select("print", "size", "component", F.explode("shingles").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    listed = each.join(spread.select("shingle", "uses"), "shingle").groupBy("print", "size", "component").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle")))["shingle"].alias("shingles"))
    listed = stored(listed.where(100 * F.size("shingles") >= PERCENT * F.col("size")), "spread_shingles")

    early = listed.select("print", "size", "component", (F.col("size") - F.size("shingles")).alias("others"), F.posexplode("shingles").alias("at", "shingle"))
    early = early.withColumn("left", F.col("size") - F.col("others") - F.col("at")).where(100 * F.col("left") >= PERCENT * F.col("size"))
    early = stored(early.select("shingle", "size", "left", "component", "print"), "early_shingles")
    kinds = early.groupBy("shingle", "size", "left").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    one, two = (kinds.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in kinds.columns[1:])) for side in ("a", "b"))
    most = F.least("left_a", "left_b")
    meeting = one.join(two, "shingle").where(
        (F.struct("size_a", "left_a") <= F.struct("size_b", "left_b")) & (F.least("low_a", "low_b") < F.greatest("high_a", "high_b"))
        & (100 * most >= PERCENT * (F.col("size_a") + F.col("size_b") - most))).select("shingle", "size_a", "left_a", "size_b", "left_b")
    for side in ("a", "b"):
        members = early.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "left", "component")), F.col("print").alias(side))
        meeting = meeting.join(members, ["shingle", f"size_{side}", f"left_{side}"])
    pairs = meeting.where("component_a != component_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return _similar(stored(_likely(pairs, classes), "open_candidates"), listed)


def _unsettled(met: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` that may lack a link: all signatures they are sure to share with a similar set may be crowded.

    A signature is crowded if more than three sets in several components have it.
    """
    pairs = met.where("signature IS NOT NULL")
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("print").alias(side), F.col("component").alias(f"in_{side}")), side)
    pairs = stored(pairs, "crowded_pairs")
    crowded = pairs.groupBy("signature").agg(F.count("*").alias("pairs"), F.min(F.least("in_a", "in_b")).alias("low"), F.max(F.greatest("in_a", "in_b")).alias("high"))
    holders = pairs.join(crowded.where("pairs > 2 AND low < high"), "signature", "left_semi").select("signature", F.explode(F.array("a", "b")).alias("print")).distinct()
    odd = F.col("signature").bitwiseAND(1) == 1
    held = holders.groupBy("print").agg(F.count_if(~odd).alias("even_held"), F.count_if(odd).alias("odd_held"))
    return groups.join(held.join(classes, "print").where("even_held >= even OR odd_held >= odd").select("print"), "print", "left_semi")


def similar_groups(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """(print, component) of each set: the sets it can reach through similar ones have the same component.

    Many sets may share a signature. There each is compared with the first and
    with its neighbour. Sets that may lack a link after that are searched for
    all similar pairs between their components.
    """
    signed = texts.mapInArrow(_sign, "signature long, print long").repartition("signature").sortWithinPartitions("signature", "print")
    met = stored(signed.mapInArrow(_meet, "a long, b long, signature long"), "signature_pairs")
    pairs = stored(_likely(met.select("a", "b").distinct(), classes), "similar_candidates")
    sets = stored(_read_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("print"))), "candidate_sets")
    groups = stored(_groups(classes, _similar(pairs, sets)), "similar_groups")

    opened = stored(_unsettled(met, classes, groups).select("print", "size", "component"), "open_sets_of_groups")
    links = _links_between(texts, classes, opened)
    for side in ("a", "b"):
        links = links.join(opened.select(F.col("print").alias(side), F.col("component").alias(f"in_{side}")), side)
    joined = connected_components(links.select(F.col("in_a").alias("a"), F.col("in_b").alias("b"))).select(F.col("id").alias("component"), F.col("component").alias("whole"))
    return groups.join(joined, "component", "left").select("print", F.coalesce("whole", "component").alias("component"))


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_shingles and component_id, the least id it can reach through similar documents, itself included.

    NULL and empty texts have no shingles and stand alone. Documents with
    equal sets are similar; rows that repeat an id are each reported. An empty
    table gives an empty result. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    measured = stored(docs.select(F.col(id_col).alias("id"), text).mapInArrow(_measure, f"id {id_type}, size long, print long, sketch binary, even long, odd long"), "shingle_sets")
    classes = measured.where("size > 0").groupBy("print").agg(F.min("id").alias("least"), F.first("size").alias("size"), *(F.first(c).alias(c) for c in ("sketch", "even", "odd")))
    group = classes.select("print", "least").join(similar_groups(docs.select(text), classes), "print")
    least = group.groupBy("component").agg(F.min("least").alias("component_id"))
    named = group.join(least, "component").select(F.col("print").alias("p"), "component_id")
    return measured.join(named, (F.col("print") == F.col("p")) & (F.col("size") > 0), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of similar ones, that with the least id, with all its columns."""
    kept = find_similar(docs, id_col, text_col).where(same(F.col(id_col), F.col("component_id"))).select(F.col(id_col).alias("kept_id"))
    rows = docs.select(F.struct("*").alias("row")).join(kept, same(F.col(f"row.{id_col}"), F.col("kept_id")), "left_semi")
    return rows.select("row.*")
