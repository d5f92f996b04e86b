"""Near copies by fingerprint, against comparing all pairs of made-up texts."""

import random
import re

import pytest
import xxhash

from brewline.llm import simhash

SCHEMA = "doc_id long, text string, id string, print int"


def _texts():
    rnd = random.Random(8)
    long = [" ".join(f"{rnd.choice(['Amber', 'brook', 'çedar'])}{rnd.randint(0, 60)}" for _ in range(150)) for _ in range(25)]
    near = [" ".join(w if i % 75 != k else "other" for i, w in enumerate(long[0].split())) for k in range(40)]
    return [*long, *near, long[1].upper(), long[1].replace(" ", "\t\n"), None, "", " \n", "one", "one two three", "one two three", "x " * 40_000]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 2])
def test_near_copies_match_all_pairs(spark, crowd):
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.find_near_copies(docs, crowd=crowd).collect()}
    assert got == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}
    assert len(set(label)) < len(texts) - 20


def test_links_of_crowded_entries_connect_what_differs_in_four_bits(spark):
    rnd = random.Random(3)
    centre = rnd.getrandbits(63)
    near = {centre ^ sum(1 << b for b in rnd.sample(range(60), k)) for k in (0, 1, 2, 2, 2)}
    far = centre ^ 0b11111 << 20
    prints = spark.createDataFrame([(p,) for p in {*near, far}], "print long")
    for crowd in (1, 1000):
        linked = {x for r in simhash.links(prints, crowd).collect() for x in r}
        assert near <= linked
        assert (far in linked) == any((far ^ p).bit_count() <= 4 for p in near)


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "", 0), (7, "a b c d e", "", 0), (7, "a b c d e", "", 0), (9, None, "", 0)], SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.find_near_copies(docs).collect()) == [(0, 7), (7, 7), (7, 7), (9, 9)]
    assert simhash.find_near_copies(docs.limit(0)).count() == 0
