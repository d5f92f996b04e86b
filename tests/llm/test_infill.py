"""Fill-in-the-middle examples of made-up texts: cut at the right characters, and rebuilt exactly."""

import hashlib
import random

import numpy as np

from brewline.llm import infill


def _texts():
    rnd = random.Random(6)
    part = "".join(rnd.choice("abc é…𝄞\n") for _ in range(3000))
    return [*[part[k : k + rnd.randint(1, 2500)] for k in range(150)], None, "", "x", "𝄞", "a <P> b", part[:700] + "<S>" + part, "<M", part * 40, "a" * 50_000, "<" * 9]


def test_examples_match_slicing_and_are_rebuilt(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, output string, n int")
    got = {r.doc_id: r for r in infill.fill_in_middle(docs).withColumn("whole", infill.restored()).collect()}
    forms = set()
    for i, t in enumerate(texts):
        t = t or ""
        h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(t) + 1), h[1] % (len(t) + 1)))
        if not t or any(m in t for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", None, None, t)
        elif h[3] % 100 < 20:
            expected = ("spm", a, b - a, f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}")
        else:
            expected = ("psm", a, b - a, f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}")
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.whole) == (len(t), *expected, t), i
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_markers_across_chunks_are_seen_and_the_cache_stays_small():
    text = ("é" * 300 + "<S>" + "y" * 300).encode()
    at = text.index(b"<S>")
    for cut in range(at - 1, at + 5):
        cache = infill.ChunkCache(most=400)
        assert infill.ChunkedText(text, [cut, len(text)], cache).marked
        assert len(cache.known) == 1 + (cut <= 400)
    clean = text.replace(b"<S>", b"<S ")
    chunked = infill.ChunkedText(clean, [*range(7, len(clean), 7), len(clean)], infill.ChunkCache())
    characters = clean.decode()
    assert not chunked.marked and chunked.n == len(characters)
    assert [chunked.byte_of(k) for k in range(0, 604, 50)] == [len(characters[:k].encode()) for k in range(0, 604, 50)]


def test_shared_passages_give_shared_chunks():
    rnd = np.random.default_rng(2)
    passage, one, two = (rnd.integers(97, 123, n, np.uint8) for n in (20_000, 500, 777))
    chunks = []
    for start in (one, two):
        data = np.concatenate((start, passage))
        ends = infill.chunk_ends(infill.chunk_places(data), 0, len(data))
        chunks.append({data[a:b].tobytes() for a, b in zip([0, *ends], ends)})
        assert max(np.diff([0, *ends])) <= infill.LONGEST and ends[-1] == len(data)
    assert len(chunks[0] & chunks[1]) > 0.7 * len(chunks[0])


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    assert infill.fill_in_middle(docs).where("doc_id IS NULL").count() == 2
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
