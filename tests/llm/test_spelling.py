"""Spelling groups of made-up words, against comparing every two words."""

import random

from brewline.llm import spelling


def _near(a, b):
    """True for one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _words():
    rnd = random.Random(9)
    words = {}
    for base in ("lanterna", "überfluss", "abababab", "zzzzzzz", "zzzzzzzzz", "observatory"):
        words[base] = rnd.randint(800, 3000)
        for _ in range(40):
            k, letter = rnd.randrange(len(base) + 1), rnd.choice("abzé")
            for word in (base[:k] + letter + base[k:], base[:k] + base[k + 1 :], base[:k] + letter + base[k + 1 :]):
                words.setdefault(word, rnd.choice([1, 2, 3, 80]))
                words.setdefault(word[1:] + letter, rnd.choice([1, 2, 2, 20]))
    return words


def test_groups_match_all_pairs(spark):
    words = _words()
    rows = [(w, 1, "clash") for w, n in words.items() for _ in range(min(n, 2))] + [(w, n - 2, "clash") for w, n in words.items() if n > 2]
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(spark.createDataFrame([*rows, (None, 5, "")], "word string, uses long, root string")).collect()}
    n = {w: k for w, k in words.items() if len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if _near(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 10 * n[w]}
    assert any(x in form for x in form.values())
    for w in n:
        root = w
        while root in form:
            root = form[root]
        assert got.pop(w) == (form.get(w), root, n[w], len(near[w]), n.get(form.get(w))), w
    assert not got


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Überall ÜBERALL lanterns, LANTERNS! short x1lanterns"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.word: r.uses for r in spelling.words_of(docs).collect()}
    assert got == {"Überall": 2, "lanterns": 3}
    assert spelling.group_spellings(spelling.words_of(docs.limit(0))).count() == 0
