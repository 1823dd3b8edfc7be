"""Spelling variants against comparing all words with each other.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from ashfall.llm.spelling_variants import count_words, group_spellings


def apart(a, b):
    """Whether the edit distance is exactly 1."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plainly(words, ratio=5):
    out = {}
    for word, n in words.items():
        near = [w for w in words if w != word and apart(word, w)]
        form = min(near, key=lambda w: (-words[w], w), default=None)
        out[word] = [form if form and words[form] >= ratio * n else None, None, n, len(near)]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {(w, f, r, n, near, words[f] if f else None) for w, (f, r, n, near) in out.items()}


def test_equals_comparing_all_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abenoéèÿ中", k=rng.randint(1, 9))): rng.randint(1, 9) for _ in range(250)}
    for word in list(words)[:120]:
        for n in (rng.randint(1, 10), rng.randint(1, 2000)):
            k = rng.randrange(len(word))
            edited = word[:k] + rng.choice(["", rng.choice("aez"), rng.choice("aez") + word[k]]) + word[k + 1:]
            if edited:
                words.setdefault(edited, n)
    # A chain of variants, each five times as frequent as the one before.
    words |= {"chain" + "x" * k: 5 ** k for k in range(1, 10)}
    words |= {"a" * 40_000: 9, "a" * 39_999: 99, "e" * 20: 3, "e" * 21: 3}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, branch string")
    assert {tuple(r) for r in group_spellings(table.repartition(3)).collect()} == plainly(words)


def test_counts_words(spark):
    texts = ["Spelling spelling SPELLING, Études-Études études", None, "", "spelling_spelling short", "Études " * 3]
    found = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in
                   ["".join(c.lower() if c < "a" else c for c in w)])
    assert {tuple(r) for r in found.collect()} == {(w, n) for w, n in runs.items() if n >= 5 and len(w) >= 6}


def test_odd_rows(spark):
    table = spark.createDataFrame([("word", 1), ("word", 2), (None, 7), ("", 4), ("w", 20), ("words", None)],
                                  "word string, n int")
    rows = {r["word"]: r for r in group_spellings(table).collect()}
    assert set(rows) == {"word", "", "w", "words"}
    assert (rows["word"]["n"], rows[""]["form"], rows["words"]["form"]) == (3, "w", "word")
    none = spark.createDataFrame([], "word string, n long")
    assert group_spellings(none).collect() == []
    assert count_words(spark.createDataFrame([], "text string")).collect() == []
