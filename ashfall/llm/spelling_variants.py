"""Grouping words with their likely correct spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Near words are found in a trie over letter counts: below the word's length,
every level holds how often the next group of letters occurs in it.  One edit takes at
most one letter from one group and adds at most one to another, so the search for a
word may once follow a branch with one letter less and once one with a letter more.
The words in the leaves it reaches are compared letter by letter.

The upper levels of the trie divide the words among Spark's tasks, and every word is
sent to those branches that it can reach.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashfall.operators.materialize import materialized

LETTERS = re.compile("[a-zÀ-ÿ]+")
# Letters with a level of their own, the most frequent first; all others share further levels by code point.
OWN_LEVEL = "enirtasdhluocgmbfwkzpvyjxq"
SHARED_LEVELS = 8
LEVELS = len(OWN_LEVEL) + SHARED_LEVELS
# Levels that divide the words among tasks, with counts beyond this one taken together.
UPPER_LEVELS, MOST = 6, 15

# States of a search, and the steps each allows: by how much the count may differ, and the state after that.
# Of two words of equal length, the one with more letters on the first level where they differ finds the other.
HOME, EQUAL, ONE_LESS, SPENT, SHORTER = range(-1, 4)
STEPS = {EQUAL: [(0, EQUAL), (-1, ONE_LESS)], ONE_LESS: [(0, ONE_LESS), (1, SPENT)], SPENT: [(0, SPENT)],
         SHORTER: [(0, SHORTER), (-1, SPENT)]}
# Words held in memory per task, distinct words before a task hands on its counts, and searches carried on at once.
TASK_WORDS, COUNTED_WORDS, SEARCHES = 100_000, 500_000, 1 << 18


def count_words(docs: DataFrame, text: str = "text", letters: int = 6, occurrences: int = 5) -> DataFrame:
    """Words of at least ``letters`` letters that occur ``occurrences`` times or more in all texts, as (word, n).

    A word is an unbroken run of the letters A-Z and U+00C0 to U+00FF, with A-Z in lower
    case.  A NULL text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for rows in batches:
            for lowered in pc.ascii_lower(pc.fill_null(rows.column(0), "")):
                found.update(LETTERS.findall(lowered.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        long = [(w, n) for w, n in found.items() if len(w) >= letters]
        return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in long], pa.string()),
                                           "n": pa.array([n for _, n in long], pa.int64())})

    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each level every word has."""
    level = np.arange(0x110000) % SHARED_LEVELS + len(OWN_LEVEL)
    level[[ord(c) for c in OWN_LEVEL]] = range(len(OWN_LEVEL))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(word * LEVELS + level[letters], minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def branches(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The branches below the upper levels that each word lies in or can reach, as (word, branch, state)."""
    counts = letter_counts(words)
    every, sizes = np.arange(len(words)), counts.sum(axis=1)
    word = np.tile(every, 3)
    branch = np.concatenate((sizes, sizes, sizes - 1))
    state = np.repeat([HOME, EQUAL, SHORTER], len(words))
    for level in range(UPPER_LEVELS):
        parts = []
        for now, steps in {HOME: [(0, HOME)], **STEPS}.items():
            here = state == now
            for change, then in steps:
                wanted = counts[word[here], level] + change
                key = branch[here] * (MOST + 1) + np.minimum(wanted, MOST)
                parts.append([x[wanted >= 0] for x in (word[here], key, np.full(len(key), then))])
        word, branch, state = map(np.concatenate, zip(*parts))
    return word, branch, state


class Trie:
    """Words arranged by branch and then by their letter counts on the lower levels."""

    def __init__(self, words: list[str], n: np.ndarray, branch: np.ndarray):
        counts = letter_counts(words)[:, UPPER_LEVELS:]
        self.width = int(counts.max()) + 2
        self.levels = []
        node = np.zeros(len(words), dtype=np.int64)
        for key in (branch, *counts.T):
            node, below = np.unique(key if key is branch else node * self.width + key, return_inverse=True)
            self.levels.append(node)
            node = below
        order = np.argsort(node, kind="stable")
        self.words, self.n = [words[i] for i in order], n[order]
        self.leaves = np.searchsorted(node[order], np.arange(len(self.levels[-1]) + 1))

    def _below(self, level: int, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.levels[level]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return at, keys[at] == key

    def near(self, words: list[str], branch: np.ndarray, state: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a searching word and a near word in the trie, by their positions.

        Searches go depth first: the latest block of branches is followed to its leaves
        before others are, which bounds what is open at a time.
        """
        counts = letter_counts(words)[:, UPPER_LEVELS:]
        node, known = self._below(0, branch)
        open_ = [(1, np.flatnonzero(known), node[known], state[known])]
        while open_:
            level, word, node, state = open_.pop()
            if len(word) > SEARCHES:
                half = len(word) // 2
                open_ += [(level, word[:half], node[:half], state[:half]), (level, word[half:], node[half:], state[half:])]
            elif level == len(self.levels):
                yield from self._verified(words, word, node, state)
            elif len(word):
                parts = []
                for now, steps in STEPS.items():
                    here = state == now
                    for change, then in steps:
                        wanted = counts[word[here], level - 1] + change
                        below, exists = self._below(level, node[here] * self.width + wanted)
                        exists &= (wanted >= 0) & (wanted < self.width)
                        parts.append([word[here][exists], below[exists], np.full(exists.sum(), then)])
                open_.append((level + 1, *map(np.concatenate, zip(*parts))))

    def _verified(self, words: list[str], word: np.ndarray, leaf: np.ndarray,
                  state: np.ndarray) -> Iterator[tuple[int, int]]:
        done = (state == EQUAL) | (state == SPENT)
        first, last = self.leaves[leaf[done]], self.leaves[leaf[done] + 1]
        for i, a, b, once in zip(word[done].tolist(), first.tolist(), last.tolist(), (state[done] == EQUAL).tolist()):
            for k in range(a, b):
                # Words with equal counts reach each other; the later one in the alphabet reports the pair.
                if one_edit_apart(words[i], self.words[k]) and not (once and words[i] < self.words[k]):
                    yield i, k


def one_edit_apart(word: str, other: str) -> bool:
    """Whether replacing one letter of ``word``, or deleting one, gives ``other``."""
    same = next((k for k, (a, b) in enumerate(zip(word, other)) if a != b), len(other))
    return len(word) > same and word[same + 1:] == other[same + (len(word) == len(other)):]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among distinct ``words`` (word, n), each pair once, as (word, n, near, near_n)."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            word, branch, state = branches(rows.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(branch, pa.int64()), pa.array(state, pa.int32()), *(rows.column(c).take(pa.array(word))
                                                                              for c in ("word", "n"))],
                names=["branch", "state", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, trie = [], None
        for rows in batches:
            first = int(np.searchsorted(rows.column("state").to_numpy(), HOME, side="right"))
            home += [rows.slice(0, first)] if first else []
            if home and first < len(rows):
                if trie is None:
                    here = pa.Table.from_batches(home)
                    trie = Trie(here["word"].to_pylist(), here["n"].to_numpy(), here["branch"].to_numpy())
                seekers = rows.slice(first)
                words = seekers.column("word").to_pylist()
                found = list(trie.near(words, *(seekers.column(c).to_numpy() for c in ("branch", "state"))))
                ours, theirs = np.array(found, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [*(seekers.column(c).take(pa.array(ours)) for c in ("word", "n")),
                     pa.array([trie.words[k] for k in theirs], pa.string()), pa.array(trie.n[theirs], pa.int64())],
                    names=["word", "n", "near", "near_n"])

    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), words.count() // TASK_WORDS + 1)
    sent = words.select("word", "n").mapInArrow(spread, "branch long, state int, word string, n long")
    return (sent.repartition(tasks, "branch").sortWithinPartitions("state")
            .mapInArrow(search, "word string, n long, near string, near_n long"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """The last word of each chain of forms of at most ``steps`` steps; every round doubles the distance covered."""
    chains = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        chains = materialized(chains, "spelling-roots")
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return chains


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with the spelling that it is probably a variant of.

    ``words`` has the columns ``word`` and ``n``, its number of occurrences; those of
    repeated words are added up, NULL words are left out, and other columns are not
    looked at.  Returns one row per word: ``word``; ``form``, its most frequent near word
    (of equally frequent ones the first in code-point order), if that occurs at least
    ``ratio`` times as often, else NULL; ``root``, the word at the end of the chain of
    forms, or the word itself; ``n``; ``n_near``, its number of near words; and
    ``form_n``, how often the form occurs.  No words give no rows.
    """
    words = materialized(words.where(F.col("word").isNotNull()).groupBy("word")
                         .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")), "spelling-words")
    pairs = materialized(near_words(words), "near-words")
    both = pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    likely = (-F.col("best.less") >= F.lit(ratio) * F.col("n")) & (-F.col("best.less") > F.col("n"))
    found = materialized(found.select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(likely, -F.col("best.less")).alias("form_n")),
        "spelling-forms")
    # Every step multiplies the number of occurrences, which limits the length of a chain.
    ends = found.agg(F.max("n").alias("most"), F.min(F.greatest("n", F.lit(1))).alias("least")).first()
    steps = int(math.log((ends["most"] or 1) / (ends["least"] or 1) + 1, ratio)) + 2
    roots = _roots(found.where(F.col("form").isNotNull()), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
