"""Secret scans: known patterns, and formats inferred from the secrets they find.

Three patterns find assignments to secret-sounding names, access keys and long
hexadecimal strings.  Their values serve as labelled credentials for grammar
inference: a prefix tree of the values' character classes is reduced to a
probabilistic automaton by merging states of equal depth whose frequencies are
statistically compatible (Ron, Singer and Tishby, "On the Learnability and Usage of
Acyclic Probabilistic Finite Automata", 1995).  One automaton is built per kind.
Every long string outside the known matches is then scored, whole and in the parts
that ``=``, ``/`` and ``.`` make of it: the best parts are reported when a credential
format is ``min_ratio`` times more likely to produce it than characters
drawn one by one, as often as all texts hold them, are.

Texts are read once.  Training uses at most ``sample`` values per kind, those with
the lowest hash.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashfall.llm.common import read_documents
from ashfall.operators.materialize import materialized

KINDS = ("assign", "access", "hex")
INFERRED = "format"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# A run of these characters is matched whole, so short runs can be left out at once.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
LEAST_LENGTH = 12
SEPARATORS = "=/."
# Strings beyond this length are scored, but not used to learn from.
TRAIN_LENGTH = 200

_SORTS = {"0": "0123456789", "h": "abcdef", "l": "ghijklmnopqrstuvwxyz", "H": "ABCDEF", "U": "GHIJKLMNOPQRSTUVWXYZ"}
CLASSES = str.maketrans({c: kind for kind, chars in _SORTS.items() for c in chars})
SYMBOLS = "0hlHU+/_.=-"
CLASS_SIZES = {kind: len(chars) for kind, chars in _SORTS.items()}
_BYTE_CLASSES = bytes(ord(chr(b).translate(CLASSES)) if b < 128 else 0 for b in range(256))


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of every match of the three patterns, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def long_strings(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, str]]:
    """(start, string) of every long string that touches none of the spans."""
    found, k, reach = [], 0, 0
    for m in LONG_STRING.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            reach = max(reach, spans[k][2])
            k += 1
        if reach <= m.start():
            found.append((m.start(), m[0]))
    return found


def class_counts(text: str) -> list[int]:
    """How often each of ``SYMBOLS`` stands in the text's character classes."""
    classes = text.encode().translate(_BYTE_CLASSES)
    return [classes.count(s.encode()) for s in SYMBOLS]


def scan(text: Column) -> Column:
    """Known spans with their values, the long strings left to score, and counts of characters."""
    @F.pandas_udf("kinds array<int>, starts array<int>, ends array<int>, values array<string>, "
                  "at array<int>, strings array<string>, characters array<long>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = known_spans(t or "")
            rest = long_strings(t or "", spans)
            rows.append(([s[1] for s in spans], [s[0] for s in spans], [s[2] for s in spans], [s[3] for s in spans],
                         [r[0] for r in rest], [r[1] for r in rest], class_counts(t or "")))
        return pd.DataFrame(rows, columns=["kinds", "starts", "ends", "values", "at", "strings", "characters"])
    return scanned(text)


class Automaton:
    """An acyclic probabilistic automaton over character classes.

    State 0 is the start.  ``steps[state][symbol]`` is (next state, log probability
    of one character of that class); the symbol ``""`` ends a string.
    """

    def __init__(self, values: Iterable[str], alpha: float = 0.05):
        children: list[dict[str, int]] = [{}]
        counts: list[dict[str, int]] = [defaultdict(int)]
        for value in values:
            state = 0
            for symbol in value.translate(CLASSES):
                counts[state][symbol] += 1
                if symbol not in children[state]:
                    children[state][symbol] = len(children)
                    children.append({})
                    counts.append(defaultdict(int))
                state = children[state][symbol]
            counts[state][""] += 1

        spread = math.sqrt(0.5 * math.log(2 / alpha))

        def compatible(a: int, b: int) -> bool:
            """Hoeffding's bound on every frequency of two states and of those after them."""
            pairs = [(a, b)]
            while pairs:
                a, b = pairs.pop()
                n, m = sum(counts[a].values()), sum(counts[b].values())
                bound = spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                if any(abs(counts[a].get(s, 0) / n - counts[b].get(s, 0) / m) > bound
                       for s in counts[a].keys() | counts[b].keys()):
                    return False
                pairs += [(children[a][s], children[b][s]) for s in children[a].keys() & children[b].keys()]
            return True

        def merge(a: int, b: int) -> None:
            pairs = [(a, b)]
            while pairs:
                a, b = pairs.pop()
                for s, n in counts[b].items():
                    counts[a][s] += n
                for s, child in children[b].items():
                    if s in children[a]:
                        pairs.append((children[a][s], child))
                    else:
                        children[a][s] = child

        level = [0]
        while level:
            reached = sorted({(child, state, s) for state in level for s, child in children[state].items()},
                             key=lambda x: -sum(counts[x[0]].values()))
            level = []
            for child, state, s in reached:
                same = next((k for k in level if compatible(k, child)), None)
                if same is None:
                    level.append(child)
                else:
                    merge(same, child)
                    children[state][s] = same
        self.steps = {}
        waiting = [0]
        while waiting:
            state = waiting.pop()
            if state in self.steps:
                continue
            total = sum(counts[state].values())
            self.steps[state] = {s: (children[state].get(s, -1), math.log(n / total / CLASS_SIZES.get(s, 1)))
                                 for s, n in counts[state].items()}
            waiting += children[state].values()

    def parts(self, value: str, chances: dict[str, float], least: float) -> list[tuple[float, int, int]]:
        """(log ratio, start, end) of the parts of ``value`` that are at least ``least`` likelier here than by ``chances``.

        A part starts at the beginning or after a separator, and ends before one, at
        the end or before the punctuation that ends the string.
        """
        classes, found = value.translate(CLASSES), []
        breaks = [i for i, c in enumerate(value) if c in SEPARATORS]
        ends = {*breaks, len(value), len(value.rstrip("+/_.=-"))}
        for start in (0, *(i + 1 for i in breaks)):
            state, ratio = 0, 0.0
            for at in range(start, len(value) + 1):
                steps = self.steps.get(state, {})
                if at in ends and at - start >= LEAST_LENGTH and "" in steps and ratio + steps[""][1] >= least:
                    found.append((ratio + steps[""][1], start, at))
                step = steps.get(classes[at]) if at < len(value) else None
                if step is None:
                    break
                state, ratio = step[0], ratio + step[1] - chances[classes[at]]
        return found


def likely_parts(value: str, formats: list[Automaton], chances: dict[str, float], least: float) -> list[tuple[int, int]]:
    """(start, end) of the parts that look like credentials, the best of those that overlap, in order."""
    chosen: list[tuple[int, int]] = []
    for _, start, end in sorted((p for a in formats for p in a.parts(value, chances, least)),
                                key=lambda p: (-p[0], p[1], p[2])):
        if all(end <= s or e <= start for s, e in chosen):
            chosen.append((start, end))
    return sorted(chosen)


def infer_formats(scanned: DataFrame, doc_id: str, sample: int = 3000) -> tuple[list[Automaton], dict[str, float]]:
    """Automata of the known credentials, one per kind, and the log probability of
    one character of each class over all texts."""
    def lowest(values: DataFrame) -> list[str]:
        value = F.col("s")
        return [r["s"] for r in values.where(F.length(value) <= TRAIN_LENGTH)
                .orderBy(F.xxhash64("id", value), value).limit(sample).select("s").collect()]

    labelled = scanned.select(F.col(doc_id).alias("id"), F.explode(F.arrays_zip("kinds", "values")).alias("v"))
    values = [lowest(labelled.where(F.col("v.kinds") == k).select("id", F.col("v.values").alias("s")))
              for k in range(len(KINDS))]
    sums = scanned.agg(*[F.coalesce(F.sum(F.get("characters", F.lit(k))), F.lit(0)) for k in range(len(SYMBOLS))]).first()
    chances = {s: math.log((n + 1) / (sum(sums) + len(sums)) / CLASS_SIZES.get(s, 1)) for s, n in zip(SYMBOLS, sums)}
    return [Automaton(v) for v in values if v], chances


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", sample: int = 3000,
                 min_ratio: float = 1e6) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, an array of (kind, start, end).

    Positions are code points, the end exclusive, in order of start and then kind
    (assign, access, hex, format).  A NULL or empty text has none; repeated rows
    stay.  Without any known secret nothing more is inferred.
    """
    scanned = materialized(docs.select(F.col(doc_id), scan(F.col(text)).alias("s")).select(doc_id, "s.*"))
    formats, chances = infer_formats(scanned, doc_id, sample)
    least = math.log(min_ratio)

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def unusual(places: pd.Series, strings: pd.Series) -> pd.Series:
        return pd.Series([[{"start": int(at) + start, "end": int(at) + end} for at, s in zip(row, found)
                           for start, end in likely_parts(s, formats, chances, least)]
                          for row, found in zip(places, strings)], dtype=object)

    known = F.transform(
        F.arrays_zip("kinds", "starts", "ends"),
        lambda x: F.struct(x["starts"].alias("start"), x["kinds"].alias("kind"), x["ends"].alias("end")))
    inferred = F.transform("_more", lambda x: F.struct(
        x["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), x["end"].alias("end")))
    names = F.array(*[F.lit(k) for k in (*KINDS, INFERRED)])
    return scanned.withColumn("_more", unusual("at", "strings")).select(doc_id, F.transform(
        F.sort_array(F.concat(known, inferred)),
        lambda x: F.struct(F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    ).alias("found"))


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a checksum of the secrets in every document."""
    found = find_secrets(read_documents(spark, folder))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda x: x["kind"] != INFERRED)
    return found.select("doc_id", *[number(k) for k in KINDS], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
