"""Near duplicates by SimHash fingerprints, joined through binary tries.

A fingerprint holds, for every bit, whether most hashes of the text's word
shingles have it set; texts that share most shingles differ in few bits.  To find
all fingerprints within a few bits of each other, a binary trie over them is
joined with itself: pairs of nodes are descended together, every step into
different children spends one bit of the budget, and pairs that have spent more
are dropped with all that lies below them.

The trie is spread over tasks by its first 16 levels.  Two fingerprints that
differ in at most three bits agree in at least one of their four 16-bit blocks, so
each fingerprint is entered four times, turned so that another block comes first,
and only nodes with equal first blocks need to be joined.  Where very many
fingerprints share a block value, the same is done once more with the other 48 bits,
in four parts of 12, so in large tables the nodes lie 28 levels deep.  What is
crowded even there, a mass of nearly equal fingerprints, is divided into tiles, each
holding two parts of it.  Tasks return one link per fingerprint, never all pairs of a
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ashfall.llm.common import read_documents
from ashfall.operators.components import connected_components
from ashfall.operators.materialize import materialized

BLOCK = 16
REST = 64 - BLOCK
TURNS = 64 // BLOCK
SEED = 42
# Shingles turned into bits at a time, and node pairs descended at a time.
CHUNK = 1 << 16
FRONTIER = 1 << 20


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a whole text, as a signed 64-bit number.

    A-Z are lower-cased, and words are parted by ASCII white space.  A text with
    fewer words than a shingle has one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle - 1:]) if len(found) >= shingle else [(0, len(line) + 1)]
    spans = list(spans)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(spans), CHUNK):
        hashes = np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in spans[k:k + CHUNK]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype=np.int64)
    return simhashes(text)


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of ``i`` and ``j``; a label is the group's first member."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def trie_self_join(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first code it is linked to, directly or through others.

    ``codes`` (unsigned, distinct and sorted within a group) are the leaves of one
    trie per group; ``groups`` holds the bounds of the groups.  A node is a range
    of leaves.  Codes of a group must agree in their first ``BLOCK`` bits.
    """
    labels = np.arange(len(codes))
    ones: dict[int, np.ndarray] = {}

    def middle(bit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the leaves with this bit set begin."""
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        return high - (ones[bit][high] - ones[bit][low])

    low, high = groups[:-1], groups[1:]
    stack = [(63 - BLOCK, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, spent = pairs
        own = a == b
        pairs = pairs[:, (a < a_end) & (b < b_end) & (spent <= max_bits) & ~(own & (a_end - a < 2))]
        a, a_end, b, b_end, spent = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves], b[leaves]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= max_bits
        _merge(labels, i[near], j[near])
        pairs = pairs[:, ~leaves]
        if bit < 0 or not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, spent = pairs
        a_mid, b_mid = middle(bit, a, a_end), middle(bit, b, b_end)
        other = a != b
        stack.append((bit - 1, np.concatenate([
            np.stack([a, a_mid, b, b_mid, spent]),
            np.stack([a_mid, a_end, b_mid, b_end, spent]),
            np.stack([a, a_mid, b_mid, b_end, spent + 1]),
            np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, other],
        ], axis=1)))
    return labels


def turned(code: Column, width: int, by: int) -> Column:
    """``code`` with its last ``width`` bits moved ``by`` places to the left, in a circle."""
    if not by:
        return code
    mask = -1 if width == 64 else (1 << width) - 1
    low = code.bitwiseAND(F.lit(mask))
    return (code.bitwiseAND(F.lit(~mask)).bitwiseOR(F.shiftleft(low, by).bitwiseAND(F.lit(mask)))
            .bitwiseOR(F.shiftrightunsigned(low, width - by)))


def enter(codes: DataFrame, node_rows: int) -> DataFrame:
    """The codes at every trie node where they are to be joined: ``original``, the
    turned ``code``, and ``turn``, ``inner`` and ``node``, which name the node.

    A node holds the codes with one value of a block.  One with more than
    ``node_rows`` codes is replaced by the nodes below it that also agree in one of
    the four parts of the other bits.
    """
    turns = F.explode(F.array(*[
        F.struct(F.lit(t).alias("turn"), turned(F.col("original"), 64, BLOCK * t).alias("code"))
        for t in range(TURNS)]))
    blocks = (codes.select("original", turns.alias("_e")).select("original", "_e.*")
              .withColumn("block", F.shiftright("code", REST)))
    # At most 4 x 65,536 block values.
    full = (blocks.groupBy("turn", "block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > node_rows)
            .select("turn", "block", F.lit(True).alias("full")))
    part = REST // TURNS
    below = F.array(*[
        F.struct(F.lit(t).alias("inner"), turned(F.col("code"), REST, part * t).alias("code"),
                 F.shiftright(turned(F.col("code"), REST, part * t), REST - part).alias("node"))
        for t in range(TURNS)])
    itself = F.array(F.struct(F.lit(0).alias("inner"), F.col("code"), F.shiftleft("block", part).alias("node")))
    return (blocks.join(F.broadcast(full), ["turn", "block"], "left")
            .select("original", "turn", F.explode(F.when(F.col("full"), below).otherwise(itself)).alias("_e"))
            .select("original", "turn", "_e.*"))


def near_links(codes: DataFrame, code: str, max_bits: int = 3, tile_rows: int = 8192) -> DataFrame:
    """Links (u, v) that connect every two distinct codes within ``max_bits`` bits.

    Two codes are joined by a chain of links exactly when a chain of near codes
    joins them.
    """
    if not 0 <= max_bits < TURNS:
        raise ValueError(f"max_bits must be below {TURNS}")
    entered = enter(codes.select(F.col(code).alias("original")), tile_rows)
    node = ["turn", "inner", "node"]
    crowded = (entered.groupBy(*node).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile_rows)
               .select(*node, F.ceil(2 * F.col("n") / tile_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("code"), parts)
    tiles = F.explode(F.transform(F.sequence(F.lit(0), parts - 1),
                                  lambda other: F.least(part, other) * parts + F.greatest(part, other)))
    group = [*node, "tile"]
    tiled = entered.join(crowded, node, "left").select("original", "code", *node, tiles.alias("tile"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for rows in batches:
            waiting.append(rows)
            if sum(map(len, waiting)) < CHUNK:
                continue
            rows = pd.concat(waiting)
            key = rows[group].to_numpy()
            last = int((key == key[-1]).all(axis=1).argmax())  # the last group may go on
            waiting = [rows.iloc[last:]]
            if last:
                yield links(rows.iloc[:last])
        if waiting:
            yield links(pd.concat(waiting))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["code"].to_numpy().view(np.uint64)
        key = rows[group].to_numpy()
        bounds = np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, [len(rows)]))
        # Within a node all codes have the same sign, so they are sorted as unsigned numbers too.
        labels = trie_self_join(own, bounds, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(own)))
        original = rows["original"].to_numpy()
        return pd.DataFrame({"u": original[linked], "v": original[labels[linked]]})

    return tiled.repartition(*group).sortWithinPartitions(*group, "code").mapInPandas(join, "u long, v long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is named by the smallest id that can be reached over links of at
    most ``max_bits`` differing bits, the document's own included.  Texts without
    words, NULL ones too, all have fingerprint 0.  Repeated rows stay.
    """
    marked = materialized(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("code")))
    first = materialized(marked.groupBy("code").agg(F.min("doc_id").alias("first")))
    links = near_links(first.select("code"), "code", max_bits)
    classes = materialized(connected_components(first, links, "code", "u", "v", component="root"))
    lowest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    members = classes.join(lowest, "root").select("code", "component_id")
    return marked.join(members, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def simhash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_documents(spark, folder))
