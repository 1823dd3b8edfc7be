"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011)
of the document's distinct paragraphs, which are its lines and parts of long ones.
Every paragraph's digest is added to three cells, and a cell keeps the number of
digests in it and their exclusive-or.
Subtracting two sketches cancels what the versions share.  What is left is peeled:
a cell that holds a single digest gives it away, taking it out of its other cells
frees more of them, and so on until all differing digests are recovered.  When too
many paragraphs differ for the size, peeling gets stuck and is tried again with
larger sketches.

A digest has 40 bits of the paragraph's hash and 24 bits computed from those, so a
cell shows by itself whether it holds a single one.  Only non-empty cells are kept,
in order, so the work follows the number of paragraphs, not the size of the table.
Everything is built from DataFrame functions within one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.llm.common import let, read_documents, whole
from ashfall.operators.materialize import materialized

# A paragraph ends with its line, or after a sentence if the next one begins with A to E.  The text
# itself decides where it is cut, so an edit leaves all other paragraphs as they are.
PARAGRAPH_END = r"\n|(?<=[.!?])\x20(?=[A-E])"
SIZES = (96, 768, 12_288, 196_608)
CHECK_BITS = 24
PEELINGS = 40
RANGES_PER_TASK = 4
CELLS = "array<struct<cell:int,n:int,key:bigint>>"


def _digest(value: Column) -> Column:
    high = F.shiftleft(value, CHECK_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(high), 64 - CHECK_BITS))


def _single(cell: Column) -> Column:
    return (F.abs(cell["n"]) == 1) & (_digest(F.shiftrightunsigned(cell["key"], CHECK_BITS)) == cell["key"])


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; an empty text has one empty paragraph."""
    return F.array_distinct(F.transform(F.split(text, PARAGRAPH_END), lambda p: _digest(F.xxhash64(p))))


def _entries(digests: Column, size: int, sign: Column | int = 1) -> Column:
    """The three cells of every digest; each hash function has a third of the table."""
    third = size // 3
    n = F.lit(sign) if isinstance(sign, int) else sign
    return F.flatten(F.transform(digests, lambda d: F.array(*[
        F.struct((F.pmod(F.xxhash64(d, F.lit(size + k)), F.lit(third)) + k * third).cast("int").alias("cell"),
                 n.cast("int").alias("n"), d.alias("key")) for k in range(3)])))


def _combined(entries: Column) -> Column:
    """One entry per cell, without the cells that cancel out.

    Sorted entries of one cell lie side by side, so each cell is summed from its own
    slice and the work stays in proportion to the entries.
    """
    def first(ordered: Column, e: Column, i: Column) -> Column:
        return (i == 0) | (F.get(ordered, i - 1)["cell"] != e["cell"])

    def summed(group: Column) -> Column:
        return F.when(F.size(group) == 1, group[0]).otherwise(F.struct(
            group[0]["cell"].alias("cell"), F.aggregate(group, F.lit(0), lambda n, e: n + e["n"]).alias("n"),
            F.aggregate(group, F.lit(0).cast("long"), lambda k, e: k.bitwiseXOR(e["key"])).alias("key")))

    def cells(ordered: Column) -> Column:
        starts = F.array_compact(F.transform(ordered, lambda e, i: F.when(first(ordered, e, i), i)))
        return let(starts, lambda at: F.transform(at, lambda start, j: let(F.slice(
            ordered, start + 1, F.coalesce(F.get(at, j + 1), F.size(ordered)) - start), summed)))

    return F.filter(let(F.sort_array(entries), cells), lambda c: (c["n"] != 0) | (c["key"] != 0))


def sketch(digests: Column, size: int = SIZES[0]) -> Column:
    """The non-empty cells of a table with ``size`` cells."""
    return _combined(_entries(digests, size))


def _negative(cells: Column) -> Column:
    return F.transform(cells, lambda c: F.struct(c["cell"].alias("cell"), (-c["n"]).alias("n"), c["key"].alias("key")))


def peel(ours: Column, theirs: Column, size: int) -> Column:
    """The digests that only one of two sketches of this size holds, as (n, key).

    ``n`` is 1 for a digest of ``ours`` and -1 for one of ``theirs``.  NULL when
    peeling gets stuck.
    """
    start = F.struct(_combined(F.concat(ours, _negative(theirs))).alias("cells"),
                     F.array().cast("array<struct<n:int,key:bigint>>").alias("found"), F.lit(False).alias("stuck"))

    def step(state: Column, _: Column) -> Column:
        singles = F.array_distinct(F.transform(
            F.filter(state["cells"], _single), lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))

        def without(found: Column) -> Column:
            taken = F.flatten(F.transform(found, lambda f: _entries(F.array(f["key"]), size, -f["n"])))
            return F.struct(_combined(F.concat(state["cells"], taken)).alias("cells"),
                            F.concat(state["found"], found).alias("found"), (F.size(found) == 0).alias("stuck"))
        return F.when(state["stuck"] | (F.size(state["cells"]) == 0), state).otherwise(let(singles, without))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), start, step,
                       lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def differing(ours: Column, theirs: Column, our_sketch: Column | None = None,
              their_sketch: Column | None = None) -> Column:
    """The differing digests of two versions, from sketches as large as it takes.

    ``ours`` and ``theirs`` are the versions' digests; sketches of the first size
    may be passed along.  If even the largest size fails, which takes more than
    about 150,000 differing paragraphs, the digests themselves are compared.
    """
    def only(a: Column, b: Column, n: int) -> Column:
        return F.transform(F.array_except(a, b), lambda d: F.struct(F.lit(n).alias("n"), d.alias("key")))

    first = peel(our_sketch if our_sketch is not None else sketch(ours),
                 their_sketch if their_sketch is not None else sketch(theirs), SIZES[0])
    return F.coalesce(first, *[peel(sketch(ours, size), sketch(theirs, size), size) for size in SIZES[1:]],
                      F.concat(only(ours, theirs, 1), only(theirs, ours, -1)))


def likeness(ours: Column, theirs: Column, our_sketch: Column | None = None,
             their_sketch: Column | None = None) -> Column:
    """The share of paragraphs two versions have in common, 0 to 1."""
    return 1.0 - F.size(differing(ours, theirs, our_sketch, their_sketch)) / (F.size(ours) + F.size(theirs))


def written(cells: Column) -> Column:
    """A sketch as text: cell, count and key of every non-empty cell in hexadecimal."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["cell"]), 2, "0"), F.lpad(F.hex(c["n"]), 6, "0"), F.lpad(F.hex(c["key"]), 16, "0"))), ""))


def with_next(docs: DataFrame, order: Sequence[Column], values: Sequence[str], parts: int | None = None) -> DataFrame:
    """``docs`` with ``next``, the ``values`` of the row before it in ``order``, and of the last row for the first.

    Equal rows in ``order`` count as one.  The rows are divided into ranges of about
    equal size, so that a row's neighbour lies in its own range; only the last row of
    each range is also sent to the following one.  Every task gets about ``RANGES_PER_TASK``
    ranges, so that their work evens out.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = parts * RANGES_PER_TASK
    ranges = (docs.select(key.alias("key")).repartitionByRange(most, "key").groupBy(F.spark_partition_id())
              .agg(F.max("key").alias("last")).agg(F.sort_array(F.collect_list("last")).alias("lasts")))
    ranges = F.broadcast(materialized(ranges, "ranges"))
    halvings = F.sequence(F.lit(1), F.lit(most.bit_length()))

    def narrowed(found: Column, _: Column) -> Column:
        middle = F.floor((found["low"] + found["high"]) / 2).cast("int")
        above = F.get(F.col("lasts"), middle) < F.col("key")
        return F.when(found["low"] >= found["high"], found).otherwise(F.struct(
            F.when(above, middle + 1).otherwise(found["low"]).alias("low"),
            F.when(above, found["high"]).otherwise(middle).alias("high")))

    whole_range = F.struct(F.lit(0).alias("low"), (F.size("lasts") - 1).alias("high"))
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    placed = docs.select(row, key.alias("key")).join(ranges, F.lit(True)).select(
        "row", "key", F.aggregate(halvings, whole_range, narrowed, lambda found: found["low"]).alias("range"),
        F.get("lasts", F.col("range")).alias("last"), F.size("lasts").alias("ranges"))
    own = placed.select("row", "key", "range", F.lit(True).alias("own"))
    sent = placed.where(F.col("key") == F.col("last")).select(
        "row", "key", F.pmod(F.col("range") + 1, "ranges").alias("range"), F.lit(False).alias("own"))
    ordered = Window.partitionBy("range").orderBy("own", "key")
    before = F.lag(F.struct("own", "key", F.struct(*[F.col("row")[v].alias(v) for v in values]).alias("of"))).over(ordered)
    first = ~F.col("before.own") | (F.col("before.key") != F.col("key"))
    # With a given number of parts adaptive execution does not merge them: what follows takes
    # far longer than the size of the texts suggests.
    return (own.unionByName(sent).repartition(parts, "range").withColumn("before", before)
            .withColumn("next", F.last(F.when(first, F.col("before.of")), ignorenulls=True).over(ordered))
            .where("own").select("row.*", "next"))


def paragraph_sketch_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    In the edited version the second half is replaced by the beginning of the next
    document.  ``near_edited`` and ``near_next`` say how much of the fingerprint
    the edited version and the next document share.  Documents follow each other by
    descending id, those without an id last, and different texts under one id by
    their hashes.  Repeated rows stay, each with the same result.
    """
    docs = read_documents(spark, folder).select("doc_id", whole("text").alias("text"))
    docs = docs.withColumn("own", paragraph_digests(F.col("text")))
    followed = with_next(docs, [F.col("doc_id"), F.bitwise_not(F.xxhash64("text"))], ["text", "own"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = followed.select(
        "doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("next"),
        F.concat(F.left(F.col("text"), n - half), F.left(F.col("next.text"), half)).alias("edited"))
    edited = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next",
                           paragraph_digests(F.col("edited")).alias("other"))
    sketched = edited.withColumn("own_cells", sketch(F.col("own"))).withColumn("other_cells", sketch(F.col("other")))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("own_cells")).alias("fingerprint"),
        written(F.col("other_cells")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other"), F.col("own_cells"), F.col("other_cells")).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), F.col("own_cells")).alias("near_next"))
