"""Comparing how two tokenizers cut the same texts.

Both tokenizers encode a text, and the byte at which each token ends is found by
summing token lengths.  A full join of the two lists of ends cuts the text into its
smallest intervals.  Each interval lies in exactly one token of either side, which
links the two, and where tokens of both sides end, a group of corresponding tokens
is complete.

Texts are handled in blocks with Arrow: lists are flattened along with the number of
their document, lengths are summed per document, and joins and grouping run in Arrow's
own engine.  Every block counts in how many of its documents two tokens are linked;
Spark adds up these counts for the corpus and brings them back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ashfall.llm.common import read_documents
from ashfall.llm.sentence_pieces import MARK, parts_of
from ashfall.operators.materialize import materialized

# How byte-level vocabularies cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
# Bytes of text aligned at once, which bounds the memory a task needs.
BLOCK = 1 << 21
# At most so many of the most frequent token pairs are sent to every executor.
BROADCAST_PAIRS = 1 << 20


def byte_level_vocabulary(path: str) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary file with their ids, without its special tokens.

    The file writes printable bytes as themselves and the others, in order, as the
    characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i
            for token, i in content["model"]["vocab"].items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(model.get_piece_size())]


@dataclass(frozen=True)
class Tokens:
    """The tokens of a block of texts, by document."""

    ids: pa.ListArray
    texts: pa.Array  # of the vocabulary, by id

    def joined(self) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(self.ids.offsets, self.texts.take(self.ids.values)), b"")

    def ends(self, name: str) -> pa.Table:
        """Where each token ends: the document's number and, in the lower 32 bits, the bytes from its beginning."""
        tokens, doc = pc.list_flatten(self.ids), pc.list_parent_indices(self.ids)
        total = pc.cumulative_sum(pc.cast(pc.binary_length(self.texts).take(tokens), pa.int64()))
        first = self.ids.offsets.to_numpy()[:-1]
        before = pa.array(np.concatenate(([0], total.to_numpy()))[first])
        end = pc.subtract(total, before.take(doc))
        return pa.table({"end": pc.add(pc.shift_left(doc.cast(pa.int64()), 32), end), name: tokens})

    def written(self, closes: pa.Array) -> pa.Array:
        """The ids of each group of tokens, joined by commas; a group ends with a token that ``closes`` marks."""
        names = pa.array(map(str, range(len(self.texts))), pa.string())
        bounds = np.concatenate(([0], np.flatnonzero(closes.to_numpy(zero_copy_only=False)) + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(bounds, names.take(self.ids.values)), ",")


def aligned(a: Tokens, b: Tokens) -> tuple[dict[str, pa.Array], pa.Table]:
    """Counts and groups by document, and the distinct links (doc, a, b) with their number ``n``."""
    joined = a.ends("a").join(b.ends("b"), "end", join_type="full outer", use_threads=False)
    cuts = joined.sort_by("end").combine_chunks()
    doc = pc.shift_right(cuts["end"], 32).combine_chunks()
    in_a, in_b = pc.is_valid(cuts["a"]).combine_chunks(), pc.is_valid(cuts["b"]).combine_chunks()
    both = pc.and_(in_a, in_b)
    links = pa.table({"doc": doc, "a": pc.fill_null_backward(cuts["a"]), "b": pc.fill_null_backward(cuts["b"])})
    documents = len(a.ids)

    def number(doc: pa.Array) -> np.ndarray:
        return np.bincount(doc.to_numpy(), minlength=documents)

    groups = number(doc.filter(both))
    texts = pc.binary_join_element_wise(a.written(in_b.filter(in_a)), b.written(in_a.filter(in_b)), "|")
    bounds = np.concatenate(([0], np.cumsum(groups))).astype(np.int32)
    whole = pc.binary_join(pa.ListArray.from_arrays(bounds, texts), ";").to_pylist()
    found = {
        "n_a": pc.list_value_length(a.ids), "n_b": pc.list_value_length(b.ids), "n_groups": pa.array(groups),
        "n_links": pa.array(number(doc)),
        "groups_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in whole], pa.string())}
    distinct = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")])
    return found, distinct.rename_columns(["doc", "a", "b", "n"]).sort_by("doc")


def _lists(links: pa.Table, sizes: np.ndarray) -> pa.ListArray:
    columns = [links[c].combine_chunks().cast(t) for c, t in (("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64()))]
    bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["a", "b", "n"]))


def block_links(docs: DataFrame, vocabulary: str, model: str, text: str) -> DataFrame:
    """Every row of ``docs`` with its counts and links, and one row per block of texts with what it adds to the corpus.

    The columns ``row`` and ``doc`` of ``docs`` are kept.  In the rows of blocks they are
    NULL, and ``links`` tells in how many of the block's documents two tokens are linked.
    """
    ranks, pieces = byte_level_vocabulary(vocabulary), sentencepiece.SentencePieceProcessor(model_file=model)
    a_texts = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a_texts[i] = token
    b_texts, proto = piece_bytes(pieces), pieces.serialized_model_proto()
    kept = [T.StructField(c, docs.schema[c].dataType) for c in ("row", "doc")]
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("groups_sha256", T.StringType()),
                           T.StructField("links", T.ArrayType(T.StructType([
                               T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                               T.StructField("n", T.LongType())])))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        second = sentencepiece.SentencePieceProcessor(model_proto=proto)
        of_a, of_b = pa.array(a_texts, pa.binary()), pa.array(b_texts, pa.binary())
        for rows in batches:
            for part in parts_of(rows, text, BLOCK):
                plain = pc.fill_null(part.column(text).cast(pa.string()), "")
                texts = plain.to_pylist()
                a = [first.encode_ordinary(" " + t) if t else [] for t in texts]
                b = second.encode(texts, num_threads=1)
                a, b = (Tokens(pa.array(ids, pa.list_(pa.int32())), known) for ids, known in ((a, of_a), (b, of_b)))
                wanted = pc.binary_join_element_wise(b"", plain.cast(pa.binary()), b" ")
                same = pc.and_(pc.equal(a.joined(), wanted), pc.equal(b.joined(), wanted)).to_pylist()
                if not all(same):
                    a, b = (Tokens(pa.array([x if ok else [] for x, ok in zip(t.ids.to_pylist(), same)],
                                            t.ids.type), t.texts) for t in (a, b))
                found, links = aligned(a, b)
                sizes = np.bincount(links["doc"].to_numpy(), minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc"), *(found[c].cast(pa.int64()) for c in COUNTS),
                     found["groups_sha256"], _lists(links, sizes)], names=schema.names)
                pairs = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
                block = _lists(pairs.rename_columns(["a", "b", "n"]), np.array([len(pairs)]))
                empty = [part.column("row").type, part.column("doc").type, *(pa.int64() for _ in COUNTS), pa.string()]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in empty), block], names=schema.names)

    return docs.select("row", "doc", text).mapInArrow(align, schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """In how many documents of the corpus each pair (a, b) is linked: ``docs``, and whether no other b has more: ``best``."""
    counts = (blocks.where(F.col("row").isNull()).select(F.inline("links"))
              .groupBy("a", "b").agg(F.sum("n").alias("docs")))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, limit: int) -> tuple[int, bool]:
    """The smallest power of two that at most ``limit`` pairs reach, and whether other pairs are left."""
    exponent = F.floor(F.log2("docs")).cast("int").alias("exponent")
    sizes = {r["exponent"]: r["n"] for r in counts.groupBy(exponent).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, least = 0, 64
    while least > 0 and total + sizes.get(least - 1, 0) <= limit:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << least, total < sum(sizes.values())


def align_tokens(docs: DataFrame, vocabulary: str, model: str, text: str = "text",
                 broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text.

    ``vocabulary`` is the path of a byte-level vocabulary (A), ``model`` that of a
    SentencePiece model (B), both on the driver.  Returns the columns of ``docs``
    except ``text``, and

    * ``n_a``, ``n_b``: tokens of either side,
    * ``n_groups``: the groups that places where both sides end a token cut them into,
    * ``n_links``: pairs of tokens that share bytes,
    * ``n_best``: those among them whose ids are linked in more documents than the A id
      is with any other B id, ties included,
    * ``count_sum``: over all links, the number of documents with a link of these ids,
    * ``groups_sha256``: a digest of the groups, written like ``12,7|3;5|8,9``.

    A NULL or empty text, and one that the tokens of a side do not spell exactly, has
    no tokens: zeros and an empty digest.  Every row counts as a document, repeated ones
    too.  Existing columns of these names are replaced.  An empty table gives an empty one.

    Links of the ``broadcast_pairs`` most frequent id pairs find their counts by a
    broadcast join, any others by a shuffled one.
    """
    added = (*COUNTS, "n_best", "count_sum", "groups_sha256")
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *added)]
    rows = docs.select(F.monotonically_increasing_id().alias("row"),
                       F.struct(*kept or [F.lit(0)]).alias("doc"),
                       F.col(text).alias("text"))
    blocks = materialized(block_links(rows, vocabulary, model, "text"), "token-links")
    counts = materialized(pair_counts(blocks), "token-pairs")
    least, others = _frequent(counts, broadcast_pairs)
    frequent = F.broadcast(counts.where(F.col("docs") >= least))
    documents = blocks.where(F.col("row").isNotNull())
    links = documents.select("row", F.inline("links"))
    counted = links.join(frequent, ["a", "b"])
    if others:
        rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("docs") < least), ["a", "b"])
        counted = counted.unionByName(rare)
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return documents.join(sums, "row", "left").select(
        *[F.col("doc")[c].alias(c) for c in kept], *COUNTS, F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def token_alignment_query(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of a byte-level and a SentencePiece vocabulary aligned in every document.

    ``tokenizers`` is the folder of the vocabulary files; the environment variable
    ``TOKENIZER_DIR`` names it by default.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_documents(spark, folder).select("doc_id", "text"),
                        os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
