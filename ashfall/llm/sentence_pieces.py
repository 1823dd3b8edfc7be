"""SentencePiece encoding and decoding with a byte-pair vocabulary.

All vocabulary pieces are matched against a batch of texts at once: the distinct
words of the batch are put in one string, its suffixes are sorted, and a binary
search per piece finds the range of suffixes that begin with it, which are all its
occurrences.  Each occurrence is an edge from its first to its last position in a
word.  The edges are sorted by position and relaxed from left to right: an edge
extends the encoding that ends where it starts if the two pieces may follow each
other.  Two pieces may when merging their joint text leaves exactly those two, which
is looked up from the order in which each piece was merged.  A beginning of a word
then has exactly one encoding, the same as merging pairs by score gives.

Characters without a piece become byte pieces.  Decoding joins the pieces again.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ashfall.llm.common import read_documents

MARK = "▁"  # how pieces write a blank
GAP = b"\xff"  # not part of any UTF-8 text
WORD = re.compile(rb"\x20*[^\x20]+|\x20+")
# Distinct words are encoded in blocks of about this many bytes.
BLOCK = 1 << 19
PART = 1 << 22
NEVER = -1


def suffix_order(text: np.ndarray, width: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``width`` or more bytes that begin there.

    Positions are ranked by their first eight bytes, then twice as many with every
    pass: the rank of what follows breaks the ties of the first half.
    """
    padded = np.concatenate((text, np.full(8, GAP[0], dtype=np.uint8)))
    key = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)].copy().view(">u8").ravel().astype(np.uint64)
    reach = 8
    while True:
        order = np.argsort(key)
        if reach >= width:
            return order
        ranked = key[order]
        rank = np.empty(len(key), dtype=np.uint64)
        rank[order] = np.cumsum(np.concatenate(([False], ranked[1:] != ranked[:-1])), dtype=np.uint64)
        key = rank * np.uint64(len(key) + 1)
        key[:-reach] += rank[reach:] + np.uint64(1)
        reach *= 2


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model, and how each one comes about by merging.

    ``ids``, ``texts``: pieces that merging can produce, as bytes with blanks.
    ``priority[p, k]``: rank of the k-th merge inside piece p (higher goes first),
    ``NEVER`` after the last.  ``left`` and ``right``: the outermost parts of the
    piece before that merge.  ``joint``, ``joint_rank``: every pair of pieces that
    makes up a piece, as one sorted number, and the rank of the result.  The row
    after the last piece stands for a character without a piece.
    """

    size: int
    ids: np.ndarray
    texts: list[bytes]
    priority: np.ndarray
    left: np.ndarray
    right: np.ndarray
    joint: np.ndarray
    joint_rank: np.ndarray
    byte_ids: np.ndarray
    decoded: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = {model.id_to_piece(i): i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(MARK in p.lstrip(MARK) for p in plain) or any(c not in plain for p in plain for c in p):
            raise ValueError("pieces must hold blanks only in front, and every character must be a piece")
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.unique(scores, return_inverse=True)[1]
        steps = max(map(len, plain))
        priority = np.full((size + 1, steps + 1), NEVER, dtype=np.int32)
        left = np.full((size + 1, steps + 1), size, dtype=np.int32)
        right = left.copy()
        reachable, pairs = {}, {}
        for piece, i in plain.items():
            for k in range(1, len(piece)):
                a, b = plain.get(piece[:k]), plain.get(piece[k:])
                if a is not None and b is not None:
                    pairs[a * (size + 1) + b] = rank[i]
            parts = list(piece)
            for step in range(steps):
                left[i, step], right[i, step] = plain[parts[0]], plain[parts[-1]]
                merges = [(-rank[plain[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in plain]
                if not merges:
                    break
                worst, k = min(merges)
                priority[i, step] = -worst
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1:
                reachable[i] = piece.replace(MARK, " ").encode()
        joint = np.array(sorted(pairs), dtype=np.int64)
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        decoded = [b"" if model.is_control(i) else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        for b, i in enumerate(byte_ids):
            decoded[i] = bytes([b])
        return cls(size, np.array(list(reachable), dtype=np.int32), list(reachable.values()), priority, left, right,
                   joint, np.array([pairs[j] for j in joint.tolist()], dtype=np.int32), byte_ids, decoded)

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of each two pieces leaves these two."""
        apart = np.ones(len(first), dtype=bool)
        open_ = np.arange(len(first))
        i, j = np.zeros(len(first), dtype=np.int32), np.zeros(len(first), dtype=np.int32)
        while len(open_):
            a, b = first[open_], second[open_]
            own, other = self.priority[a, i], self.priority[b, j]
            pair = self.right[a, i].astype(np.int64) * (self.size + 1) + self.left[b, j]
            at = np.minimum(np.searchsorted(self.joint, pair), len(self.joint) - 1)
            across = np.where(self.joint[at] == pair, self.joint_rank[at], NEVER)
            merged = (across > own) & (across >= other)
            apart[open_[merged]] = False
            on = ~merged & ((own != NEVER) | (other != NEVER))
            ahead = own >= other
            open_, i, j = open_[on], (i + ahead)[on], (j + ~ahead)[on]
        return apart

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words in a row, and the number of pieces of each."""
        width = max(map(len, self.texts))
        text = np.frombuffer(GAP.join(words) + GAP * width, dtype=np.uint8)
        lengths = np.fromiter(map(len, words), dtype=np.int32, count=len(words))
        begins = np.cumsum(lengths + 1, dtype=np.int32) - lengths - 1
        n = int(begins[-1] + lengths[-1]) + 1

        order = suffix_order(text, width).astype(np.int32)
        order = order[order < n]
        suffixes = np.lib.stride_tricks.sliding_window_view(text, width)[order].view(f"S{width}").ravel()
        low = np.searchsorted(suffixes, np.array(self.texts, dtype=f"S{width}"))
        high = np.searchsorted(suffixes, np.array([t.ljust(width, GAP) for t in self.texts]), side="right")
        found = high - low
        shift = (low - np.cumsum(found) + found).astype(np.int32)
        start = order[np.repeat(shift, found) + np.arange(found.sum(), dtype=np.int32)]
        piece = np.repeat(self.ids, found)
        end = start + np.repeat(np.fromiter(map(len, self.texts), dtype=np.int32, count=len(self.texts)), found)

        # A character that no piece begins with still is an edge of its own.
        heads = (text[:n] != GAP[0]) & ((text[:n] & 0xC0) != 0x80)
        heads[start] = False
        alone = np.flatnonzero(heads).astype(np.int32)
        bytes_of = 1 + (text[alone] >= 0xC0).astype(np.int32) + (text[alone] >= 0xE0) + (text[alone] >= 0xF0)
        start = np.concatenate((start, alone))
        end = np.concatenate((end, alone + bytes_of))
        piece = np.concatenate((piece, np.full(len(alone), self.size, dtype=np.int32)))

        reach = end - np.repeat(begins, lengths + 1)[start]
        if lengths.max() < 1 << 16:
            reach = reach.astype(np.uint16)  # sorted in linear time
        by_reach = np.argsort(reach, kind="stable")
        start, end, piece = start[by_reach], end[by_reach], piece[by_reach]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(reach))))
        last = np.full(n + 1, NEVER, dtype=np.int32)
        came_from = np.zeros(n + 1, dtype=np.int32)
        last[begins] = self.size
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a == b:
                continue
            pair = last[start[a:b]].astype(np.int64) * (self.size + 1) + piece[a:b]
            distinct, which = np.unique(pair, return_inverse=True)
            fits = a + np.flatnonzero(self.may_follow(*np.divmod(distinct, self.size + 1))[which])
            last[end[fits]] = piece[fits]
            came_from[end[fits]] = start[fits]

        # Every word is read off from its end.
        steps = []
        word, at = np.flatnonzero(lengths), (begins + lengths)[lengths > 0]
        while len(word):
            steps.append((word, at))
            at = came_from[at]
            on = at > begins[word]
            word, at = word[on], at[on]
        number = np.zeros(len(words), dtype=np.int64)
        for word, _ in steps:
            number[word] += 1
        end = np.empty(number.sum(), dtype=np.int32)
        place = np.cumsum(number)
        for k, (word, at) in enumerate(steps, 1):
            end[place[word] - k] = at
        word = np.repeat(np.arange(len(words)), number)
        piece, start = last[end], came_from[end]
        # Characters without a piece are spelt in bytes.
        width_of = np.where(piece == self.size, end - start, 1)
        spelt = np.repeat(piece == self.size, width_of)
        offset = np.arange(len(spelt)) - np.repeat(np.cumsum(width_of) - width_of, width_of)
        out = np.repeat(piece, width_of)
        out[spelt] = self.byte_ids[text[(np.repeat(start, width_of) + offset)[spelt]]]
        return out, np.bincount(np.repeat(word, width_of), minlength=len(words))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The pieces of every whole text; none for a NULL or empty one."""
        known: dict[bytes, int] = {}
        first, counts = [], np.zeros(len(texts) + 1, dtype=np.int64)
        for k, t in enumerate(texts):
            counts[k + 1] = counts[k]
            if t:
                found = WORD.findall((" " + t.replace(MARK, " ")).encode())
                counts[k + 1] += len(found)
                # The number of the word's first occurrence in the batch.
                first.append(np.fromiter(map(known.setdefault, found, itertools.count(int(counts[k]))),
                                         dtype=np.int32, count=len(found)))
        if not known:
            return pa.array([[] for _ in texts], pa.list_(pa.int32()))
        number = np.zeros(counts[-1], dtype=np.int32)
        number[np.fromiter(known.values(), dtype=np.int32, count=len(known))] = np.arange(len(known), dtype=np.int32)
        place = number[np.concatenate(first)]
        pieces, sizes, block, length = [], [], [], 0
        for w in known:
            block.append(w)
            length += len(w) + 1
            if length >= BLOCK:
                found = self.encode_words(block)
                pieces.append(found[0]), sizes.append(found[1])
                block, length = [], 0
        if block:
            found = self.encode_words(block)
            pieces.append(found[0]), sizes.append(found[1])
        pieces, sizes = np.concatenate(pieces), np.concatenate(sizes)
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(sizes[place])
        offset = np.arange(ends[-1]) - np.repeat(ends - sizes[place], sizes[place])
        flat = pieces[np.repeat(starts[place], sizes[place]) + offset]
        bounds = np.concatenate(([0], ends))[counts]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, pieces: np.ndarray) -> str:
        """The text of a sequence of pieces, without the blank that encoding puts in front."""
        text = b"".join([self.decoded[i] for i in pieces.tolist()]).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def decode_all(self, encoded: pa.ListArray) -> pa.StringArray:
        return pa.array([self.decode(x.values.to_numpy()) if x.is_valid else "" for x in encoded], pa.string())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str, text: str = "text", pieces: str = "pieces",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with an array of piece numbers in place of ``text``.

    ``model`` is the path of a SentencePiece byte-pair model on the driver.  A NULL
    or empty text has no pieces.  ``decoded`` names an added column with the text
    that the pieces stand for.  Existing columns of these names are replaced.
    """
    vocabulary = Vocabulary.load(model)
    kept = [c for c in docs.columns if c not in (text, pieces, decoded)]
    added = [T.StructField(pieces, T.ArrayType(T.IntegerType()))]
    added += [T.StructField(decoded, T.StringType())] if decoded else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in parts_of(rows, text):
                encoded = vocabulary.encode(part.column(text).to_pylist())
                columns = [*map(part.column, kept), encoded]
                if decoded:
                    columns.append(vocabulary.decode_all(encoded))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *(f.name for f in added)])

    return docs.select(*kept, text).mapInArrow(encode, T.StructType([docs.schema[c] for c in kept] + added))


def parts_of(rows: pa.RecordBatch, text: str, size: int = PART) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text each, which bounds the memory a task needs."""
    sizes = pc.fill_null(pc.binary_length(rows.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
    for a, b in zip(bounds, bounds[1:]):
        if a < b:
            yield rows.slice(a, b - a)


def decode_texts(docs: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``docs`` with the text of its piece numbers added as ``text``; NULL pieces give an empty text."""
    vocabulary = Vocabulary.load(model)
    kept = [c for c in docs.columns if c != text]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, vocabulary.decode_all(rows.column(pieces))], names=[*kept, text])

    return docs.select(*kept).mapInArrow(decode, schema)


def sentence_pieces_query(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The pieces of every document, and the text decoded from them."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return encode_texts(docs, model or default_model(), decoded="decoded")
