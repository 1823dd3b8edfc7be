"""Aligned tokens against a plain count over byte ranges.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ashfall.llm.token_alignment import align_tokens, piece_bytes, token_alignment_query

WORDS = "the model of naïve Straße tokenization <|endoftext|> </s> don't 12345 x=y ▁mark   日本語 🙂 é".split(" ")


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [rng.choice([" ", "  ", "\n"]).join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(60)]
    return made + made[:5] + [None, "", " ", "\n\n", "a", "ab" * 30_000, "\x00nul", "end "]


def plainly(texts, vocabulary, model):
    first, second = Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=model)
    first.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    pieces = piece_bytes(second)

    def ranges(tokens):
        at, out = 0, []
        for i, content in tokens:
            out.append((i, at, at + len(content)))
            at += len(content)
        return out

    per_text, documents = [], Counter()
    for text in texts:
        a = [(i, bytes(spelled[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, pieces[i]) for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        a, b = ranges(a), ranges(b)
        by_start = sorted((s, e, i) for i, s, e in b)
        links, k = [], 0
        for i, s, e in a:
            while k and by_start[k - 1][1] > s:
                k -= 1
            while k < len(by_start) and by_start[k][0] < e:
                if by_start[k][1] > s:
                    links.append((i, by_start[k][2]))
                k += 1
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        where = {e: n for n, e in enumerate(cuts)}
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            n = 0
            for i, _, e in tokens:
                groups[n][side].append(str(i))
                n = where.get(e, n - 1) + 1
        text_of = ";".join("|".join(map(",".join, g)) for g in groups)
        per_text.append((len(a), len(b), len(groups), links, text_of))
        documents.update(set(links))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(a, b, g, len(links), sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links),
             hashlib.sha256(t.encode()).hexdigest() if t else "") for a, b, g, links, t in per_text]


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 1 << 20])
def test_alignment_equals_plain_count(spark, files, texts, broadcast_pairs):
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, N_A int").repartition(3)
    found = align_tokens(docs, *files, broadcast_pairs=broadcast_pairs)
    assert found.columns == ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r[0]: tuple(r[2:]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == [(a, b, g, n, best, total, digest) for a, b, g, n, best, total, digest
                                                   in plainly(texts, *files)]


def test_repeated_rows_and_missing_ids_stay(spark, files):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one text")], "doc_id long, text string")
    found = align_tokens(docs, *files).collect()
    assert sorted((r["doc_id"] or 0, r["count_sum"] / r["n_links"]) for r in found) == [(0, 3), (1, 3), (1, 3)]


def test_no_documents(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_query_returns_every_document(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert token_alignment_query(spark, sf_small).count() == documents
