"""Text operations against plain Python versions, round trips and held-out accuracy.

All texts, credentials, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ashfall.llm import (
    language_id, paragraph_sketch, personal_data, quality_rules, secret_scan, sentence_pieces, sharding, simhash,
    source_mix, url_filters)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"en": "the ing and er on at st".split(), "de": "sch ung ein ich ß ver keit".split()}


def some_text(rng, lang="en", words=None):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) + rng.choice(["", "", ".", "\n"])
                    for _ in range(words or rng.randint(1, 120)))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts with copies, near copies, odd white space and missing values."""
    rng = random.Random(11)
    texts = [(some_text(rng, lang), lang) for lang in ("en", "en", "de") for _ in range(40)]
    texts += [(t + " end", lang) for t, lang in texts[:30]] + texts[:10]
    texts += [(None, "en"), ("", None), (" \n\t", "de"), ("  x y", "en"), ("word", None), ("12 34 !?", "en"),
              ("same line\n" * 40, "en"), ("und " * 300, "de"), (some_text(rng, "en", 6000), "en")]
    return [(i * 3, t, lang, rng.choice(["a", "b", None]), len(t or "")) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(docs, rows, none):
    found = by_id(quality_rules.quality_rules(docs))
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        got = found[i]
        assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert got["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got["base_failed"] and got["kept"])
    assert quality_rules.quality_rules(none).count() == 0


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(4)
    ordinary = [(i, some_text(rng, "en", 60), "en", "a", 0) for i in range(300)]
    marked = [(300 + i, some_text(rng, "en", 60).replace(" ", " ## "), "en", "b", 0) for i in range(300)]
    stray = (999, marked[0][1], "en", "a", 0)
    found = by_id(quality_rules.quality_rules(spark.createDataFrame([*ordinary, *marked, stray], SCHEMA)))
    assert not found[999]["kept"]
    assert sum(r["kept"] for i, r in found.items() if i != 999 and not r["base_failed"]) == sum(
        not r["base_failed"] for i, r in found.items() if i != 999)


def test_quality_limit_on_repeated_words_follows_the_group(spark):
    rng = random.Random(12)
    ordinary = [(i, some_text(rng, "en", 100).replace("\n", ""), "en", "a", 0) for i in range(300)]
    words = ordinary[0][1].split()
    stray = (999, " ".join(words[:92] + words[:8]), "en", "a", 0)
    found = by_id(quality_rules.quality_rules(spark.createDataFrame([*ordinary, stray], SCHEMA)))
    assert found[999]["n_repeat_words"] == 16 and not found[999]["base_failed"] and not found[999]["kept"]
    assert all(r["kept"] for i, r in found.items() if i != 999)


def test_source_mix(docs, rows, none):
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD.pattern)).cast("long").alias("size"))
    sized = sized.fillna(0, ["size"])
    found = source_mix.mix_sources(sized, part_rows=20).collect()
    sizes = Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(names, itertools.cycle([5, 2, 1])))
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    target |= share
    for s in names:
        own = [r for r in found if r["source"] == s]
        assert all(abs(r["target"] - target[s]) < 1e-6 and r["source_size"] == sizes[s] for r in own)
        # Whole documents cannot come nearer than half of the longest one.
        assert abs(sum(r["taken"] for r in own) - target[s]) < 20 + max(r["size"] for r in own) / 2
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    assert any(target[s] < sizes[s] for s in names)
    assert sorted(found) == sorted(source_mix.mix_sources(sized, part_rows=20).collect())
    assert source_mix.mix_sources(none.withColumn("size", F.lit(1))).count() == 0
    taken = source_mix.take_mix(docs).select("doc_id", "text").collect()
    texts = {i: t for i, t, *_ in rows}
    assert all(texts[r["doc_id"]] == r["text"] for r in taken)
    longest = max(len(WORD.findall(t or "")) for t in texts.values())
    assert abs(sum(len(WORD.findall(r["text"])) for r in taken) - 1.5 * sum(sizes.values())) < 20 + longest / 2


@pytest.mark.parametrize("tile_rows", [8192, 64, 4])
def test_near_links_match_all_pairs(spark, tile_rows):
    rng = random.Random(1)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for c in list(codes)[:60] + [0, 2**64 - 1]:
        for _ in range(4):
            codes.add(c)
            c ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            codes.add(c)
    codes = np.array(sorted(codes), dtype=np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    label = np.arange(len(codes))
    while (lower := np.where(near, label, len(codes)).min(axis=1)).tolist() != label.tolist():
        label = lower
    df = spark.createDataFrame([(c,) for c in codes.view(np.int64).tolist()], "code long")
    links = [(r["u"], r["v"]) for r in simhash.near_links(df, "code", tile_rows=tile_rows).collect()]
    parent = {c: c for c in codes.view(np.int64).tolist()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for u, v in links:
        parent[root(u)] = root(v)
    groups = [root(c) for c in codes.view(np.int64).tolist()]
    assert len(set(zip(groups, label.tolist()))) == len(set(groups)) == len(set(label.tolist()))


def test_simhash_groups(docs, rows, none):
    found = by_id(simhash.near_duplicates(docs))
    codes = {}
    for i, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(text)
        parts = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
        codes[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert found[i]["fingerprint"] == f"{codes[i]:016x}"
    label = {i: i for i in codes}
    for _ in codes:
        lower = {i: min(label[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
        if lower == label:
            break
        label = lower
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert simhash.near_duplicates(none).count() == 0


def test_shards(docs, rows, none):
    found = sharding.assign_shards(docs.select("doc_id"), "doc_id", 5, part_rows=7).collect()
    for shard in range(5):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in found)
    keys = np.random.default_rng(3).integers(0, 2**63, 60000).astype(np.uint64)
    counts = np.bincount(sharding.jump_hash(keys, 6))
    assert len(counts) == 6 and counts.min() > 9500
    assert not sharding.jump_hash(keys, 1).any()
    assert sharding.assign_shards(none.select("doc_id"), "doc_id", 5).count() == 0


def test_paragraph_sketches(spark):
    rng = random.Random(8)
    pairs = []
    for k in range(60):
        lines = [f"line {rng.random()}" for _ in range(rng.choice([1, 5, 30, 400]))]
        changed = [x if rng.random() < 0.7 else x + "!" for x in lines] if k % 3 else [f"other {rng.random()}"]
        pairs.append((k, "\n".join(lines), "\n".join(changed)))
    pairs += [(100, "", ""), (101, "x", ""), (102, "a\na\nb", "b\na")]
    df = spark.createDataFrame(pairs, "k long, a string, b string").select(
        "k", *[paragraph_sketch.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    found = df.select("k", paragraph_sketch.likeness(F.col("a"), F.col("b")).alias("x"),
                      paragraph_sketch.differing(F.col("a"), F.col("b")).alias("d"), "a", "b").collect()
    for (_, a, b), r in zip(pairs, sorted(found)):
        a, b = set(a.split("\n")), set(b.split("\n"))
        assert r["x"] == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)))
        assert {(1, d) for d in set(r["a"]) - set(r["b"])} | {(-1, d) for d in set(r["b"]) - set(r["a"])} == set(
            map(tuple, r["d"]))


END = re.compile("\n|(?<=[.!?]) (?=[A-E])")


def test_edited_versions(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = by_id(paragraph_sketch.paragraph_sketch_query(spark, str(tmp_path)))
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    for (i, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i]["near_edited"] == 1) == (set(END.split(text)) == set(END.split(edited)))
        assert (found[i]["near_edited"] > 0) == bool(set(END.split(text)) & set(END.split(edited)))


def test_every_row_gets_an_edited_version(spark, tmp_path):
    texts = [(None, "a b"), (None, "c d e"), (5, "one\ntwo"), (5, "one\ntwo"), (5, "other"), (7, None), (7, None), (9, "last")]
    spark.createDataFrame([(i, t, None, None, 0) for i, t in texts], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = paragraph_sketch.paragraph_sketch_query(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["n_chars"]) for r in found) == Counter((i, len(t or "")) for i, t in texts)
    assert len(set(found)) == 6


def test_pseudonyms(spark):
    texts = {
        "card 4111111111111111 and 4111 1111 1111 1111.": r"card (4\d{15}) and 4\d{3} \d{4} \d{4} \d{4}\.",
        "call +1 (212) 555-0147, now": r"call \+1 \(\d{3}\) \d{3}-\d{4}, now",
        "ip 10.1.2.255! id 123-45-6789": r"ip \d+\.\d+\.\d+\.\d+! id \d{3}-\d{2}-\d{4}",
        "born 1999-12-31, 12/31/1999, 31.12.1999": r"born (\S+), (\d\d)/(\d\d)/(\d{4}), (\d\d)\.(\d\d)\.(\d{4})",
        "to a.b@mail.example.org.": r"to u\d{19}@example\.org\.",
    }
    clean = ["", None, "4111111111111112 is no card", "300.1.1.1 and 2.0. and 3.14", "2001-02-30", "000-12-3456", "x" * 200_000]
    df = spark.createDataFrame(list(enumerate([*texts, *clean])), "doc_id int, text string")
    found = [r["text"] for r in personal_data.pseudonymize(df, "k", count="n").orderBy("doc_id").collect()]
    matches = []
    for before, after in zip(texts, found):
        matches.append(re.fullmatch(texts[before], after))
        assert matches[-1] and after != before
    card = matches[0][1]
    assert card in found[0] and found[0].replace(" ", "").count(card) == 2
    iso, m, d, y, d2, m2, y2 = matches[3].groups()
    assert (y, m, d) == (y2, m2, d2) and dt.date.fromisoformat(iso) == dt.date(int(y), int(m), int(d))
    assert found[len(texts):] == clean


@pytest.mark.parametrize("low,high", [(17, 43), (10, 10), (100, 10)])
def test_permutation_is_one_to_one(spark, low, high):
    value = personal_data.permute(F.col("id"), F.lit(low), F.lit(high), "k", "test")
    found = [r[0] for r in spark.range(low * high).select(value).collect()]
    assert sorted(found) == list(range(low * high)) and found != sorted(found)


def test_languages_are_learnt_from_every_labelled_text(spark):
    rare = [chr(0x4E00 + i) for i in range(20)]  # each in one text only, made up for the test
    texts = [(i, rare[i // 150] if i % 150 == 0 else "a", "zh") for i in range(3000)]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    profile = language_id.learn_profiles(df)["zh"]
    assert {ord(c) | (1 << 60) for c in rare} <= set(profile)


def test_languages_of_held_out_texts(spark, none):
    rng = random.Random(6)
    data = [(i, some_text(rng, lang, 40), lang, None, 0) for i in range(150) for lang in ("en", "de")]
    df = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(data)], SCHEMA)
    profiles = language_id.learn_profiles(df.where("doc_id < 200"))
    found = df.where("doc_id >= 200").select("lang", language_id.identify(F.col("text"), profiles).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r["f"]) for r in odd.select(language_id.identify(F.col("text"), profiles).alias("f")).collect()} == {
        ("und", 0.0)}
    assert language_id.learn_profiles(none) == {}


def test_secrets(spark, none):
    rng = random.Random(9)

    def key():
        return "zq_" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=30))
    texts = [f"{some_text(rng)} api_key = '{key()}' {some_text(rng)}" for _ in range(300)]
    hidden = [f"{some_text(rng)} {key()} {some_text(rng)}" for _ in range(40)]
    odd = [None, "", "token=abc", "PASSWORD: hunter22 AKIA" + "Q" * 16, "é secret:'a=b=c=d' " + "0f" * 12, "AKIA" * 3]
    data = list(enumerate([*texts, *hidden, *odd]))
    found = by_id(secret_scan.find_secrets(spark.createDataFrame(data, "doc_id long, text string")))
    for i, text in data:
        text = text or ""
        want = [("assign", *m.span()) for m in re.finditer(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
            if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = [tuple(x) for x in found[i]["found"]]
        assert sorted(x for x in got if x[0] != "format") == sorted(want)
        assert [x[1] for x in got] == sorted(x[1] for x in got)
    inferred = [[x for x in found[i]["found"] if x["kind"] == "format"] for i, _ in data]
    assert sum(map(bool, inferred[300:340])) >= 36 and not any(inferred[:300])
    assert secret_scan.find_secrets(none).count() == 0


def test_secrets_inside_longer_strings(spark):
    # The keys are made up for the test.
    rng = random.Random(10)

    def key():
        return "zq_" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=30))
    texts = [f"{some_text(rng)} api_key = '{key()}' {some_text(rng)}" for _ in range(300)]
    forms = ["client_auth={}", "see http://a.example.org/x?key={}&y=1", "it is {}.", "path/{}/end"]
    hidden = [(form, key()) for form in forms for _ in range(10)]
    data = list(enumerate([*texts, *(form.format(k) for form, k in hidden)]))
    found = by_id(secret_scan.find_secrets(spark.createDataFrame(data, "doc_id long, text string")))
    exact = [[(x["start"], x["end"]) for x in found[300 + i]["found"]] == [(form.index("{"), form.index("{") + len(k))]
             for i, (form, k) in enumerate(hidden)]
    assert sum(exact) >= 36


def test_pieces_match_the_library(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    odd = ["a  b\n\tc ", "▁a", "日本語 𝔘 é\x00", "a" * 50, " " * 40 + "x ", "x" * 3000] + [
        "".join(rng.choices("abcdeinotrs ▁éж\n漢🙂", k=rng.randint(1, 60))) for _ in range(300)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    encoded = sentence_pieces.encode_texts(texts, path)
    found = sentence_pieces.decode_texts(encoded, path).join(texts.withColumnRenamed("text", "original"), "doc_id").collect()
    for r in found:
        assert r["pieces"] == model.encode(r["original"] or "")
        assert r["text"] == (r["original"] or "").replace("▁", " ")
    assert sentence_pieces.encode_texts(none, path).count() == 0


def test_url_filters(spark):
    urls = ["http://a.com/x", "https://B.Example.COM/en/1?q", "http://www.example.com/en/", "http://x.net/es/3#top",
            "http://xnet/es/3", "http://net/fr/", "http://a.com", "no scheme/en/", None, "", "http://ads.shop.org/en/5"]
    want = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
            None, ("net/fr/", "block"), None, None, None, None, None]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("clash"))
    found = sorted(url_filters.url_filters(df).collect(), key=lambda r: r["page_id"])
    for r, w in zip(found, want):
        assert (r["rule"], r["verdict"]) == w if w else r["rule"] is None
    assert found[1]["host"] == "b.example.com" and found[1]["path"] == "/en/1" and found[7]["host"] == ""
    assert url_filters.url_filters(df.limit(0)).count() == 0


def test_mined_url_rules_judge_held_out_urls(spark):
    rng = random.Random(7)
    rows = [(i, [f"host {rng.choice('abcdef')}", f"path {rng.choice(['ads', 'news', 'blog'])}"]) for i in range(600)]
    judged = [(i, t, "block" if "path ads" in t and "host a" not in t else "allow") for i, t in rows]
    df = spark.createDataFrame(judged, "i long, tokens array<string>, verdict string")
    rules = url_filters.mine_rules(df.where("i < 400"), min_support=0.01)
    found = df.where("i >= 400").join(url_filters.match_rules(df.select("tokens").distinct(), rules), "tokens", "left").collect()
    assert len(found) == 200 and all(r["mined"] == r["verdict"] for r in found)
