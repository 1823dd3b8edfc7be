"""The corpus pipeline and odd inputs of its operations.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from ashfall.llm import paragraph_sketch, quality_rules, sharding, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {"en": "the and with from house river under stone light".split(),
         "de": "und der nicht schule strasse über wasser licht zeit".split()}


def text_of(rng, lang):
    return " ".join(rng.choices(WORDS[lang], k=60))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = [(i, text_of(rng, lang), lang, rng.choice(["a", "b"])) for i, lang in enumerate(["en", "de"] * 30)]
    found += [(100 + i, t, lang, "c") for i, (_, t, lang, _) in enumerate(found[:20])]  # copies
    found += [found[1], found[1]]  # repeated rows
    found += [(7, text_of(rng, "en"), "en", "a")]  # an id used twice
    found += [(None, text_of(rng, "en"), None, None), (None, found[2][1], None, "a")]
    found += [(200, None, "en", "a"), (201, "", "de", None), (202, "1 2 3", None, "b")]
    return [(*r, len(r[1] or "")) for r in found]


def test_existing_columns_of_added_names_are_replaced(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for c in ("taken", "target", "source_size", "shard", "slot", "n_words", "n_lines", "kept", "base_failed"):
        docs = docs.withColumn(c, F.lit("clash"))
    judged = quality_rules.quality_rules(docs).collect()
    assert len(judged) == len(rows) and all(r["kept"] in (True, False) and r["n_words"] != "clash" for r in judged)
    mixed = source_mix.mix_sources(docs.withColumn("size", F.length("text")).fillna(0, ["size"])).collect()
    assert len(mixed) == len(rows) and all(r["taken"] != "clash" for r in mixed)
    placed = sharding.assign_shards(docs.drop("text"), "doc_id", 3).collect()
    assert len({(r["shard"], r["slot"]) for r in placed}) == len(rows)


def test_digests_are_compared_when_every_sketch_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(paragraph_sketch, "SIZES", (12, 24))
    df = spark.sql("""SELECT array_join(transform(sequence(1, 200), x -> concat('a', x)), '\n') AS a,
                             array_join(transform(sequence(101, 400), x -> concat('a', x)), '\n') AS b""")
    digests = df.select(*[paragraph_sketch.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    (found,) = digests.select(paragraph_sketch.likeness(F.col("a"), F.col("b"))).first()
    assert found == pytest.approx(1 - 300 / 500)
