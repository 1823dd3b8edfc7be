"""Mined url rules against trying every combination of tokens.  All urls are made up for the tests."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from ashfall.llm.url_filters import mine_rules, url_filters


def test_rules_equal_trying_every_combination(spark):
    rng = random.Random(9)
    urls = []
    for _ in range(200):
        tokens = {t for t in "abcde" if rng.random() < 0.5}
        tokens |= {"together 1", "together 2"} if rng.random() < 0.4 else {"apart"}
        urls.append((sorted(tokens), "block" if "a" in tokens and rng.random() < 0.95 else "allow"))
    found = mine_rules(spark.createDataFrame(urls, "tokens array<string>, verdict string"), min_support=0.05)
    want = {}
    for size in range(1, 8):
        for some in itertools.combinations(sorted([*"abcde", "apart", "together 1", "together 2"]), size):
            fitting = [v for tokens, v in urls if set(some) <= set(tokens)]
            for verdict in ("allow", "block"):
                n = fitting.count(verdict)
                if n >= 0.05 * len(urls) and n >= 0.9 * len(fitting) and ("together 1" in some) == ("together 2" in some):
                    want[some, verdict] = (round(n / len(fitting), 9), round(n / len(urls), 9))
    assert {(tuple(r[0]), r[1]): (round(r[2], 9), round(r[3], 9)) for r in found.collect()} == want


def test_long_shared_paths(spark):
    path = "/".join(f"step{chr(97 + k)}" for k in range(26)) + "/x/y/z/w"
    pages = [(k, f"https://shop.net/{['en', 'es/' + path][k % 2]}/{k}") for k in range(100)]
    pages += [(101, f"https://other.org/es/{path}/7"), (102, "https://other.org/en/7")]
    found = {r[0]: r["verdict"] for r in url_filters(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found == {k: ["allow", "block"][k % 2] for k, _ in pages}


def test_a_host_is_not_blocked_for_some_of_its_paths(spark):
    pages = [(k, f"https://site{k % 9}.net/{step}/p") for k, step in enumerate(["es", "fr", "en", "de", "it"] * 20)]
    pages += [(200, "https://new.org/es/p"), (201, "https://new.org/en/p"), (202, None), (202, None), (203, "no url")]
    clashing = spark.createDataFrame(pages, "page_id long, url string").withColumns(
        {c: F.lit("clash") for c in ("_listed", "_tokens", "_n", "_common", "page", "label", "HOST")})
    found = url_filters(clashing).collect()
    assert len(found) == len(pages) and all(r["_listed"] == r["page"] == "clash" for r in found)
    by_id = {r["page_id"]: r["verdict"] for r in found}
    assert all(by_id[i] == ("block" if "/es/" in url or "/fr/" in url else "allow") for i, url in pages[:102])
    assert by_id[202] == by_id[203] == "allow"
