"""Exact deduplication against a plain grouping.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ashfall.llm.exact_dedup import deduplicate, exact_dedup_query
from ashfall.session import scratch_dir

UPPER = {c: c + 32 for c in range(65, 91)}


def plainly(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(UPPER)].append(i)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["Same text", "same TEXT", "same text ", "É", "é", None, "", " ", "long " * 50_000, *map(str, range(300))]
    ids = rng.sample(range(10_000), 900)
    return [(i, texts[0] if k % 3 == 0 else rng.choice(texts)) for k, i in enumerate(ids)]


def found(df):
    return {tuple(r) for r in df.collect()}


def test_equals_plain_grouping(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    clashing = docs.selectExpr("*", "doc_id AS id", "text AS digest", "1 AS row", "true AS kept", "'x' AS KEEP_ID")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert found(deduplicate(clashing, scratch_dir(spark, "index"))) == plainly(rows)
    assert found(exact_dedup_query(spark, str(tmp_path))) == plainly(rows)


def test_later_deliveries_meet_the_index(spark):
    path = scratch_dir(spark, "index")
    first = spark.createDataFrame([(5, "a"), (7, "A"), (9, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(11, "a"), (3, "c"), (2, "c"), (1, "B")], "doc_id long, text string")

    def kept(df):
        return sorted((r["doc_id"], r["keep_id"]) for r in df.collect() if r["kept"])

    assert kept(deduplicate(first, path)) == [(7, 7), (9, 9)]
    assert kept(deduplicate(second, path)) == [(3, 3)]
    # A repeated delivery gets the same answer and leaves the index as it is.
    assert kept(deduplicate(first, path)) == [(7, 7), (9, 9)]
    assert spark.read.parquet(path).count() == 3


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, None)],
                                 "doc_id long, text string")
    result = deduplicate(docs, scratch_dir(spark, "index")).collect()
    assert sorted((r["doc_id"] or 0, r["group_size"]) for r in result if r["kept"]) == [(0, 1), (0, 2), (1, 3)]


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    none.write.parquet(f"{tmp_path}/documents.parquet")
    assert deduplicate(none, scratch_dir(spark, "index")).collect() == []
    assert exact_dedup_query(spark, str(tmp_path)).collect() == []


def test_only_the_delivery_is_shuffled(spark):
    path = scratch_dir(spark, "index")
    docs = spark.createDataFrame([(i, str(i)) for i in range(100)], "doc_id long, text string")
    deduplicate(docs, path, buckets=8)
    index = next(t.name for t in spark.catalog.listTables() if spark.sql(f"DESCRIBE EXTENDED {t.name}").where(
        f"col_name = 'Location' AND data_type LIKE '%{path}'").count())
    new = docs.selectExpr("unhex(sha2(text, 256)) AS digest")
    joined = new.join(spark.table(index).hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
