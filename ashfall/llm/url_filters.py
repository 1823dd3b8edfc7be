"""URL filters: a fixed host list, and association rules mined for the rest.

A host rule (verdict, host, path) fits a url when its host is the rule's host or
a subdomain of it and its path starts with the rule's; the longest fitting rule
decides.  Urls that no rule fits are judged by association rules: FP-growth finds
the token combinations of labelled urls that come with one verdict, and
combinations with enough support and confidence become rules.  The host rules label
the urls of listed hosts, those that no path rule fits as allowed, so the mined rules
carry those decisions over to unlisted hosts.

Mined rules are matched through an inverted index: a rule is filed under its
rarest token, a url looks up its own tokens, and only rules found there are
compared in full.  Urls are reduced to their distinct token sets first, so a busy
host costs one lookup per distinct set.  The verdicts of the sets that more than a
thousandth of all urls share, fewer than a thousand, are sent to every task; the
others are joined by their tokens.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashfall.llm.common import lower_ascii
from ashfall.operators.materialize import materialized

HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + F.lit(3), F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting host rule as text, and its verdict; NULL where none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return text, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a url: the labels of its host and the steps of its path.

    Steps that hold a digit name single pages, so they count as one token.
    """
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    steps = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""),
                        lambda x: F.when(x.rlike("[0-9]"), F.lit("path #")).otherwise(F.concat(F.lit("path "), x)))
    return F.sort_array(F.array_distinct(F.concat(labels, steps)))


def under_listed_host(host: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    return reduce(operator.or_, [(host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
                                 for _, rule_host, _ in rules], F.lit(False))


def inseparable(labelled: DataFrame, tokens: str, min_support: float) -> list[list[str]]:
    """Groups of tokens that only ever occur together, among those in ``min_support`` of the urls.

    Tokens occur in the same urls if they are equally frequent and the hashes of their
    urls add up to the same sum.  There are at most as many tokens as a url has, on
    average, divided by ``min_support``.
    """
    url = F.xxhash64(tokens).cast("decimal(20,0)").alias("url")
    marks = labelled.select(F.explode(tokens).alias("token"), url).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("url").alias("urls"))
    groups = (marks.where(F.col("n") >= min_support * labelled.count()).groupBy("n", "urls")
              .agg(F.sort_array(F.collect_list("token")).alias("group")).where(F.size("group") > 1))
    return [r["group"] for r in groups.collect()]


def mine_rules(labelled: DataFrame, tokens: str = "tokens", verdict: str = "verdict",
               min_support: float = 0.002, min_confidence: float = 0.9) -> DataFrame:
    """Rules (tokens -> verdict) with their support and confidence.

    Only combinations found in at least ``min_support`` of the labelled urls and
    agreeing with the verdict in at least ``min_confidence`` of them are kept.
    Tokens that only occur together are mined as one, or the steps of a long path
    would give a rule for each of their subsets.  No labelled urls give no rules.
    """
    said = F.concat(F.lit("verdict "), F.col(verdict))
    groups = inseparable(labelled, tokens, min_support)
    others = F.array(*[F.lit(t) for group in groups for t in group[1:]]).cast("array<string>")
    baskets = labelled.select(F.array_append(F.array_except(tokens, others), said).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    outcome = F.col("consequent")[0]
    complete = F.array_sort("antecedent")
    if groups:
        members = F.create_map(*[x for g in groups for x in (F.lit(g[0]), F.array(*map(F.lit, g)))])
        complete = F.array_sort(F.flatten(F.transform("antecedent", lambda t: F.coalesce(members[t], F.array(t)))))
    return (model.associationRules
            .where(F.startswith(outcome, F.lit("verdict "))
                   & ~F.exists("antecedent", lambda x: F.startswith(x, F.lit("verdict "))))
            .select(complete.alias("antecedent"),
                    F.substring(outcome, 9, 100).alias("mined"), "confidence", "support"))


def match_rules(token_sets: DataFrame, rules: DataFrame, tokens: str = "tokens") -> DataFrame:
    """The verdict ``mined`` of every distinct token set that a rule fits.

    Of several fitting rules the most confident decides, then the one with most
    tokens, then the one with most support, then the smaller verdict text.
    """
    postings = rules.select("*", F.explode("antecedent").alias("token"))
    frequency = postings.groupBy("token").agg(F.sum("support").alias("_common"))
    index = (postings.join(frequency, "token")
             .groupBy("antecedent", "mined", "confidence", "support")
             .agg(F.min_by("token", F.struct("_common", "token")).alias("token")))
    looked_up = token_sets.select(tokens, F.explode(tokens).alias("token")).join(index, "token")
    fitting = looked_up.where(F.size(F.array_except("antecedent", tokens)) == 0)
    rank = F.struct("confidence", F.size("antecedent"), "support", F.col("mined") == "allow")
    return fitting.groupBy(tokens).agg(F.max_by("mined", rank).alias("mined"))


def url_filters(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = HOST_RULES,
                min_support: float = 0.002, min_confidence: float = 0.9, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest fitting host rule or NULL, in which case the mined
    rules decide, and ``default`` where none of them fits either.  A NULL url, or
    one without ``://``, has an empty host and path and gets the default.
    Columns of these four names in ``pages`` are replaced.
    """
    names = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in names]
    host, path = url_parts(F.col(url))
    # The rows travel as one column, so their names cannot clash with those used here.
    split = pages.select(F.struct(*kept or [F.lit(0)]).alias("page"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = split.select("*", rule.alias("rule"), verdict.alias("_listed"),
                          url_tokens(F.col("host"), F.col("path")).alias("_tokens"))
    judged = materialized(judged)
    label = F.coalesce("_listed", F.when(under_listed_host(F.col("host"), rules), F.lit("allow")))
    labelled = judged.select("_tokens", label.alias("label")).where(F.col("label").isNotNull())
    mined = materialized(mine_rules(labelled, "_tokens", "label", min_support, min_confidence))
    listed, unlisted = (judged.where(c) for c in (F.col("_listed").isNotNull(), F.col("_listed").isNull()))
    sets = unlisted.groupBy("_tokens").agg(F.count(F.lit(1)).alias("_n"))
    found = materialized(sets.join(match_rules(sets, mined, "_tokens"), "_tokens", "left")
                         .select("_tokens", F.coalesce("mined", F.lit(default)).alias("verdict"),
                                 (1000 * F.col("_n") > judged.count()).alias("_common")))
    common = F.broadcast(found.where("_common").drop("_common"))
    columns = [*[F.col("page")[c].alias(c) for c in kept], "host", "path", "rule"]
    return (listed.select(*columns, F.col("_listed").alias("verdict"))
            .unionByName(unlisted.join(common, "_tokens").select(*columns, "verdict"))
            .unionByName(unlisted.join(common, "_tokens", "left_anti").join(found.where(~F.col("_common")), "_tokens")
                         .select(*columns, "verdict")))


def url_filters_query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url, with the host rule that decided it."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return url_filters(pages.select("page_id", "url"))
