"""Classify URLs by explicit site rules, falling back to association rules mined from labelled examples.

A mined rule is a set of URL tokens, such as ``host:free`` with ``path:bonus``, that co-occur mostly on pages that
should be blocked. Everything here runs in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import temp_column_name
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Longer runs of letters are split, which bounds the size of a rule.
_TOKEN = r"\p{L}{1,40}"
_MAX_BROADCAST_RULES = 200_000
# FP-growth enumerates every subset of a frequent basket, so longer baskets are mined level-wise.
# This threshold does not affect which rules are found.
_SHORT_BASKET_TOKENS = 8


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def url_tokens(url: Column) -> Column:
    """Tokenize the host, path and query into sorted, distinct, lowercase letter runs prefixed with their URL part."""

    def tokenize(name: str, part: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(part), F.lit(_TOKEN), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "query": _extract_url_part(url, r"://[^?#]*\??([^#]*)"),
    }
    return F.sort_array(
        F.array_distinct(
            F.concat(*(tokenize(name, part) for name, part in parts.items()))
        )
    )


def mine_block_rules(
    examples: DataFrame,
    min_confidence: float = 0.6,
    min_support: float = 0.002,
    min_examples: int = 10,
) -> DataFrame:
    """Mine ``(antecedent, support, confidence)`` rules that predict ``blocked`` from ``(url, blocked)`` rows.

    ``support`` is the number of blocked examples containing the antecedent. It must be at least ``min_examples`` and
    at least the fraction ``min_support`` of all blocked examples. ``confidence`` is the fraction of examples containing
    the antecedent that are blocked. A rule is dropped as redundant if a proper subset has equal or higher confidence.

    Mining is exhaustive regardless of URL length. An example's frequent tokens form its basket. Itemsets that occur in
    a long blocked basket are mined level-wise, one token at a time. All others are supported entirely by short baskets
    and are mined with FP-growth. Null labels are ignored, duplicates are counted, and empty input produces no rules.
    """
    labelled = examples.where(F.col("blocked").isNotNull()).select(
        F.monotonically_increasing_id().alias("example"),
        url_tokens(F.col("url")).alias("tokens"),
        "blocked",
    )
    labelled = materialize(labelled, "url-examples")
    n_blocked = labelled.where("blocked").count()
    min_count = max(min_examples, math.ceil(min_support * n_blocked), 1)

    baskets = materialize(_baskets(labelled, min_count), "url-baskets")
    short_baskets = baskets.where(
        F.col("blocked") & (F.size("tokens") <= _SHORT_BASKET_TOKENS)
    )
    # Subtract 0.5 so that rounding can't raise the minimum count that FP-growth derives from this fraction.
    fp = FPGrowth(
        itemsCol="tokens",
        minSupport=(min_count - 0.5) / max(short_baskets.count(), min_count),
    )
    itemsets = materialize(
        fp.fit(short_baskets).freqItemsets.select(F.col("items").alias("antecedent")),
        "url-itemsets",
    )

    basket_counts = baskets.groupBy("tokens").agg(
        F.count("*").alias("seen"), F.count_if("blocked").alias("blocked")
    )
    basket_counts = materialize(basket_counts, "url-tallies")
    itemset_stats = _aggregate_itemset_counts(
        _match_rules(basket_counts, itemsets)
    ).where(~F.col("in_long_basket"))
    for level in _mine_long_basket_itemsets(basket_counts, min_count, min_confidence):
        itemset_stats = itemset_stats.unionByName(level)
    rules = materialize(
        itemset_stats.where(F.col("confidence") >= min_confidence).select(
            "antecedent", "support", "confidence"
        )
    )
    with_subsets = _match_rules(
        rules.select("antecedent", "confidence").toDF("tokens", "own"), rules
    )
    redundant = with_subsets.where(
        "size(antecedent) < size(tokens) AND confidence >= own"
    ).select("tokens")
    return materialize(
        rules.join(redundant.toDF("antecedent"), "antecedent", "anti"), "url-rules"
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict``.

    ``rule`` is the longest matching site rule, with ties broken by list order, and takes precedence. If none matches,
    the URL is blocked if it contains all tokens of a mined rule. ``mined_rule`` is the match with the highest
    confidence, with ties broken by support and then by tokens.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Long URLs are not truncated, and
    every row is classified and returned, including duplicates.
    """
    url = F.col("url")
    tokens_col = temp_column_name()
    match_col = temp_column_name()
    best_rule = F.max(
        F.struct(
            "confidence", "support", F.sort_array("antecedent").alias("antecedent")
        )
    )
    token_sets = pages.select(url_tokens(url).alias("tokens")).distinct()
    matched = (
        _match_rules(token_sets, mined_rules)
        .groupBy("tokens")
        .agg(best_rule)
        .toDF(tokens_col, match_col)
    )

    parsed = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), tokens_col: url_tokens(url)}
    )
    site_match = _longest_site_rule(site_rules)
    mined_verdict = F.when(F.col(match_col).isNull(), ALLOW).otherwise(BLOCK)
    classified = lookup_join(parsed, matched, [tokens_col], "left").withColumns(
        {
            "rule": site_match["rule"],
            "mined_rule": F.array_join(F.col(match_col)["antecedent"], " "),
            "confidence": F.col(match_col)["confidence"],
            "verdict": F.coalesce(site_match["verdict"], mined_verdict),
        }
    )
    return classified.drop(tokens_col, match_col)


def _baskets(labelled: DataFrame, min_count: int) -> DataFrame:
    """Return ``(tokens, blocked)`` with each example's frequent tokens, rarest first. Omit examples with none."""
    occurrences = labelled.select(
        "example", "blocked", F.explode("tokens").alias("token")
    )
    token_counts = (
        occurrences.where("blocked").groupBy("token").agg(F.count("*").alias("support"))
    )
    frequent = lookup_join(
        occurrences, token_counts.where(F.col("support") >= min_count), ["token"]
    )
    ranked = F.sort_array(F.collect_list(F.struct("support", "token")))
    return (
        frequent.groupBy("example", "blocked")
        .agg(ranked["token"].alias("tokens"))
        .select("tokens", "blocked")
    )


def _mine_long_basket_itemsets(
    basket_counts: DataFrame, min_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield the candidate itemsets that occur in a long blocked basket, with their counts, one size at a time.

    Both pruning steps are lossless. First, an itemset is not extended if its confidence has reached its ``ceiling``,
    or if that upper bound is below ``min_confidence``. Second, a token that excludes no additional allowed example
    can't raise the confidence of the itemset or any superset, so tokens that always co-occur are never combined.
    """
    is_candidate = F.col("in_long_basket") & (F.col("support") >= min_count)
    can_improve = (F.col("ceiling") >= min_confidence) & (
        F.col("ceiling") > F.col("confidence")
    )
    last_position = F.array_position("tokens", F.element_at("antecedent", -1)).cast(
        "int"
    )
    suffix = F.slice("tokens", last_position + 1, F.size("tokens"))
    subsets = F.transform(
        "antecedent", lambda token: F.array_remove("antecedent", token)
    )

    singletons = basket_counts.withColumn("token", F.explode("tokens")).withColumn(
        "antecedent", F.array("token")
    )
    level = materialize(
        _aggregate_itemset_counts(singletons).where(is_candidate), "url-level"
    )
    while not level.isEmpty():
        yield level
        extendable = level.where(can_improve)
        matches = _match_rules(
            basket_counts, extendable.select("antecedent")
        ).withColumn("token", F.explode(suffix))
        extended = _aggregate_itemset_counts(
            matches.withColumn(
                "antecedent", F.array_append("antecedent", F.col("token"))
            )
        ).where(is_candidate)
        subset_counts = extendable.select("antecedent", "allowed").toDF(
            "part", "part_allowed"
        )
        with_subsets = lookup_join(
            extended.withColumn("part", F.explode(subsets)), subset_counts, ["part"]
        )
        more_selective = (
            with_subsets.where("allowed < part_allowed")
            .groupBy(*extended.columns)
            .count()
        )
        level = materialize(
            more_selective.where(F.col("count") == F.size("antecedent")).drop("count"),
            "url-level",
        )


def _aggregate_itemset_counts(matches: DataFrame) -> DataFrame:
    """Aggregate basket counts by ``antecedent``. ``ceiling`` is an upper bound on the confidence of any superset."""
    return matches.groupBy("antecedent").agg(
        F.sum("blocked").alias("support"),
        (F.sum("seen") - F.sum("blocked")).alias("allowed"),
        (F.sum("blocked") / F.sum("seen")).alias("confidence"),
        F.max(F.col("blocked") / F.col("seen")).alias("ceiling"),
        F.bool_or(
            (F.col("blocked") > 0) & (F.size("tokens") > _SHORT_BASKET_TOKENS)
        ).alias("in_long_basket"),
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of its ``tokens``.

    The inverted index uses only a rule's first token as the join key. Any token is correct, and mining puts the
    rarest first.
    """
    index = broadcast_if_small(
        rules.withColumn("token", F.col("antecedent")[0]), _MAX_BROADCAST_RULES
    )
    candidates = token_sets.withColumn("token", F.explode("tokens")).join(
        index, "token"
    )
    return candidates.where(F.size(F.array_except("antecedent", "tokens")) == 0).drop(
        "token"
    )


def _longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    """Return ``(rule, verdict)`` for the longest site rule matching the row's ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = (
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            site_rules, key=lambda rule: -len(rule.host + rule.path)
        )
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)
