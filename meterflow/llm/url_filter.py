"""URL filtering with a site allowlist and blocklist, falling back to mined association rules.

Everything here runs in the JVM.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.sources.scratch import IterationCheckpointer, prepare_lookup, materialize

ALLOW, BLOCK = "allow", "block"

# Spark's FP-growth enumerates every subset of a frequent basket. If a basket has more frequent
# tokens than this, a level-wise search finds the same rules while pruning redundant itemsets.
_MAX_ENUMERATED_TOKENS = 12


class SiteRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    labelled_urls: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` per row.

    The longest matching site rule takes precedence. Other pages use the matching association rule
    with the highest confidence, and are allowed if there is none. Association rules are mined from
    ``labelled_urls`` (``url`` and ``verdict``), which defaults to the pages matching a site rule.

    A null URL, or one without ``://``, has an empty host and path, and is allowed. Duplicate rows
    and null ids are preserved. Ties between rules of either kind resolve to ``BLOCK``. URLs are
    never truncated. Other columns are ignored, and empty input returns no rows.
    """
    site_verdicts = apply_site_rules(pages, site_rules)
    rules = mine_rules(site_verdicts if labelled_urls is None else labelled_urls)
    mined_rule = F.when(F.col("rule").isNull(), F.col("mined_rule"))
    verdict = F.coalesce("verdict", "mined_verdict", F.lit(ALLOW))
    return apply_mined_rules(site_verdicts, rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        mined_rule.alias("mined_rule"),
    )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and any matching ``rule`` and ``verdict``."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            site_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
        )
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
    host, path, _ = _url_parts()
    return (
        pages.select(
            "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
        )
        .withColumn("longest", longest_match)
        .select("page_id", "url", "host", "path", "longest.*")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 5,
) -> DataFrame:
    """Mine association rules from ``tokens`` to ``verdict``, with ``confidence`` and ``support``.

    Each URL is one basket of all its tokens. A rule must hold for ``min_support`` of the URLs and
    at least ``min_urls`` of them. It is pruned if removing one token gives equal or higher
    confidence. ``key`` is its least frequent token. Rows whose verdict is neither ``ALLOW`` nor
    ``BLOCK`` are ignored.
    """
    has_verdict = F.col("verdict").isin(ALLOW, BLOCK)
    checkpointer = IterationCheckpointer("baskets")
    max_tokens = F.zeroifnull(F.max(F.size("tokens")))
    baskets = labelled_urls.filter(has_verdict).select(
        url_tokens().alias("tokens"), "verdict"
    )
    baskets, metrics = checkpointer.save(
        baskets, count=F.count("*"), longest=max_tokens
    )
    basket_count = metrics["count"]
    min_count = max(math.ceil(min_support * basket_count), min_urls, 1)
    frequent_tokens = (
        baskets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequent_tokens = frequent_tokens.filter(F.col("count") >= min_count)
    if metrics["longest"] > _MAX_ENUMERATED_TOKENS:
        baskets, metrics = checkpointer.save(
            _keep_frequent_tokens(frequent_tokens, baskets), longest=max_tokens
        )
    miner = (
        _mine_rules_levelwise
        if metrics["longest"] > _MAX_ENUMERATED_TOKENS
        else _mine_all_rules
    )
    rules = miner(baskets, basket_count, min_count, min_confidence)
    rules = _prune_redundant_rules(materialize(rules.filter(has_verdict), "rules"))
    return (
        rules.withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy(*rules.columns)
        .agg(F.min(F.struct("count", "token"))["token"].alias("key"))
    )


def apply_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined_verdict`` and ``mined_rule`` from the best rule that each ``url`` matches.

    Rules are indexed by ``key``, so a URL joins only to rules whose least frequent token it
    contains. URLs with identical tokens, which are common on large sites, are matched once.
    """
    rule_index = prepare_lookup(rules, "rule-index")
    priority = F.struct(
        "confidence", "support", "verdict", F.array_join("tokens", " ").alias("rule")
    )
    matches = (
        urls.select(url_tokens().alias("held"))
        .distinct()
        .withColumn("key", F.explode("held"))
        .join(rule_index, "key")
        .filter(F.size(F.array_except("tokens", "held")) == 0)
        .groupBy(_digest(F.col("held")).alias("digest"))
        .agg(F.max(priority).alias("best"))
        .selectExpr(
            "digest", "best.verdict as mined_verdict", "best.rule as mined_rule"
        )
    )
    lookup = prepare_lookup(matches, "matches")
    base_df = urls.drop("mined_verdict", "mined_rule")
    return base_df.join(lookup, _digest(url_tokens()) == lookup["digest"], "left").drop(
        lookup["digest"]
    )


def url_tokens() -> Column:
    """Return the distinct ``url`` tokens, such as ``host:casino``, ``path:en``, ``query:utm``."""

    def tokenize(part: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(_ascii_lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize, _url_parts(), ("host", "path", "query")))
    )


def _keep_frequent_tokens(frequent_tokens: DataFrame, baskets: DataFrame) -> DataFrame:
    """Remove infrequent tokens from the baskets, since they cannot be part of a rule."""
    lookup = prepare_lookup(
        frequent_tokens.selectExpr("token", "token as known"), "frequent-tokens"
    )
    baskets = baskets.withColumn("digest", _digest(F.col("tokens")))
    filtered_tokens = (
        baskets.select("digest", F.explode_outer("tokens").alias("token"))
        .join(lookup, "token", "left")
        .groupBy("digest")
        .agg(F.collect_set("known").alias("tokens"))
    )
    return (
        baskets.drop("tokens")
        .join(filtered_tokens, "digest")
        .select("tokens", "verdict")
    )


def _mine_all_rules(
    baskets: DataFrame, count: int, least: int, min_confidence: float
) -> DataFrame:
    """Use FP-growth to mine all rules meeting ``min_confidence`` and support ``least / count``."""
    items = baskets.select(F.array_append("tokens", F.col("verdict")).alias("items"))
    fp_growth = FPGrowth(
        minSupport=(least - 0.5) / max(count, least), minConfidence=min_confidence
    )
    return fp_growth.fit(
        items if count >= least else items.limit(0)
    ).associationRules.selectExpr(
        "sort_array(antecedent) as tokens",
        "consequent[0] as verdict",
        "confidence",
        "support",
    )


def _mine_rules_levelwise(
    baskets: DataFrame, count: int, least: int, min_confidence: float
) -> DataFrame:
    """Mine the rules of ``_mine_all_rules`` one token at a time, skipping some redundant ones.

    An itemset is not extended if its URLs all share one verdict, or if removing a token matches the
    same URLs. In both cases, every superset has the same confidence as a subset one token smaller.
    """
    verdict_sums = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    url_count = F.col(ALLOW) + F.col(BLOCK)
    checkpointer = IterationCheckpointer("pattern-bases", keep=1)
    levels = []
    pattern_base = baskets.select(
        F.array().cast("array<string>").alias("tokens"),
        F.sort_array("tokens").alias("rest"),
        *(
            (F.col("verdict") == name).cast("bigint").alias(name)
            for name in (ALLOW, BLOCK)
        ),
    )
    frontier = None
    while True:
        pattern_base, row_count = checkpointer.save_counted(
            pattern_base.groupBy("tokens", "rest").agg(*verdict_sums)
        )
        if not row_count:
            break
        candidates = pattern_base.select(
            "*", F.posexplode("rest").alias("place", "token")
        )
        candidates = candidates.withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        )
        itemsets = (
            candidates.groupBy("tokens")
            .agg(*verdict_sums)
            .filter(F.greatest(ALLOW, BLOCK) >= least)
        )
        if frontier is not None:
            itemsets = (
                itemsets.withColumn("left_out", F.explode("tokens"))
                .withColumn("shorter", F.array_remove("tokens", F.col("left_out")))
                .join(frontier.toDF("shorter", "shorter_urls"), "shorter")
                .groupBy(*itemsets.columns)
                .agg(F.count_if(url_count < F.col("shorter_urls")).alias("needed"))
                .filter("needed = size(tokens)")
                .drop("needed")
            )
        levels.append(materialize(itemsets, "token-sets"))
        frontier = (
            levels[-1]
            .filter(F.least(ALLOW, BLOCK) > 0)
            .select("tokens", url_count.alias("urls"))
        )
        pattern_base = candidates.join(frontier, "tokens", "semi").filter(
            "place + 1 < size(rest)"
        )
        pattern_base = pattern_base.withColumn(
            "rest", F.expr("slice(rest, place + 2, size(rest))")
        )
    checkpointer.discard()
    return (
        reduce(DataFrame.union, levels)
        .withColumn("urls", url_count)
        .unpivot(["tokens", "urls"], [ALLOW, BLOCK], "verdict", "hits")
        .withColumn("confidence", F.col("hits") / F.col("urls"))
        .filter((F.col("hits") >= least) & (F.col("confidence") >= min_confidence))
        .select(
            "tokens", "verdict", "confidence", (F.col("hits") / count).alias("support")
        )
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_rules = rules.selectExpr(
        "tokens as shorter", "verdict", "confidence as known"
    )
    return (
        rules.withColumn("left_out", F.explode("tokens"))
        .withColumn("shorter", F.array_remove("tokens", F.col("left_out")))
        .join(parent_rules, ["shorter", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(F.zeroifnull(F.max("known")).alias("known"))
        .filter("confidence > known")
        .drop("known")
    )


def _url_parts() -> list[Column]:
    """Extract the host, path and query from ``url``."""
    url = F.coalesce("url", F.lit(""))
    return [
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    ]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(tokens: Column) -> Column:
    return F.md5(F.array_join(tokens, " "))
