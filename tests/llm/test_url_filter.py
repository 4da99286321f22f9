"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from meterflow.llm import queries
from meterflow.llm.queries_sql import SITE_RULE_VERDICTS
from meterflow.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules
from tests.llm.builders import CONFLICTING_COLUMN_NAMES, TextGenerator, make_df
from tests.support import collect_sorted_tuples


def pages(spark, urls, ids=None):
    rows = zip(range(len(urls)) if ids is None else ids, urls)
    df = make_df(spark, {"page_id": pa.int64(), "url": pa.string()}, rows)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def make_labelled_urls_df(spark, rows):
    return make_df(spark, {"url": pa.string(), "verdict": pa.string()}, rows)


def make_gambling_urls(seed, count):
    """Yield (url, verdict) pairs, blocking only URLs that contain both "free" and "poker"."""
    rng = TextGenerator(seed).dice
    for _ in range(count):
        host = rng.choice(["free", "daily", "city"])
        topic = rng.choice(["poker", "news", "maps"])
        url = f"https://{host}.example.test/{topic}/{rng.randrange(9999)}?{rng.choice('abcdef')}"
        yield url, BLOCK if (host, topic) == ("free", "poker") else ALLOW


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "://NET/fr/": ("net", "/fr/", "net/fr/", BLOCK),
        "http://É.net/FR/\n": ("É.net", "/FR/\n", None, ALLOW),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "http://a.org#http://a.net/es/": ("a.org", "", None, ALLOW),
        "http://a.org/" + "x/" * 50_000: ("a.org", "/" + "x/" * 50_000, None, ALLOW),
    }
    actual = collect_sorted_tuples(
        classify_urls(pages(spark, list(cases)), queries.SITE_RULES)
    )
    assert [row[1:5] for row in actual] == list(cases.values())


def test_mines_multi_token_rule_and_classifies_unseen_urls(spark):
    labelled_df = make_labelled_urls_df(
        spark,
        [*make_gambling_urls(1, 900), (None, None), ("http://free/poker", "unsure")],
    )
    rules = collect_sorted_tuples(
        mine_rules(labelled_df).where(F.col("verdict") == BLOCK), "tokens", "confidence"
    )
    assert rules == [(["host:free", "path:poker"], 1.0)]
    urls, verdicts = zip(
        *make_gambling_urls(2, 200), ("http://free.listed.test/poker", ALLOW)
    )
    unseen_df = pages(spark, [urls[0], *urls, urls[-1]], [None, *range(201), 200])
    actual = collect_sorted_tuples(
        classify_urls(unseen_df, [SiteRule(ALLOW, "listed.test")], labelled_df)
    )
    assert [row[4] for row in actual] == [verdicts[0], *verdicts, ALLOW]


def test_frequent_long_url_yields_only_single_token_rules(spark):
    long_url = "http://a.test/" + "/".join(TextGenerator(3).vocabulary[:38])
    labelled_df = make_labelled_urls_df(
        spark, [(long_url, BLOCK)] * 50 + [("http://b.other/", ALLOW)] * 100
    )
    assert [
        len(tokens)
        for (tokens,) in collect_sorted_tuples(mine_rules(labelled_df), "tokens")
    ] == [1] * 42


def test_mines_rule_from_tokens_at_both_ends_of_long_url(spark):
    words = iter(TextGenerator(4, vocabulary=9000).vocabulary)
    rows = [
        (f"http://{host}/{'-'.join(next(words) for _ in range(20))}?{topic}", verdict)
        for host, topic, verdict in 20
        * [("free", "poker", BLOCK), ("free", "news", ALLOW), ("city", "poker", ALLOW)]
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, rows)).where(
        F.col("verdict") == BLOCK
    )
    expected = [(["host:free", "query:poker"], 1.0, 1 / 3)]
    assert (
        collect_sorted_tuples(rules_df, "tokens", "confidence", "support") == expected
    )


def test_rules_match_brute_force_for_frequent_long_url_with_common_tokens(spark):
    gen = TextGenerator(5)
    words = gen.vocabulary[:40]
    rows = [(words, BLOCK)] * 10 + [
        (gen.dice.sample(words, 2), ALLOW) for _ in range(600)
    ]
    # Three-word itemsets occur only in the long URL, so a fourth word cannot increase confidence.
    counts = Counter(
        (tokens, verdict)
        for segments, verdict in rows
        for size in (1, 2, 3)
        for tokens in combinations(sorted(f"path:{word}" for word in segments), size)
    )

    def confidence(tokens, verdict):
        return counts[tokens, verdict] / max(
            counts[tokens, ALLOW] + counts[tokens, BLOCK], 1
        )

    expected = sorted(
        (list(tokens), verdict, rule_confidence, count / len(rows))
        for (tokens, verdict), count in counts.items()
        if count >= 5 and (rule_confidence := confidence(tokens, verdict)) >= 0.9
        if all(
            rule_confidence > confidence(subset, verdict)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    )
    labelled_df = make_labelled_urls_df(
        spark,
        [("http:///" + "/".join(segments), verdict) for segments, verdict in rows],
    )
    actual = collect_sorted_tuples(
        mine_rules(labelled_df), "tokens", "verdict", "confidence", "support"
    )
    assert sorted(actual) == expected and {2, 3} <= {len(rule[0]) for rule in expected}


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir, plan_of):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = sorted(connection.execute(SITE_RULE_VERDICTS).fetchall())
    classified_df = queries.url_filter(spark, data_dir)
    actual = collect_sorted_tuples(classified_df)
    assert [(*row[:4], row[3] and row[4]) for row in actual] == expected
    assert {row[4] for row in actual if not row[3]} == {ALLOW, BLOCK}
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(classified_df)
    )
