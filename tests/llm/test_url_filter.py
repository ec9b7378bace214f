"""Tests that allow/block list rules match their definition and mined rules match brute force. URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from shelflens.llm import queries, queries_sql, url_filter
from tests.llm.corpus import assert_columns_match_sql, with_conflicting_columns
from tests.support.tables import create_df, collect_tuples


def _labelled_urls():
    rng, rows = Random(0), set()
    for _ in range(400):
        prefix = rng.choice(["free", "city", "best"])
        topic = rng.choice(["bets", "news", "pills"])
        is_blocked = topic == "pills" or (prefix, topic) == ("free", "bets")
        rows.add(
            (
                f"http://{prefix}-{topic}.test/{rng.choice('abc')}/{rng.randrange(40)}",
                is_blocked,
            )
        )
    return [
        (url, "block" if is_blocked else "allow") for url, is_blocked in sorted(rows)
    ]


def _pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )


def _labelled_urls_df(spark, rows):
    return create_df(spark, "url string, verdict string", rows)


@pytest.mark.parametrize("basket_tokens", [url_filter.BASKET_TOKENS, 3])
def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    spark, monkeypatch, basket_tokens
):
    monkeypatch.setattr(url_filter, "BASKET_TOKENS", basket_tokens)
    blocked_counts = Counter()
    total_counts = Counter()
    for url, verdict in _labelled_urls():
        host, path = url.removeprefix("http://").split("/", 1)
        tokens = sorted(
            [
                *map("host:{}".format, re.split(r"\W", host)),
                *map("path:{}".format, path.split("/")),
            ]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if verdict == "block" else [])
    candidate_rules = [
        rule
        for rule, count in blocked_counts.items()
        if count >= 5 and count >= 0.95 * total_counts[rule]
    ]
    expected = [
        rule
        for rule in candidate_rules
        if not any(set(other) < set(rule) for other in candidate_rules)
    ]
    assert {("host:pills",), ("host:bets", "host:free")} <= set(expected)
    mined_rules_df = url_filter.mine_rules(
        _labelled_urls_df(
            spark, 2 * _labelled_urls() + [(None, "block"), ("x://y", None)]
        )
    )
    assert collect_tuples(mined_rules_df, "rule") == sorted(
        ((list(rule),) for rule in expected), key=repr
    )


def test_listed_rules_take_precedence_and_edge_case_rows_are_classified(spark):
    long_url = (
        "http://" + "a." * 20_000 + "pills.test/" + "/".join(map(str, range(20_000)))
    )
    urls = [
        "http://FREE.bets.x/",
        "http://bets.x/free",
        "http://pills.ok/",
        "http://a.tie/",
        None,
        "",
        "pills",
    ]
    urls.append(long_url)
    rules = [
        ("allow", "OK", "/"),
        ("allow", "tie", "/"),
        ("block", "tie", "/"),
        ("block", None, "/"),
    ]
    pages_df = _pages_df(spark, [*enumerate(urls), (0, urls[0]), (None, urls[1])])
    verdicts_df = url_filter.classify_urls(
        pages_df,
        url_filter.create_rules_df(spark, rules),
        _labelled_urls_df(spark, _labelled_urls()),
    )
    assert collect_tuples(verdicts_df, "page_id", "rule", "verdict", "mined_rule") == [
        *2 * [(0, None, "block", "host:bets host:free")],
        (1, None, "allow", None),
        (2, "ok/", "allow", None),
        (3, "tie/", "block", None),
        *[(page_id, None, "allow", None) for page_id in (4, 5, 6)],
        (7, None, "block", "host:pills"),
        (None, None, "allow", None),
    ]


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "http://spam.test/" + "/".join(map(str, range(100, 160)))
    labelled_urls = [(f"{template}?{n}", "block") for n in range(10)] + [
        ("http://fine.test/100", "allow")
    ]
    assert (["host:spam"],) in collect_tuples(
        url_filter.mine_rules(_labelled_urls_df(spark, labelled_urls)), "rule"
    )


def test_single_token_rules_are_not_combined(spark):
    template = "http://spam.test/" + "/".join(map(str, range(2000)))
    labelled_urls = [(f"{template}?{n}", "block") for n in range(10)] + [
        ("http://fine.test/0", "allow")
    ]
    mined_rules_df = url_filter.mine_rules(_labelled_urls_df(spark, labelled_urls))
    expected = {("host:spam",), *((f"path:{n}",) for n in range(1, 2000))}
    assert {
        tuple(rule) for (rule,) in collect_tuples(mined_rules_df, "rule")
    } == expected


def test_query_applies_listed_rules(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert_columns_match_sql(verdicts_df, queries_sql.LISTED_URL_RULES_SQL, corpus_dir)
    listed_rules = {(host + path, verdict) for verdict, host, path in queries.URL_RULES}
    assert set(collect_tuples(verdicts_df, "rule", "verdict")) <= listed_rules | {
        (None, "allow"),
        (None, "block"),
    }
