"""Classify URLs with allow/block lists and association rules mined from labelled URLs, using only the DataFrame API.

FP-growth finds frequent token itemsets among blocked URLs. Itemsets with enough support and confidence across all
labelled URLs become rules (Liu et al., 1998). Each rule is indexed by its rarest token (its anchor), so a URL is
compared only with rules that could match it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.joins import lookup_join, semi_join, anti_join
from shelflens.operators.ranking import first_per_key
from shelflens.workspace import materialize, materialize_and_observe

ALLOW, BLOCK = "allow", "block"

# Maximum tokens per basket, since FP-growth enumerates every subset of a frequent basket.
BASKET_TOKENS = 12

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_COLUMNS = ["rule", "anchor", "support", "confidence"]


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Split the host, path and query into distinct letter or digit tokens, such as ``host:example`` or ``path:en``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Prefer reading long lists from a file."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rule_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def match_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` for each distinct URL that matches a ``(verdict, host, path)`` rule.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to the longer host, then to ``block``. Rules containing nulls are ignored.
    """
    rules = rules.select(
        "verdict", _ascii_lower("host").alias("domain"), "path"
    ).dropna()
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    url_domains = urls.select("url", extract_host("url").alias("host")).select(
        "url", F.explode(domains).alias("domain")
    )
    matches = lookup_join(url_domains, rules, "domain").filter(
        extract_path("url").startswith(F.col("path"))
    )
    precedence = [
        F.length("rule").desc(),
        F.length("domain").desc(),
        F.col("verdict").desc(),
    ]
    best_matches = first_per_key(
        matches.withColumn("rule", F.concat("domain", "path")), "url", precedence
    )
    return best_matches.select("url", "rule", "verdict")


def _materialize_model(rows: DataFrame) -> DataFrame:
    """Materialize frequent tokens or itemsets as one file. Their size is bounded by support, not by URL count."""
    return materialize(rows.repartition(1))


def _join_contained_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules that are subsets of its ``tokens``, using the inverted index on rule anchors."""
    # Keep only tokens that appear in a rule, to avoid quadratic cost on very long URLs.
    group_columns = [name for name in rows.columns if name != "tokens"]
    vocabulary = rules.select(F.explode("rule").alias("token")).distinct()
    matched_tokens = lookup_join(
        rows.select(*group_columns, F.explode("tokens").alias("token")),
        _materialize_model(vocabulary),
        "token",
    )
    postings = matched_tokens.groupBy(*group_columns).agg(
        F.collect_list("token").alias("tokens")
    )
    candidates = lookup_join(
        postings.withColumn("anchor", F.explode("tokens")), rules, "anchor"
    )
    return candidates.filter(F.size(F.array_except("rule", "tokens")) == 0)


def _split_large_baskets(baskets: DataFrame, max_rule_tokens: int) -> DataFrame:
    """Return each basket's ``tokens`` as ``items``, expanding oversized baskets into combinations of their slices.

    Every itemset of up to ``max_rule_tokens`` tokens is contained in some combination, so no frequent one is missed.
    """
    slice_size = max(BASKET_TOKENS // max_rule_tokens, 1)
    last_slice = F.col("last")
    n_slices = F.greatest(
        F.ceil(F.size("tokens") / slice_size).cast("int"), F.lit(max_rule_tokens)
    )
    combinations = baskets.withColumns(
        {"last": F.lit(-1), "items": F.slice("tokens", 1, 0)}
    )
    for n_remaining in range(max_rule_tokens, 0, -1):
        combinations = combinations.withColumn(
            "last", F.explode(F.sequence(last_slice + 1, n_slices - n_remaining))
        )
        combinations = combinations.withColumn(
            "items",
            F.concat(
                "items", F.slice("tokens", last_slice * slice_size + 1, slice_size)
            ),
        )
    return combinations.select("items")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are proper supersets of another rule."""
    masks = F.sequence(F.lit(0), F.pow(2, F.size("rule")).cast("int") - 2)
    subset = F.filter("rule", lambda _, i: F.getbit("mask", i) == 1)
    subsets = rules.withColumn("mask", F.explode(masks)).select(
        F.col("rule").alias("whole"), subset.alias("rule")
    )
    return anti_join(
        rules,
        semi_join(subsets, rules, "rule").select(F.col("whole").alias("rule")),
        "rule",
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine ``(rule, anchor, support, confidence)`` from the distinct, non-null ``(url, verdict)`` rows.

    A rule is a sorted set of up to ``max_rule_tokens`` tokens. It must match at least ``min_urls`` blocked URLs and
    a ``min_support`` fraction of all blocked URLs, at least ``min_confidence`` of its matches must be blocked, and
    no proper subset of it may be a rule. The result is empty if there are too few blocked URLs.
    """
    is_blocked = F.col("verdict") == BLOCK
    urls = labelled.select("url", "verdict").dropna().distinct()
    examples, n_blocked = materialize_and_observe(
        urls.select(
            F.sha2("url", 256).alias("example"),
            "verdict",
            tokenize_url("url").alias("tokens"),
        ),
        F.count_if(is_blocked),
    )
    min_count = max(min_urls, min_support * n_blocked, 1)
    counts = [F.count_if(is_blocked).alias("n_blocked"), F.count("*").alias("n_urls")]
    confidence = F.col("n_blocked") / F.col("n_urls")
    postings = examples.select("example", "verdict", F.explode("tokens").alias("token"))
    frequent_tokens = _materialize_model(
        postings.groupBy("token").agg(*counts).filter(F.col("n_blocked") >= min_count)
    )

    sorted_tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    # A token that is a rule by itself makes all its supersets redundant, so put it in a separate basket.
    basket_key = F.struct(
        "example", F.when(confidence >= min_confidence, F.col("token")).alias("alone")
    ).alias("basket")
    pruned_baskets = materialize(
        lookup_join(postings, frequent_tokens, "token")
        .groupBy(basket_key, "verdict")
        .agg(sorted_tokens)
    )
    baskets, n_baskets = materialize_and_observe(
        _split_large_baskets(pruned_baskets.filter(is_blocked), max_rule_tokens),
        F.count("*"),
    )
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(n_baskets, min_count))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        F.size("items") <= max_rule_tokens
    )
    rule_tokens = itemsets.select(
        F.sort_array("items").alias("rule"), F.explode("items").alias("token")
    )
    rarest_token = F.min(F.struct("n_urls", "token"))["token"].alias("anchor")
    candidates = _materialize_model(
        lookup_join(rule_tokens, frequent_tokens, "token")
        .groupBy("rule")
        .agg(rarest_token)
    )

    # Pre-aggregate identical baskets so that each is matched against the candidates only once.
    basket_counts = pruned_baskets.groupBy("tokens").agg(
        F.min("basket").alias("basket"), *counts
    )
    sums = [F.sum(name).alias(name) for name in ("n_blocked", "n_urls")]
    rule_counts = (
        _join_contained_rules(basket_counts, candidates)
        .groupBy("rule", "anchor")
        .agg(*sums)
    )
    strong_rules = _materialize_model(
        rule_counts.filter(
            (F.col("n_blocked") >= min_count) & (confidence >= min_confidence)
        )
        .withColumns(
            {
                "support": F.col("n_blocked") / max(n_blocked, 1),
                "confidence": confidence,
            }
        )
        .select(*_RULE_COLUMNS)
    )
    return _materialize_model(_drop_redundant_rules(strong_rules))


def match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence ``(digest, mined_rule, confidence)`` per matching URL, keyed by its SHA-256."""
    matches = _join_contained_rules(
        urls.select(
            F.sha2("url", 256).alias("digest"), tokenize_url("url").alias("tokens")
        ),
        rules,
    )
    best_matches = first_per_key(
        matches, "digest", [F.col("confidence").desc(), F.col("support").desc(), "rule"]
    )
    return best_matches.select(
        "digest", F.array_join("rule", " ").alias("mined_rule"), "confidence"
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    labelled: DataFrame | None = None,
    **mining_options,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    A match in ``listed_rules`` takes precedence. Other URLs are blocked if they match a rule from :func:`mine_rules`,
    which is run with ``mining_options`` on the ``labelled`` URLs or, by default, on the listed rules' verdicts.

    Returns ``page_id``, ``host``, ``path``, the listed ``rule`` or null, and ``verdict``, plus ``mined_rule`` and
    ``confidence`` where a mined rule applied. A URL that is null or lacks ``://`` has an empty host and path and no
    tokens. Every row is classified, including those with null or duplicate ids. Other columns are ignored.
    """
    page_urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = page_urls.select("url").distinct()
    urls = materialize(urls.join(match_listed_rules(urls, listed_rules), "url", "left"))
    mined_rules = mine_rules(urls if labelled is None else labelled, **mining_options)
    mined_matches = match_mined_rules(urls.filter(F.col("rule").isNull()), mined_rules)
    url_matches = urls.withColumn("digest", F.sha2("url", 256)).join(
        mined_matches, "digest", "left"
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    return lookup_join(page_urls, url_matches, "url").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )
