"""Allow or block URLs by the longest matching rule, falling back to boosted trees on lexical features.

All row-level logic, including tree scoring, uses built-in Spark expressions.
"""

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.boosting import BoostedTrees, fit_boosted_trees
from keyloom.llm.frames import stage, generate_temp_name, expand_struct
from keyloom.llm.training import bounded_sample, filter_valid_labels
from keyloom.operators.skew import lookup_join

# Hostname keywords that indicate gambling, adult, pharmacy, spam and advertising sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Weight of the prior, in URLs, when smoothing a suffix's block rate toward the overall rate.
_PRIOR_URLS = 20


class Rule(NamedTuple):
    """A `verdict` (allow or block) for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """A fitted URL classifier.

    `suffixes` holds (suffix, urls, blocked) counts over all labelled URLs, and `block_rate` is their overall rate.
    """

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the host from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no host."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def label_by_host_words(
    urls_df: DataFrame, keywords: Iterable[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return weak labels (url, label) for a crawl without reviewed URLs: 1 if the host contains a keyword, else 0."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    return urls_df.select(
        "url", extract_host(F.col("url")).rlike(pattern).cast("int").alias("label")
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_urls: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Fit a URL classifier on (url, label) rows, where label 1 means block.

    Suffix statistics use all rows; the trees are fitted on at most `max_urls` distinct rows. Rows with a null
    URL or label are ignored. A model fitted on empty input blocks nothing.
    """
    labelled_df = filter_valid_labels(labelled_df, "url")
    by_suffix = labelled_df.groupBy(
        _extract_suffix(extract_host(F.col("url"))).alias("suffix")
    )
    suffix_stats_df = stage(
        by_suffix.agg(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
    )
    block_rate = suffix_stats_df.agg(F.sum("blocked") / F.sum("urls")).first()[0] or 0.0
    sample_df = _with_host_and_path(stage(bounded_sample(labelled_df, max_urls)))
    features_df = _with_features(sample_df, suffix_stats_df, block_rate, "features")
    sorted_df = (
        features_df.repartition(1)
        .sortWithinPartitions("url", "label")
        .select("features", "label")
    )
    return UrlModel(
        fit_boosted_trees(stage(sorted_df), n_trees, max_depth),
        suffix_stats_df,
        block_rate,
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` for each row's `url`.

    `rule` is the host and path of the longest matching rule, or null; ties go to the rule listed first.
    `verdict` comes from that rule. If no rule matches, the URL is blocked when its probability exceeds
    `block_threshold`. A URL that is null or lacks `://` has an empty host and path, and is classified by the
    trees. Rows are classified independently.
    """
    features_col = generate_temp_name()
    host = F.col("host")
    path = F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    probability = 1 / (1 + F.exp(-F.expr(model.trees.log_odds(features_col))))

    features_df = _with_features(
        _with_host_and_path(df), model.suffixes, model.block_rate, features_col
    )
    scored_df = features_df.withColumns(
        {"rule": longest_match.rule, "block_probability": probability}
    ).drop(features_col)
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, "block"
    ).otherwise("allow")
    return scored_df.withColumn(
        "verdict", F.coalesce(longest_match.verdict, model_verdict)
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )


def _extract_suffix(host: Column) -> Column:
    """Extract the top-level domain of a host, without the port. Empty for an IP address."""
    return F.regexp_extract(host, r"\.([a-z][a-z0-9-]{0,62})\.?(?::[0-9]*)?\z", 1)


def _with_features(
    df: DataFrame, suffix_stats_df: DataFrame, block_rate: float, output_col: str
) -> DataFrame:
    """Add a struct of lexical features to rows with `url`, `host` and `path`."""
    suffix_col, urls_col, blocked_col = (generate_temp_name() for _ in range(3))
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    url_count = F.coalesce(urls_col, F.lit(0))
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_characters(host, "."),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": _count_characters(host, "-"),
        "url_digit_ratio": _count_characters(url, string.digits)
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count_characters(host, string.digits)
        / F.greatest(F.length(host), F.lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "escapes": _count_characters(url, "%"),
        "suffix_length": F.length(suffix_col),
        "suffix_log_urls": F.log1p(url_count),
        "suffix_block_rate": (
            F.coalesce(blocked_col, F.lit(0)) + _PRIOR_URLS * block_rate
        )
        / (url_count + _PRIOR_URLS),
    }
    joined_df = lookup_join(
        df.withColumn(suffix_col, _extract_suffix(host)),
        suffix_stats_df.toDF(suffix_col, urls_col, blocked_col),
        [suffix_col],
        "left",
    )
    feature_struct = F.struct(
        *(value.cast("double").alias(feature) for feature, value in features.items())
    )
    return expand_struct(joined_df, F.struct(feature_struct.alias(output_col))).drop(
        suffix_col, urls_col, blocked_col
    )


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a text, in bits."""

    def add_term(acc, character):
        probability = (
            F.length(text) - F.length(F.replace(text, character, F.lit("")))
        ) / F.length(text)
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""), F.lit(0.0), add_term
    )
