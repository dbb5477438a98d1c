"""Filter URLs with explicit rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    ascii_lower,
    packed,
    read_table,
    unpacked,
    with_struct_fields,
)
from shelfwatch.operators.skew import lookup
from shelfwatch.sources.scratch import stored

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate advertising, adult, gambling or pharmacy spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_SUFFIX_TYPES = ("top_level", "domain", "extension")
# Pseudo-count for smoothing a suffix's block rate towards the global rate. Also the minimum support:
# suffixes with fewer URLs are dropped to avoid target leakage.
_SUFFIX_SUPPORT = 10
_TRIGRAM_BUCKETS = 64


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def with_url_parts(urls: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``query`` of each ``url``. All are empty if the URL is null or has no ``://``."""
    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)"
    host, path, query = (F.regexp_extract(url, pattern, group) for group in (1, 2, 3))
    return with_struct_fields(
        urls,
        F.struct(
            ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
        ),
    )


def find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or the first on ties."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def lexical_features() -> dict[str, Column]:
    """Build lexical feature expressions over the columns returned by :func:`with_url_parts`."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.col("query")

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "path_vowels": count_matches(path, "[aeiou]"),
        "parameters": count_matches(query, "[^&]+"),
        "tracking_parameters": count_matches(
            query, "(^|&)(utm_[a-z]+|ref|gclid|fbclid)="
        ),
    }


def _host_trigrams() -> Column:
    """Hash the host's letter trigrams into a bitmask, so that keyword signals generalize to unseen hosts."""

    def set_bucket_bit(mask: Column, trigram: Column) -> Column:
        bucket = F.pmod(F.hash(trigram), _TRIGRAM_BUCKETS)
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bucket)
        )

    return F.aggregate(
        F.regexp_extract_all("host", F.lit("(?=([a-z]{3}))"), 1),
        F.lit(0).cast("long"),
        set_bucket_bit,
    )


def _suffix_keys() -> dict[str, Column]:
    suffixes = (
        F.substring_index("host", ".", -1),
        F.substring_index("host", ".", -2),
        F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1),
    )
    return {
        suffix_type: F.xxhash64(F.lit(suffix_type), suffix)
        for suffix_type, suffix in zip(_SUFFIX_TYPES, suffixes)
    }


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: the global block rate, per-suffix counts and block rates, and the GBT model."""

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None = None

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add the ``features`` vector to parsed URLs. Unknown suffixes fall back to the global block rate."""
        trigram_bits = (
            F.getbit("host_trigrams", F.lit(bucket))
            for bucket in range(_TRIGRAM_BUCKETS)
        )
        features = [*lexical_features().values(), *trigram_bits]
        urls = urls.withColumns(_suffix_keys() | {"host_trigrams": _host_trigrams()})
        for suffix_type in _SUFFIX_TYPES:
            urls = lookup(
                urls,
                self.suffixes.toDF(
                    suffix_type, f"{suffix_type}_urls", f"{suffix_type}_rate"
                ),
                [suffix_type],
            )
            features += [
                F.coalesce(f"{suffix_type}_urls", F.lit(0)),
                F.coalesce(f"{suffix_type}_rate", F.lit(self.block_rate)),
            ]
        return urls.withColumn(
            "features",
            array_to_vector(F.array(*(value.cast("double") for value in features))),
        )

    def with_scores(self, urls: DataFrame) -> DataFrame:
        """Add the predicted probability ``block_score`` to parsed URLs."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.block_rate))
        scored = self.trees.transform(self.with_features(urls))
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_score")
        )


def label_by_keywords(
    urls: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Weakly label an unreviewed crawl: ``blocked`` is true if the host has a keyword, and null if there is no host."""
    has_keyword = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    return with_url_parts(urls.select("url")).select(
        "url", F.when(F.col("host") != "", has_keyword).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, trees: int = 20, depth: int = 4
) -> UrlModel:
    """Fit a model on rows of ``url`` and boolean ``blocked``, ignoring rows with a null label.

    Suffix statistics use all labelled rows. The trees are fitted on a hash-based sample of at most ``max_examples``
    distinct rows. If the sample has only one class, every URL scores the global block rate, or 0 without labels.
    """
    labelled = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).where("label IS NOT NULL")
    global_rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    smoothed_rate = (F.sum("label") + _SUFFIX_SUPPORT * global_rate) / (
        F.count("*") + _SUFFIX_SUPPORT
    )
    suffix_stats = stored(
        with_url_parts(labelled)
        .select(F.explode(F.array(*_suffix_keys().values())).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(F.count("*").alias("urls"), smoothed_rate.alias("rate"))
        .where(F.col("urls") >= _SUFFIX_SUPPORT)
    )
    baseline_model = UrlModel(global_rate, suffix_stats)
    sample = labelled.distinct().orderBy(F.xxhash64("url", "label")).limit(max_examples)
    examples = stored(
        baseline_model.with_features(with_url_parts(sample)).select("features", "label")
    )
    if examples.select("label").distinct().count() < 2:
        return baseline_model
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=0
    )
    return UrlModel(global_rate, suffix_stats, classifier.fit(examples))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to the model.

    Adds ``host``, ``path``, ``rule`` (null if none matches), ``verdict`` and ``block_score``. The model
    blocks URLs scoring above ``threshold``. Null or malformed URLs get an empty host and path and are
    classified by the model. To avoid skew, pages of a hot host or suffix are never shuffled together.
    """
    rule = find_matching_rule(rules)
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = model.with_scores(with_url_parts(packed(pages, "url")))
    classified = scored.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], model_verdict)}
    )
    return unpacked(classified, "host", "path", "rule", "verdict", "block_score")


def cross_validate_by_host(
    labelled: DataFrame, folds: int = 3, **fit_params: int
) -> tuple[float | None, float | None]:
    """Return the precision and recall of blocking, using k-fold cross-validation grouped by host.

    Splitting by URL would only measure host memorization. A metric is ``None`` if its denominator is zero.
    """
    urls_with_folds = with_url_parts(labelled.select("url", "blocked")).withColumn(
        "fold", F.pmod(F.xxhash64("host"), folds)
    )
    confusion_matrix = Counter()
    for is_holdout in (F.col("fold") == fold for fold in range(folds)):
        predictions = filter_urls(
            urls_with_folds.where(is_holdout),
            fit_url_model(urls_with_folds.where(~is_holdout), **fit_params),
        )
        confusion_matrix += {
            row[:2]: row["count"]
            for row in predictions.groupBy("blocked", "verdict").count().collect()
        }
    true_positives = confusion_matrix[True, BLOCK]
    totals = (
        true_positives + confusion_matrix[False, BLOCK],
        true_positives + confusion_matrix[True, ALLOW],
    )
    return tuple(true_positives / total if total else None for total in totals)


def page_url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to a model trained on labelled URLs.

    If no reviewed rows of ``url`` and ``blocked`` are given, labels are derived from spam keywords.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_keywords(pages) if labelled is None else labelled)
    return filter_urls(pages, model, SITE_RULES).drop("url")


MATCHING_SITE_RULES_SQL = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
