"""Tests for URL rules and the URL classifier. All hosts and labels are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.urls import (
    MATCHING_SITE_RULES_SQL,
    SITE_RULES,
    UrlModel,
    UrlRule,
    entropy,
    filter_urls,
    fit_url_model,
    page_url_verdicts,
    cross_validate_by_host,
    with_url_parts,
)
from tests.llm.corpus import (
    assert_agrees_with_sql,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
)
from tests.support import data_dir

LABELLED_URL_SCHEMA = "url string, blocked boolean"
EXPECTED_URL_PARTS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "http://a.com": ("a.com", "", None),
    "http://a.com?x=/en/": ("a.com", "", None),
    "HTTP://WWW.Example.COM/en/A?b#c": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    "http://m.example.com/en/#x": ("m.example.com", "/en/", "example.com/en/"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "x://É.net/es/\n?u=http://b.com/": ("É.net", "/es/\n", "net/es/"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None),
    "http://a.org/" + "é9/" * 30_000: ("a.org", "/" + "é9/" * 30_000, None),
}


def _generate_labelled_urls(rng, count):
    for _ in range(count):
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 12)))
        tld = rng.choice(["org", "net"])
        if rng.random() < 0.3:
            yield f"http://{name}{rng.getrandbits(20)}.{tld}/r?a={rng.getrandbits(40)}&b=1", True
        else:
            tld = rng.choice([tld] * 4 + ["spam"])
            yield f"https://{name}.{tld}/news/{name}.html", tld == "spam"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *_generate_labelled_urls(random.Random(4), 600),
        (None, False),
        ("http://a.org/", None),
    ]
    return fit_url_model(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA).coalesce(2),
        max_examples=400,
        trees=4,
        depth=3,
    )


def test_held_out_accuracy(spark, model):
    holdout_df = spark.createDataFrame(
        list(_generate_labelled_urls(random.Random(5), 200)), LABELLED_URL_SCHEMA
    ).coalesce(1)
    assert (
        filter_urls(holdout_df, model).where("(verdict = 'block') = blocked").count()
        >= 196
    )


def _compute_reference_features(url):
    def shannon_entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    _, host, path, query, _ = urlsplit(url)
    param_names = [
        parameter.partition("=")[0] for parameter in query.split("&") if parameter
    ]
    return [
        *map(len, (url, host, path, host.split("."), path.strip("/").split("/"))),
        host.count("-"),
        *(sum(map(str.isdigit, text)) / len(text) for text in (url, host)),
        *map(shannon_entropy, (url, host)),
        sum(map(path.count, "aeiou")),
        len(param_names),
        sum(
            name.startswith("utm_") or name in ("ref", "gclid", "fbclid")
            for name in param_names
        ),
    ]


def _get_leaf_value(tree, features):
    """Return a tree's prediction by parsing its debug string and skipping branches whose condition fails."""
    skipped_depth = math.inf
    for line in tree.toDebugString.splitlines()[1:]:
        if (depth := len(line) - len(line.lstrip())) > skipped_depth:
            continue
        if "Predict" in line:
            return float(line.split()[-1])
        feature_index, op, threshold = re.search(
            r"feature (\d+) (<=|>) (.+)\)", line
        ).groups()
        skipped_depth = (
            math.inf
            if (features[int(feature_index)] <= float(threshold)) == (op == "<=")
            else depth
        )


def test_features_and_scores_match_reference_implementation(spark, model):
    urls = [
        *_generate_labelled_urls(random.Random(7), 30),
        ("http://a-b.c9.spam/x/y/z.php?utm_source=1&ref=2&q=3", True),
    ]
    pages_df = spark.createDataFrame(urls, LABELLED_URL_SCHEMA).coalesce(1)
    scores = collect_by_id(filter_urls(pages_df, model), "url")
    for row in model.with_features(with_url_parts(pages_df)).collect():
        expected_features, features = (
            _compute_reference_features(row.url),
            row.features.toArray().tolist(),
        )
        assert features[: len(expected_features)] == pytest.approx(expected_features)
        margin = math.sumprod(
            model.trees.treeWeights,
            [_get_leaf_value(tree, features) for tree in model.trees.trees],
        )
        assert scores[row.url].block_score == pytest.approx(
            1 / (1 + math.exp(-2 * margin))
        )


def test_rules_handle_edge_case_urls_duplicates_and_conflicting_columns(spark, model):
    pages_df = spark.createDataFrame(
        list(enumerate(EXPECTED_URL_PARTS)), "page_id long, url string"
    ).coalesce(1)
    rows_by_id = collect_by_id(
        filter_urls(
            create_df_with_duplicates_and_conflicts(
                pages_df, "host", "features", "prediction"
            ),
            model,
            SITE_RULES,
        ),
        "page_id",
    )
    assert {
        row.url: (row.host, row.path, row.rule) for row in rows_by_id.values()
    } == EXPECTED_URL_PARTS
    verdicts = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    for row in rows_by_id.values():
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )
        assert row.features == "extra"


def test_untrained_model_allows_all_urls(spark):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA).coalesce(1)
    untrained_model = fit_url_model(empty_df)
    assert (
        filter_urls(spark.sql("SELECT 'http://a.org/' AS url"), untrained_model)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(empty_df, untrained_model).collect() == []


def test_host_keyword_generalizes_to_unseen_hosts(spark):
    # Blocked hosts differ from the others only in the order of six of their letters.
    rng = random.Random(6)
    hosts = [
        ("".join(rng.choices("bdfgh", k=5)), rng.choice(["casino", "nasoic"]))
        for _ in range(300)
    ]
    rows = [
        (f"http://{name}-{word}.org/{page}", word == "casino")
        for name, word in hosts
        for page in "ab"
    ]
    assert (
        min(
            cross_validate_by_host(
                spark.createDataFrame(rows, LABELLED_URL_SCHEMA).coalesce(1),
                folds=2,
                trees=2,
            )
        )
        > 0.9
    )


def test_first_rule_wins_length_tie_and_score_at_threshold_is_allowed(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "a.org", "/")]
    pages_df = spark.sql(
        "SELECT explode(array('http://a.org/ab', 'http://a.net/')) AS url"
    )
    verdicts_df = filter_urls(pages_df, UrlModel(0.5, pages_df), rules).select(
        "rule", "verdict"
    )
    assert list(map(tuple, verdicts_df.collect())) == [
        ("org/ab", "block"),
        (None, "allow"),
    ]


def test_entropy(spark):
    assert tuple(
        spark.range(1)
        .select(*(entropy(F.lit(text)) for text in ("", "aa", "aab😀")))
        .first()
    ) == (0, 0, 1.5)


def test_page_url_verdicts_matches_reference_sql(spark):
    assert_agrees_with_sql(
        page_url_verdicts(spark, data_dir("sf0.001")), MATCHING_SITE_RULES_SQL, "pages"
    )
