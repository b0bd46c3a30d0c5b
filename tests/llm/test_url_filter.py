"""Tests for URL rules (hand-written cases) and boosted trees (held-out URLs). All URLs are synthetic."""

import random

import numpy as np

from rostrum.llm import jobs
from rostrum.llm.boosting import fit_trees
from rostrum.llm.url_filter import classify_urls, label_by_rules, train_url_model
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df, physical_plan, read_rows

# Each case is (URL, expected host, expected path, expected rule).
CASES = [
    ("http://shop.com/", "shop.com", "/", "com/"),
    ("http://com/x", "com", "/x", "com/"),
    ("http://shop.com", "shop.com", "", None),
    ("http://shop.com?next=/en/", "shop.com", "", None),
    (
        "HTTP://Blog.EXAMPLE.com/en/A#b/c",
        "blog.example.com",
        "/en/A",
        "example.com/en/",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
    (
        "http://a.www.example.com/en/1?x",
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    ("x://É.net/es/\n?u=http://a.com/", "É.net", "/es/\n", "net/es/"),
    ("http://example.net:80/fr/", "example.net:80", "/fr/", None),
    ("http://example.net/fr", "example.net", "/fr", None),
    ("http://a.org/" + "x/." * 50_000, "a.org", "/" + "x/." * 50_000, None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def pages(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string")


def labelled_urls(seed, n):
    """Yield (url, blocked) pairs. Each blocked URL has one signal: digits, query count, path depth or TLD."""
    rng = random.Random(seed)
    for _ in range(n):
        signal = rng.randrange(8)
        domain = "".join(
            rng.choices("a1b2c3" if signal == 0 else "abcdef", k=rng.randint(8, 12))
        )
        query = "&".join(["a=1"] * rng.randint(*((4, 6) if signal == 1 else (0, 2))))
        path = "/page" * rng.randint(*((6, 8) if signal == 2 else (1, 4)))
        yield f"http://{domain}.{'invalid' if signal == 3 else 'example'}{path}?{query}", signal < 4


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[0])]
    input_df = pages(spark, [(n, case[0]) for n, case in rows])
    input_df = with_clashing_columns(
        input_df, "host", "rule", "verdict", "features", "blocked"
    )
    model = train_url_model(label_by_rules(input_df, jobs.URL_RULES))
    classified = classify_urls(input_df, jobs.URL_RULES, model).collect()
    assert_same_rows(
        [row[:4] for row in classified], [(n, *case[1:]) for n, case in rows]
    )
    verdicts_by_rule = {
        host + path: [verdict] for verdict, host, path in jobs.URL_RULES
    }
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, ["allow", "block"])
        for row in classified
    )


def test_model_classifies_held_out_urls_without_python_udfs(spark):
    training_rows = [
        *labelled_urls(0, 3_000),
        (None, True),
        ("http://a.example/", None),
    ]
    model = train_url_model(
        make_df(spark, training_rows, "url string, blocked boolean"), max_urls=2_000
    )
    urls, blocked = zip(*labelled_urls(1, 1_000))
    classified_df = classify_urls(pages(spark, enumerate(urls)), [], model)
    assert not any(
        keyword in physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    is_correct = [
        (row.verdict == "block") == blocked[row.page_id]
        for row in classified_df.collect()
    ]
    assert np.mean(is_correct) > 0.97


def test_tree_scores_match_between_spark_and_numpy(spark):
    features = np.random.default_rng(0).normal(size=(500, 3))
    trees = fit_trees(
        features, ((features[:, 0] > 0) & (features[:, 1] < 1)).astype(int)
    )
    features_df = make_df(
        spark, enumerate(features.tolist()), "n bigint, x array<double>"
    )
    expected = enumerate(trees.log_odds(features).tolist())
    assert_same_rows(features_df.select("n", trees.log_odds_column("x")), expected)


def test_allows_all_urls_without_labels(spark):
    model = train_url_model(label_by_rules(pages(spark, []), jobs.URL_RULES))
    assert classify_urls(pages(spark, []), jobs.URL_RULES, model).isEmpty()
    assert (
        classify_urls(pages(spark, [(1, "http://a.org/")]), [], model).first().verdict
        == "allow"
    )


def test_job_classifies_every_page(spark, medium_dir):
    classified = jobs.url_verdicts(spark, medium_dir).collect()
    page_ids = [row["page_id"] for row in read_rows(medium_dir, "pages")]
    assert sorted(row.page_id for row in classified) == sorted(page_ids)
    assert all(
        (r.verdict == "block") == (r.block_chance > 0.5)
        for r in classified
        if r.rule is None
    )
