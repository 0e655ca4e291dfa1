"""Tests for Bloom filter cascades and URL rules against plain Python reference implementations."""

import random

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tillwise.llm.bloom_cascade import build_cascades, with_matching_keys
from tillwise.llm.jobs import URL_RULES
from tillwise.llm.url_filter import with_verdicts
from tillwise.session import create_small_dataframe

RULE_SCHEMA = "verdict string, host string, path string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )
    verdicts_df = with_verdicts(
        pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA), **options
    )
    return [tuple(row[2:]) for row in sorted(verdicts_df.collect())]


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(300_000).select(
        F.concat(F.lit("key "), "id").alias("key"), "id"
    )
    (cascade,) = build_cascades(
        universe_df.where("id % 50 = 0").select("key"), universe_df.select("key")
    )
    levels = cascade.first().levels
    matched_df = with_matching_keys(
        universe_df, "found", F.array("key"), [cascade]
    ).where("size(found) > 0")
    assert sorted(row.id for row in matched_df.select("id").collect()) == list(
        range(0, 300_000, 50)
    )
    assert len(levels) >= 3
    assert sum(64 * len(level.words) for level in levels) < 20 * 6000


def test_cascade_exceeding_max_bytes_is_split_and_stays_exact(spark):
    cascades = build_cascades(spark.range(0, 2000, 5), spark.range(2000), max_bytes=240)
    pairs_df = spark.range(0, 2000, 2).selectExpr("array(id, id + 1, NULL) AS pair")
    matches = (
        with_matching_keys(pairs_df, "found", F.col("pair"), cascades)
        .select(F.explode("found"))
        .collect()
    )
    assert sorted(key for (key,) in matches) == list(range(0, 2000, 5))
    assert len(cascades) > 1
    assert all(
        sum(8 * len(level.words) for level in cascade.first().levels) <= 240
        for cascade in cascades
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    long_path = "/es/" + "x" * 1_000_000
    cases = [
        (None, ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        ("example.org/es/", ("", "", None, "allow")),
        (
            "HTTP://A.Example.ORG/es/1?x#y",
            ("a.example.org", "/es/1", "example.org/es/", "block"),
        ),
        ("http://example.org/ES/", ("example.org", "/ES/", "org/", "allow")),
        (
            "http://example.org/en/1",
            ("example.org", "/en/1", "example.org/en/1", "block"),
        ),
        (
            "http://example.org/en/1",
            ("example.org", "/en/1", "example.org/en/1", "block"),
        ),
        ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
        (
            "http://example.org?next=http://a.com/de/",
            ("example.org", "", None, "allow"),
        ),
        ("http://É.com/de/\nz", ("É.com", "/de/\nz", "com/de/", "block")),
        ("://com/fr/", ("com", "/fr/", "com/fr/", "allow")),
        (
            "http://example.org" + long_path,
            ("example.org", long_path, "example.org/es/", "block"),
        ),
    ]
    assert run_url_filter(spark, [url for url, _ in cases], URL_RULES) == [
        expected for _, expected in cases
    ]


def test_large_rule_set_matches_linear_scan(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        labels = rng.choices(["a", "b", "cc", "ddd", "e"], k=rng.randint(1, max_parts))
        return ".".join(labels), "/" + "".join(
            rng.choices("xyz/", k=rng.randint(0, max_parts))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    pages = [generate_host_and_path(5) for _ in range(3000)]

    def get_expected_row(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "review"))[2:]

    urls = [f"https://{host}{path}" for host, path in pages]
    assert run_url_filter(spark, urls, rules, unlisted="review") == [
        get_expected_row(*page) for page in pages
    ]


def test_handles_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("block", "NET", None),
        ("block", None, "/"),
        (None, "org", "/"),
        ("block", "or", "g/"),
        ("block", "", ""),
    ]
    urls = ["http://a.net", "http://org/", None]
    assert [row[2:] for row in run_url_filter(spark, urls, rules)] == [
        ("net", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    assert run_url_filter(spark, urls[:1], []) == [("a.net", "", None, "allow")]
    assert run_url_filter(spark, [], rules) == []


def test_preserves_columns_and_plan_has_no_join_python_udf_or_filter_copy(spark):
    pages_df = with_conflicting_columns(
        spark.range(5).selectExpr(
            "concat('http://a.com/de/', id) AS url", "1 AS verdict"
        )
    )
    verdicts_df = with_verdicts(
        pages_df, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    )
    assert verdicts_df.columns == [
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert all(
        row["verdict"] == "block" and row["listed"] == "listed"
        for row in collect_rows(verdicts_df)
    )
    plan = (
        verdicts_df.select("rule", "verdict")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Join", "Python", "_levels"))
