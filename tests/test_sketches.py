"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from tests.compare import assert_results_equal, index_by_key, collect_rows, run_sql
from tillwise.plans.approx.sketches import (
    approx_active_customers,
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_rfm_scores,
    find_frequent_ids,
)
from tillwise.plans.rfm.scoring import MEASURES
from tillwise.plans.rfm.sql import RFM_BASE
from tillwise.plans.staging.sql import STAGING_CTES


@pytest.fixture(params=["large_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_rfm_scores_match_percentile_rank_within_tolerance(spark, shop):
    scored = approx_rfm_scores(spark, shop).toArrow()
    columns = ["customer_id", *MEASURES.values()]
    assert_results_equal(
        scored.select(columns), run_sql(RFM_BASE, shop).select(columns)
    )
    for score_col, measure_col in MEASURES.items():
        values = sorted(scored[measure_col].drop_null().to_pylist())
        pairs = set(
            zip(
                scored[measure_col].to_pylist(),
                scored[score_col].to_pylist(),
                strict=True,
            )
        )
        assert len(pairs) == len(dict(pairs))
        for value, score in pairs:
            fraction_below = (
                1 if value is None else bisect_left(values, value) / len(values)
            )
            assert (
                floor(1 + 5 * (fraction_below - 0.01))
                <= score
                <= min(5, floor(1 + 5 * (fraction_below + 0.01)))
            )


def test_distinct_customer_counts_are_within_five_percent(spark, shop):
    periods_expr = "['all', strftime(order_date, '%Y'), strftime(order_date, '%Y-%m'), strftime(order_date, '%Y-%m-%d')]"
    sql = f"""
        WITH {STAGING_CTES} SELECT period, count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, unnest({periods_expr}) AS period FROM dated) GROUP BY period"""
    exact = index_by_key(run_sql(sql, shop), "period")
    estimated = index_by_key(approx_active_customers(spark, shop), "period")
    assert estimated.keys() == exact.keys()
    for period, row in estimated.items():
        assert row["grain"] == {3: "all", 4: "year", 7: "month", 10: "day"}[len(period)]
        assert row["orders"] == exact[period]["orders"]
        assert row["active_customers"] == pytest.approx(
            exact[period]["customers"], rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_error(spark, shop):
    sql = f"""
        WITH {STAGING_CTES} SELECT period, list(order_total ORDER BY order_total) AS totals
        FROM (SELECT *, unnest(['all', coalesce(strftime(order_date, '%Y-%m'), 'unknown')]) AS period FROM delivered)
        WHERE order_total IS NOT NULL GROUP BY period"""
    exact = index_by_key(run_sql(sql, shop), "period")
    estimated = index_by_key(approx_order_value_quantiles(spark, shop), "order_month")
    assert estimated.keys() == exact.keys()
    for month, row in estimated.items():
        totals = exact[month]["totals"]
        assert row["orders"] == len(totals)
        for percentile in (50, 90, 99):
            lower_rank, upper_rank = (
                bisect_fn(totals, row[f"p{percentile}"])
                for bisect_fn in (bisect_left, bisect_right)
            )
            tolerance = 0.002 * len(totals) + 1
            assert lower_rank < upper_rank
            assert (
                lower_rank - tolerance
                <= len(totals) * percentile / 100
                <= upper_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, shop):
    heavy_hitters_df = approx_heavy_hitters(spark, shop)
    for dimension, table in {"product": "items", "customer": "placed"}.items():
        sql = f"WITH {STAGING_CTES} SELECT {dimension}_id AS id, count(*) AS n FROM {table} WHERE id IS NOT NULL GROUP BY id"
        exact = {row["id"]: row["n"] for row in collect_rows(run_sql(sql, shop))}
        estimated, total = index_by_key(
            heavy_hitters_df.where(heavy_hitters_df.dimension == dimension), "key_value"
        ), sum(exact.values())
        assert {
            key for key, count in exact.items() if count >= 0.005 * total
        } <= estimated.keys()
        for key, row in estimated.items():
            assert row["total_rows"] == total
            assert exact[key] >= 0.004 * total
            assert abs(row["estimated_rows"] - exact[key]) <= ceil(0.001 * total)


def test_finds_frequent_id_when_cardinality_far_exceeds_sketch_capacity(spark):
    df = spark.range(0, 1_000_000, 1, 9).selectExpr("if(id % 200 = 0, -1, id) AS key")
    ((key, estimate, total),) = find_frequent_ids(df, "key", 0.0045).collect()
    assert (key, estimate, total) == (-1, pytest.approx(5000, abs=500), 1_000_000)


@pytest.mark.parametrize(
    "job", [approx_active_customers, approx_heavy_hitters, approx_rfm_scores]
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
