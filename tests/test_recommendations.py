"""Tests that recommendations train only on pre-cutoff data and outperform the best-seller baseline."""

import pytest

from tests.compare import assert_results_equal, run_sql
from tests.measure import work_done
from tests.shops import customer, days_ago, item, order
from tillwise.plans.sales.recommendations import product_recommendations
from tillwise.plans.sales.sql import PRODUCT_RECOMMENDATIONS, SCORED_OFFERS

pytestmark = pytest.mark.slow


def test_recommendations_beat_best_seller_baseline_and_log_hit_counts(
    spark, medium_shop, caplog
):
    with caplog.at_level("INFO", "tillwise"):
        hits = product_recommendations(spark, medium_shop).where("is_hit").count()
    sales_rank_expr = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY sales DESC, product_id)"
    )
    baseline_hits = sum(
        run_sql(f"FROM ({SCORED_OFFERS}) QUALIFY {sales_rank_expr} <= 10", medium_shop)[
            "is_hit"
        ].to_pylist()
    )
    assert hits > baseline_hits
    assert f"{hits}, against {baseline_hits} for best sellers" in caplog.text


def test_purchase_at_cutoff_is_held_out_from_training(spark, make_shop):
    shop = make_shop(
        raw_customers=[customer(1), customer(2)],
        raw_products=[(i, None, "Casa", None) for i in (1, 2, 3)],
        raw_orders=[
            order(1, 1, days_ago(40)),
            order(2, 2, days_ago(40)),
            order(3, 1, days_ago(31)),
        ]
        * 2,
        raw_order_items=[item(1, 1, 1), item(2, 2, 2), item(3, 3, 2), item(4, 3, 3)],
    )
    assert sorted(product_recommendations(spark, shop).collect()) == [
        (1, 1, 2, 0.5, 1, True),
        (2, 1, 1, 0.5, 1, False),
    ]


def test_candidates_are_ranked_without_shuffle(spark, spread_spark, make_shop):
    shop = make_shop(
        raw_customers=[customer(i) for i in range(200)],
        raw_products=[(i, None, f"Shelf {i % 5}", None) for i in range(101)],
        raw_orders=[order(i, i % 200, days_ago(20 + i % 97)) for i in range(1000)],
        raw_order_items=[item(i, i, i**3 // 7 % 103) for i in range(1000)],
    )
    with work_done(spark) as top_1_metrics:
        product_recommendations(spark, shop, offers=1).collect()
    with work_done(spark) as top_k_metrics:
        recommendations = product_recommendations(spark, shop).toArrow()
    assert 0 < top_k_metrics.rows_shuffled <= 1.1 * top_1_metrics.rows_shuffled
    assert_results_equal(recommendations, run_sql(PRODUCT_RECOMMENDATIONS, shop))
    assert_results_equal(product_recommendations(spread_spark, shop), recommendations)
