"""Tests for query plan properties that results on small datasets would not reveal."""

import re

import pytest

from tests.compare import assert_results_equal, run_sql, get_job_sql
from tests.measure import work_done
from tests.shops import GUEST_CUSTOMER_ID, days_ago, item, money, order
from tillwise.config import CANCELLED, COMPLETED
from tillwise.plans.churn.features import churn_features
from tillwise.plans.rfm.reports import segment_top_products
from tillwise.plans.sales.products import category_revenue_rollup, product_performance


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_churn_features_prune_columns_and_do_not_force_broadcast(
    spread_spark, odd_shop, plan_of
):
    plan = plan_of(churn_features(spread_spark, odd_shop))
    assert not re.search("ReadSchema: .*(nome|cidade|preco_unit|subtotal)", plan)
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)
    assert "_salt" in plan


def test_segment_top_products_uses_window_group_limit(
    spread_spark, small_shop, plan_of
):
    assert "WindowGroupLimit" in plan_of(segment_top_products(spread_spark, small_shop))


def test_product_performance_limits_task_size_and_counts_hot_customer_once(
    spark, make_shop, monkeypatch
):
    orders = [
        order(
            i,
            GUEST_CUSTOMER_ID if i % 2 else i % 700,
            status=COMPLETED if i % 3 else CANCELLED,
        )
        for i in range(6000)
    ]
    shop = make_shop(
        raw_products=[(i, None, "Casa", None) for i in range(3000)],
        raw_orders=orders,
        raw_order_items=[item(i, i // 3, i // 2 % 2999) for i in range(18_000)],
    )
    monkeypatch.setattr("tillwise.session.ROWS_PER_TASK", 1000)
    assert_results_equal(
        product_performance(spark, shop),
        run_sql(get_job_sql(product_performance), shop),
    )

    items = [item(i, i // 3, i % 11) for i in range(18_000)]
    shop = make_shop(
        raw_products=[(1, None, "Casa", None)], raw_orders=orders, raw_order_items=items
    )
    with work_done(spark) as metrics:
        product_performance(spark, shop).collect()
    assert 0 < metrics.rows_per_task <= 1000


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_category_rollup_sizes_partitions_for_threefold_row_expansion(
    request, make_shop, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    shop = make_shop(
        raw_products=[(1, None, "Casa", None), (2, None, "Moda", None)],
        raw_orders=[order(i, GUEST_CUSTOMER_ID) for i in range(200)],
        raw_order_items=[item(i, i % 200, i % 3) for i in range(18_000)],
    )
    monkeypatch.setattr("tillwise.session.ROWS_PER_TASK", 3000)
    with work_done(spark) as metrics:
        report = category_revenue_rollup(spark, shop).toArrow()
    (rollup_plan,) = [plan for plan in metrics.plans if "Expand" in plan]
    last_shuffle = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\)", rollup_plan.partition("Expand")[2]
    )
    assert last_shuffle and 3 * 18_000 / int(last_shuffle[1]) <= 3000
    assert_results_equal(report, run_sql(get_job_sql(category_revenue_rollup), shop))


def test_category_rollup_counts_duplicate_orders_once_and_keeps_unknown_groups(
    spread_spark, make_shop
):
    duplicate_orders = [order(1, 7), order(1, 7), order(1, 8, days_ago(100))]
    edge_case_items = [
        item(3, 2, None, None, None),
        item(4, 2, 99),
        item(None, 1),
        item(5, None),
        item(6, 3),
    ]
    shop = make_shop(
        raw_products=[(1, None, "Casa", None), (2, None, None, None)],
        raw_orders=[
            *duplicate_orders,
            order(2, 7, at=None),
            order(None, 7),
            order(3, None),
            order(4, 9),
        ],
        raw_order_items=[item(1, 1), item(1, 1), item(2, 1, 2), *edge_case_items],
    )
    report_df = category_revenue_rollup(spread_spark, shop)
    assert ("total", "all", "all", 10, money(100), 2, 2) in report_df.collect()
    assert_results_equal(report_df, run_sql(get_job_sql(category_revenue_rollup), shop))
