"""Tests that product pair affinity stays exact for very large baskets."""

from random import Random

from tests.compare import assert_results_equal, run_sql
from tests.shops import item, order
from tillwise.plans.sales.baskets import product_pair_affinity
from tillwise.plans.sales.sql import PRODUCT_PAIR_AFFINITY


def make_shop_from_baskets(make_shop, baskets: list[list[int]]) -> str:
    items = [
        item(1, order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return make_shop(
        raw_orders=[order(order_id, 1) for order_id in range(len(baskets))],
        raw_order_items=items,
    )


def test_oversized_basket_is_fully_counted_without_generating_all_pairs(
    spread_spark, make_shop
):
    data_dir = make_shop_from_baskets(
        make_shop, [list(range(100_000)), *[[1, 2, 2]] * 4, *[[3, 4]] * 3]
    )
    assert product_pair_affinity(spread_spark, data_dir).collect() == [
        (1, 2, 5, 5, 5, 1.0, 1.0, 8 / 5)
    ]


def test_finds_pairs_that_occur_only_in_large_baskets(spread_spark, make_shop):
    rng = Random(3)
    large_baskets = [rng.sample(range(40), 30) * 80 for _ in range(8)]
    data_dir = make_shop_from_baskets(
        make_shop, large_baskets + [rng.sample(range(10), 3) for _ in range(30)]
    )
    expected = run_sql(PRODUCT_PAIR_AFFINITY, data_dir)
    assert max(expected["product_a"].to_pylist()) >= 10
    assert_results_equal(product_pair_affinity(spread_spark, data_dir), expected)
