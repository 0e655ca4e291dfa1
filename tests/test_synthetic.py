"""Tests that the synthetic dataset is valid, deterministic and has the expected sizes and distributions."""

import pytest

from tests.compare import assert_results_equal, index_by_key
from tests.shops import days_ago
from tillwise.plans.admin.demo import load_demo_shop, synthetic_order_history
from tillwise.plans.quality.checks import raw_quality_suite
from tillwise.sources.raw import read_raw
from tillwise.sources.schemas import CORE_TABLES
from tillwise.sources.synthetic import (
    STATUS_PERCENT,
    generate_customers,
    generate_orders,
    generate_products,
)
from tillwise.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def demo(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("demo")))
    load_demo_shop(spark, warehouse_dir=warehouse.path)
    return warehouse


@pytest.fixture(scope="module")
def tables(demo):
    return {name: demo.read(name).toArrow().to_pandas() for name in CORE_TABLES}


def test_tables_have_requested_row_counts_and_unique_ids(tables):
    assert [
        len(tables[name]) for name in ("raw_customers", "raw_products", "raw_orders")
    ] == [2000, 15, 15000]
    for name, id_column in CORE_TABLES.items():
        assert tables[name][id_column].is_unique
        assert tables[name].notna().all(axis=None)


def test_generated_tables_pass_quality_suite(demo):
    check_results = index_by_key(raw_quality_suite(demo.spark, demo.path), "check_name")
    assert len(check_results) == 5
    assert all(result["passed"] for result in check_results.values())


def test_orders_have_one_to_five_distinct_products_and_totals_reconcile(tables):
    items = tables["raw_order_items"]
    orders = tables["raw_orders"].set_index("order_id")
    assert set(items.groupby("order_id").size()) == {1, 2, 3, 4, 5}
    assert not items.duplicated(["order_id", "product_id"]).any()
    assert set(items.quantidade) == {1, 2, 3}
    assert (items.subtotal == items.preco_unit * items.quantidade).all()
    assert items.groupby("order_id").subtotal.sum().to_dict() == orders.total.to_dict()


def test_distributions_match_config(tables):
    status_percentages = 100 * tables["raw_orders"].status.value_counts(normalize=True)
    assert status_percentages.to_dict() == pytest.approx(STATUS_PERCENT, abs=1.5)
    assert tables["raw_customers"].is_active.mean() == pytest.approx(0.8, abs=0.03)


def test_thirty_percent_of_customers_have_churned(tables):
    orders = tables["raw_orders"]
    is_old = (orders.created_at < days_ago(90)).groupby(orders.customer_id)
    assert (is_old.all() == is_old.any()).all()
    assert 595 <= is_old.all().sum() <= 600


def test_generated_data_is_independent_of_partitioning(demo, spread_spark):
    customers_df = generate_customers(spread_spark, 2000).repartition(3)
    orders_df, _ = generate_orders(customers_df, generate_products(spread_spark), 15000)
    assert_results_equal(orders_df, demo.read("raw_orders"))


def test_synthetic_history_for_existing_customers_matches_source_order_count(
    spark, small_shop
):
    history_df = synthetic_order_history(spark, small_shop)
    customers_df = read_raw(spark, small_shop, "raw_customers")
    assert (
        history_df.join(customers_df, "customer_id").count()
        == read_raw(spark, small_shop, "raw_orders").count()
    )
