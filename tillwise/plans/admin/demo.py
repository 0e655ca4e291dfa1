"""Synthetic demo data for trying out the jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import DEFAULT_AS_OF, SEED
from tillwise.plans.admin.lifecycle import load_raw_tables
from tillwise.plans.staging.models import Shop
from tillwise.sources.schemas import CORE_TABLES
from tillwise.sources.synthetic import (
    generate_customers,
    generate_orders,
    generate_products,
)
from tillwise.sources.warehouse import Warehouse

SYNTHETIC_ORDERS = "synthetic_orders"
SYNTHETIC_ITEMS = "synthetic_order_items"


def load_demo_shop(
    spark: SparkSession,
    *,
    warehouse_dir: str,
    customers: int = 2000,
    orders: int = 15000,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic shop dataset, load it into the warehouse's raw tables, and return a per-table report."""
    customers_df = generate_customers(spark, customers, as_of, seed)
    products_df = generate_products(spark)
    tables = [
        customers_df,
        products_df,
        *generate_orders(customers_df, products_df, orders, as_of, seed),
    ]
    return load_raw_tables(
        Warehouse(spark, warehouse_dir),
        dict(zip(CORE_TABLES, tables, strict=True)),
        as_of,
    )


def synthetic_order_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Publish synthetic orders and items for the real customers and products, matching the real order count.

    Test environments can join them to the real tables without storing any real purchase history.
    """
    shop = Shop(spark, data_dir)
    order_count = shop.raw("raw_orders").count()
    orders, items = generate_orders(
        shop.raw("raw_customers"), shop.raw("raw_products"), order_count, as_of, seed
    )
    published = Warehouse(spark, warehouse_dir).replace_tables(
        {SYNTHETIC_ORDERS: orders, SYNTHETIC_ITEMS: items}
    )
    return published[SYNTHETIC_ORDERS]
