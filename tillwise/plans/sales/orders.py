"""The order-line fact table and the monthly order summary."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import STATUS_COUNTS
from tillwise.functions.dates import truncate_to_month
from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.operators.lines import find_hot_order_ids
from tillwise.plans.staging.models import Shop
from tillwise.sources.warehouse import Warehouse

FACT_ORDER_LINES = "fact_order_lines"


def outcome_aggregates() -> list[Column]:
    """Return aggregate expressions for staged orders: total count, counts by status and completed revenue."""
    counts = [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in STATUS_COUNTS.items()
    ]
    return [
        F.count("*").alias("orders"),
        *counts,
        sum_money(_completed_total()).alias("revenue"),
    ]


def fact_order_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish staged items joined to their orders and enriched with product name, category and customer state.

    To keep shuffles small, state is looked up at order grain and the wide product columns only after the join.
    """
    shop = Shop(spark, data_dir)
    orders = shop.orders.select("order_id", "customer_id", "status", "order_date")
    orders_with_state = lookup_join(
        orders, shop.customers.select("customer_id", "state"), "customer_id"
    )
    lines = salted_join(
        orders_with_state,
        shop.items,
        "order_id",
        "inner",
        *find_hot_order_ids(orders, shop.items),
    )
    facts = lookup_join(
        lines, shop.products.drop("list_price"), "product_id", source=shop.items
    ).select(
        *shop.items.columns,
        "customer_id",
        "status",
        "order_date",
        truncate_to_month("order_date").alias("order_month"),
        "product_name",
        "category",
        "state",
    )
    return Warehouse(spark, warehouse_dir).table(FACT_ORDER_LINES).replace(facts)


def monthly_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order counts by status, distinct customers, revenue, average order value and revenue growth."""
    monthly_totals = (
        Shop(spark, data_dir)
        .dated_orders.groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            *outcome_aggregates(),
            F.count_distinct("customer_id").alias("customers"),
            F.count(_completed_total()).alias("priced_orders"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    previous_row = F.lag(F.struct("order_month", "revenue")).over(
        Window.orderBy("order_month")
    )
    is_comparable = (F.add_months("before.order_month", 1) == F.col("order_month")) & (
        F.col("before.revenue") > 0
    )
    growth = F.when(
        is_comparable,
        safe_divide(F.col("revenue") - F.col("before.revenue"), "before.revenue"),
    )
    return monthly_totals.withColumn("before", previous_row).select(
        "order_month",
        "orders",
        "customers",
        *STATUS_COUNTS,
        (F.col("orders") - sum(map(F.col, STATUS_COUNTS))).alias("other_orders"),
        "revenue",
        safe_divide("revenue", "priced_orders").alias("avg_order_value"),
        growth.alias("revenue_growth"),
    )


def _completed_total() -> Column:
    return F.when(F.col("is_completed"), F.col("order_total"))
