"""Sales by category and by product."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwise.config import CANCELLED, COMPLETED, RETURNED
from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.functions.numbers import sum_money, zero_if_null, safe_divide, total
from tillwise.functions.text import ALL, UNKNOWN
from tillwise.operators.joins import lookup_join
from tillwise.operators.lines import find_hot_order_ids, build_weighted_lines
from tillwise.operators.skew import find_hot_keys, is_hot_key, salt_count
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.session import fits_broadcast, estimate_task_count

# Rollup level -> SQL for the category and month keys that a `cells` array contributes to at that level.
_ROLLUP_LEVELS = {
    "category_month": ("cells.category", "cells.order_month"),
    "category": ("array_distinct(cells.category)", "array(NULL)"),
    "month": ("array(NULL)", "array_distinct(cells.order_month)"),
    "total": ("array(NULL)", "array(NULL)"),
}
_CELL_KEYS = ["category", "order_month"]


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, revenue and exact distinct orders and buyers by category and month, with all subtotals.

    A cube with two distinct counts would expand every line into twelve rows. Instead, each order and each buyer
    is pre-aggregated to its set of (category, month) cells, which is never larger than the report.
    The same pass sums the amounts per cell. The join tasks also sort one copy of each line for each of these
    three grouping sets, so the partition count is multiplied by the number of grouping sets.
    """
    shop = Shop(spark, data_dir)
    order_month = month_label(truncate_to_month("order_date")).alias("order_month")
    orders = filter_completed(shop.orders).select(
        "order_id", "customer_id", order_month
    )
    items = shop.items.select("order_id", "product_id", "quantity", "subtotal")
    catalog = shop.products.select("product_id", "category")
    grouping_sets = [["order_id"], ["customer_id"], _CELL_KEYS]
    num_tasks = len(grouping_sets) * estimate_task_count(orders, items)
    hot_keys = find_hot_order_ids(orders, items)
    if fits_broadcast(catalog):
        categorized = lookup_join(
            build_weighted_lines(orders, items, hot_keys, num_tasks),
            catalog,
            "product_id",
        )
    else:
        # This lookup needs a shuffle, so run it first to keep the aggregation on partitions of bounded size.
        categorized = build_weighted_lines(
            orders, lookup_join(items, catalog, "product_id"), hot_keys, num_tasks
        )
    sales = categorized.fillna({"category": UNKNOWN}).withColumn(
        "cell", F.struct(*_CELL_KEYS)
    )
    pre_aggregated = sales.groupingSets(
        grouping_sets, "order_id", "customer_id", *_CELL_KEYS
    ).agg(
        F.collect_set("cell").alias("cells"),
        *(
            F.when(F.grouping("category") == 0, F.sum(metric)).alias(metric)
            for metric in ("quantity", "subtotal")
        ),
    )
    return (
        _group_by_rollup_levels(pre_aggregated.drop(*_CELL_KEYS))
        .agg(
            total("quantity").alias("units"),
            sum_money("subtotal").alias("revenue"),
            F.count("order_id").alias("orders"),
            F.count("customer_id").alias("customers"),
        )
        .fillna(ALL, _CELL_KEYS)
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, buyers, repeat buyers, and cancellation and return rates for each catalog product.

    There are nearly as many (product, customer) pairs as lines, so aggregation runs only after the shuffle, on
    partitions of bounded size. Hot customer keys are salted by order id and their partial aggregates merged afterwards.
    """
    shop = Shop(spark, data_dir)

    def value_if_status(status: str, column: str) -> Column:
        return F.when(F.col("status") == status, F.col(column))

    orders = shop.orders.select("order_id", "customer_id", "status")
    items = shop.items.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "subtotal"
    )
    completed_order_id = value_if_status(COMPLETED, "order_id")
    num_tasks = estimate_task_count(orders, items)
    hot_keys = find_hot_keys(orders, "customer_id")
    partial_aggregates = (
        build_weighted_lines(orders, items, tasks=num_tasks)
        .withColumn(
            "part", F.pmod(F.xxhash64("order_id"), salt_count("customer_id", hot_keys))
        )
        .repartition(num_tasks, "product_id", "customer_id", "part")
        .groupBy("product_id", "customer_id", "part")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(value_if_status(CANCELLED, "lines")).alias("cancelled"),
            F.sum(value_if_status(RETURNED, "lines")).alias("returned"),
            F.sum(value_if_status(COMPLETED, "quantity")).alias("units"),
            F.sum(value_if_status(COMPLETED, "subtotal")).alias("revenue"),
            (F.min(completed_order_id) < F.max(completed_order_id)).alias(
                "bought_again"
            ),
        )
    )
    hot_customer = F.when(
        is_hot_key("customer_id", hot_keys), F.col("customer_id")
    ).alias("hot_customer")
    sales = (
        partial_aggregates.groupBy("product_id", hot_customer)
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("lines", "cancelled", "returned", "units", "revenue")
            ),
            F.count("bought_again").alias("buying"),
            F.count_if("bought_again").alias("repeating"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            safe_divide(total("cancelled"), F.sum("lines")).alias("cancelled_share"),
            safe_divide(total("returned"), F.sum("lines")).alias("returned_share"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            F.expr("sum(if(hot_customer IS NULL, buying, int(buying > 0))) AS buyers"),
            F.expr(
                "sum(if(hot_customer IS NULL, repeating, int(buying + repeating > 1))) AS repeat_buyers"
            ),
        )
    )
    zero_if_unsold = {
        name: zero_if_null(name)
        for name in ("line_count", "units", "revenue", "buyers", "repeat_buyers")
    }
    return (
        shop.products.select("product_id", "category")
        .join(sales, "product_id", "left")
        .withColumns(zero_if_unsold)
    )


def _group_by_rollup_levels(df: DataFrame) -> GroupedData:
    """Explode and group rows so that each counts once in every rollup group containing any of its ``cells``."""
    level_structs = ", ".join(
        f"struct('{level}' AS level, {categories} AS categories, {months} AS months)"
        for level, (categories, months) in _ROLLUP_LEVELS.items()
    )
    exploded = df.selectExpr("*", f"inline(array({level_structs}))")
    return exploded.select(
        "*", F.inline(F.arrays_zip("categories", "months")).alias(*_CELL_KEYS)
    ).groupBy("level", *_CELL_KEYS)
