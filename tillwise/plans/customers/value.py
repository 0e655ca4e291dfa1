"""Customer rankings by total spend."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.dates import moment
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, safe_divide
from tillwise.functions.ordering import numeric_sort_fields
from tillwise.operators.joins import lookup_join
from tillwise.operators.lines import build_weighted_lines
from tillwise.operators.windows import SlicedWindow, group_sum, row_number, running_sum
from tillwise.plans.churn.features import days_since_last_order
from tillwise.plans.rfm.scoring import aggregate_purchase_totals
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.storage import materialized


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying customers by completed revenue and compute cumulative shares for a Pareto curve."""
    monetary = F.col("monetary")
    totals_df = aggregate_purchase_totals(Shop(spark, data_dir).orders)
    paying_df = totals_df.where(monetary > 0).select("customer_id", "monetary")
    ranked = SlicedWindow.over(
        paying_df, [*numeric_sort_fields("monetary", descending=True), "customer_id"]
    ).with_columns(
        revenue_rank=row_number(),
        cumulative_revenue=running_sum(monetary),
        all_revenue=group_sum(monetary),
        all_customers=group_sum(F.lit(1)),
    )
    return ranked.rows.select(
        "customer_id",
        "monetary",
        "revenue_rank",
        F.col("cumulative_revenue").cast(MONEY_TOTAL_TYPE),
        safe_divide("cumulative_revenue", "all_revenue").alias(
            "cumulative_revenue_share"
        ),
        safe_divide("revenue_rank", "all_customers").alias("cumulative_customer_share"),
    )


def winback_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    churn_days: int = CHURN_DAYS,
    targets: int = 500,
) -> DataFrame:
    """Return the highest-spending churned customers with active accounts, and their most purchased category."""
    shop = Shop(spark, data_dir)
    spend_order = [F.desc("completed_spend"), F.asc("customer_id")]
    targets_df = materialized(
        shop.orders.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.sum(F.when(F.col("is_completed"), F.col("order_total"))).alias(
                "completed_spend"
            ),
        )
        .withColumn("days_since_last_order", days_since_last_order(moment(as_of)))
        .where(
            (F.col("days_since_last_order") > churn_days)
            & (F.col("completed_spend") > 0)
        )
        .join(shop.customers.where("is_active"), "customer_id")
        .select("customer_id", "email", "days_since_last_order", "completed_spend")
        .orderBy(*spend_order)
        .limit(targets)
        .withColumn("target_rank", F.row_number().over(Window.orderBy(*spend_order)))
    )
    enriched_df = targets_df.join(
        _get_top_categories(shop, targets_df.select("customer_id")),
        "customer_id",
        "left",
    )
    return enriched_df.select(
        "target_rank", *targets_df.drop("target_rank").columns, "top_category"
    )


def _get_top_categories(shop: Shop, customers_df: DataFrame) -> DataFrame:
    """Return the category with the most completed order lines per customer, breaking ties by name."""
    orders_df = lookup_join(
        filter_completed(shop.orders).select("order_id", "customer_id"),
        customers_df,
        "customer_id",
        "left_semi",
    )
    # Materialize the orders so their size is known: if small, they can be broadcast to avoid shuffling the items.
    lines_df = build_weighted_lines(
        materialized(orders_df), shop.items.select("order_id", "product_id")
    )
    categories_df = shop.products.select("product_id", "category").dropna()
    return (
        lookup_join(lines_df, categories_df, "product_id", "inner", source=shop.items)
        .groupBy("customer_id", "category")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("customer_id")
        .agg(
            F.min_by("category", F.struct(-F.col("lines"), "category")).alias(
                "top_category"
            )
        )
    )
