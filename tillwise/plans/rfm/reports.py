"""Dashboard tables that describe the RFM segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.labels import NO_SEGMENT
from tillwise.functions.numbers import sum_money, safe_divide, total
from tillwise.operators.joins import lookup_join
from tillwise.operators.lines import find_hot_order_ids, build_weighted_lines
from tillwise.operators.windows import UNBOUNDED_FRAME
from tillwise.plans.churn.features import build_churn_labels
from tillwise.plans.rfm.scoring import (
    MEASURES,
    build_customer_segments,
    aggregate_purchase_totals,
    with_recency,
    with_scores,
)
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.sources.warehouse import Warehouse

SEGMENT_SUMMARY = "mart_segment_summary"


def rfm_segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the size, revenue, and average recency and frequency of each segment."""
    segment_metrics_df = (
        build_customer_segments(Shop(spark, data_dir).orders, as_of)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            sum_money("monetary").alias("revenue"),
            F.avg("recency_days").alias("avg_recency_days"),
            F.avg("frequency").alias("avg_frequency"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per segment.
    size_window = Window.orderBy(F.desc("customers"), "segment")
    global_window = size_window.rowsBetween(*UNBOUNDED_FRAME)
    summary_df = segment_metrics_df.select(
        "segment",
        "customers",
        safe_divide("customers", F.sum("customers").over(global_window)).alias(
            "customer_share"
        ),
        "revenue",
        safe_divide("revenue", F.sum("revenue").over(global_window)).alias(
            "revenue_share"
        ),
        "avg_recency_days",
        "avg_frequency",
        F.row_number().over(size_window).alias("size_rank"),
    )
    return Warehouse(spark, warehouse_dir).table(SEGMENT_SUMMARY).replace(summary_df)


def rfm_score_boundaries(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the range of measure values for each score, for interpreting scores or setting thresholds."""
    scored_df = with_scores(
        with_recency(aggregate_purchase_totals(Shop(spark, data_dir).orders), as_of)
    )
    measure_structs = [
        F.struct(
            F.lit(measure.removesuffix("_days")).alias("measure"),
            F.col(score).alias("score"),
            F.col(measure).cast("double").alias("value"),
        )
        for score, measure in MEASURES.items()
    ]
    return (
        scored_df.select(F.inline(F.array(*measure_structs)))
        .groupBy("measure", "score")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def segment_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    top: int = 10
) -> DataFrame:
    """List each segment's top products by revenue from completed orders."""
    shop = Shop(spark, data_dir)
    orders_df = filter_completed(shop.orders).select("order_id", "customer_id")
    items_df = shop.items.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "subtotal"
    )
    segments_df = build_customer_segments(shop.orders, as_of).select(
        "customer_id", "segment"
    )
    order_segments_df = lookup_join(
        orders_df, segments_df, "customer_id", "inner"
    ).drop("customer_id")
    revenue_window = Window.partitionBy("segment").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products_df = (
        build_weighted_lines(
            order_segments_df, items_df, find_hot_order_ids(orders_df, items_df)
        )
        .groupBy("segment", "product_id")
        .agg(sum_money("subtotal").alias("revenue"), total("quantity").alias("units"))
        .withColumn("product_rank", F.row_number().over(revenue_window))
        .where(F.col("product_rank") <= top)
    )
    enriched_df = top_products_df.join(shop.products, "product_id", "left")
    return enriched_df.select(
        "segment", "product_rank", "product_id", "product_name", "revenue", "units"
    )


def segment_churn_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the churn rate per segment, including customers present in only one of the RFM and churn marts.

    Buyers without a staged account have a segment but no churn label; staged accounts without a
    completed order have a label and are assigned to the segment ``none``.
    """
    shop = Shop(spark, data_dir)
    labels_df = build_churn_labels(shop.customers, shop.orders, as_of, churn_days)
    return (
        build_customer_segments(shop.orders, as_of)
        .join(labels_df, "customer_id", "full")
        .groupBy(F.coalesce("segment", F.lit(NO_SEGMENT)).alias("segment"))
        .agg(
            F.count("*").alias("customers"),
            F.count("is_churned").alias("staged_customers"),
            total("is_churned").alias("churned_customers"),
        )
        .withColumn("churn_rate", safe_divide("churned_customers", "staged_customers"))
    )
