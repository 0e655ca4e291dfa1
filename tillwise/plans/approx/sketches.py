"""Approximate scores, distinct counts, quantiles and heavy hitters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF
from tillwise.functions.dates import calendar_date, month_label, truncate_to_month
from tillwise.functions.labels import SCORE_LEVELS
from tillwise.functions.text import ALL
from tillwise.operators.unions import union_with_labels
from tillwise.plans.rfm.scoring import (
    MEASURES,
    cast_monetary_to_double,
    aggregate_purchase_totals,
    with_recency,
)
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

DAILY_SKETCHES = "daily_customer_sketches"

# Thresholds have a rank error of at most 0.1%.
THRESHOLD_ACCURACY = 1000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.04%.
KLL_SIZE = 8192
# With this many counters, the error in a frequent ID's count is under 0.03% of the total row count.
MAX_TRACKED_IDS = 10_000
# Number of tasks that merge the per-partition sketches before the final merge.
MERGE_TASKS = 64


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores from approximate quintile thresholds. Unlike in the mart, ties get the same score."""
    totals = with_recency(
        aggregate_purchase_totals(Shop(spark, data_dir).orders), as_of
    )
    measures = materialized(
        cast_monetary_to_double(totals).select("customer_id", *MEASURES.values())
    )
    quintiles = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    thresholds = measures.approxQuantile(
        list(MEASURES.values()), quintiles, 1 / THRESHOLD_ACCURACY
    )

    def score_measure(measure: str, boundaries: list[float]) -> Column:
        score = sum(
            ((F.col(measure) > boundary).cast("int") for boundary in boundaries),
            F.lit(1),
        )
        return F.when(F.col(measure).isNull(), SCORE_LEVELS).otherwise(score)

    return measures.withColumns(
        {
            name: score_measure(measure, boundaries)
            for (name, measure), boundaries in zip(
                MEASURES.items(), thresholds, strict=True
            )
        }
    )


def estimate_active_customers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into order counts and estimated distinct customers by day, month, year and overall."""
    day = F.col("day").cast("string")
    periods = {
        "day": day,
        "month": month_label(F.col("day")),
        "year": F.substring_index(day, "-", 1),
        ALL: F.lit(ALL),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return (
        daily_sketches.select(F.inline(F.array(*grains)), "orders", "customers")
        .groupBy("grain", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a daily HyperLogLog sketch of customers and merge the sketches to estimate longer periods."""
    daily_sketches = (
        Shop(spark, data_dir)
        .dated_orders.groupBy(calendar_date("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        )
    )
    return estimate_active_customers_by_period(
        Warehouse(spark, warehouse_dir).table(DAILY_SKETCHES).replace(daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of completed order totals, by month and overall.

    The sketches store integer cents, so every estimate is an actual order total.
    """
    monthly_sketches = (
        filter_completed(Shop(spark, data_dir).orders)
        .where(F.col("order_total").isNotNull())
        .groupBy(truncate_to_month("order_date").alias("month"), _merge_task_id())
        .agg(
            F.kll_sketch_agg_bigint(
                (F.col("order_total") * 100).cast("bigint"), KLL_SIZE
            ).alias("cents")
        )
    )

    def estimate_percentile(percent: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("cents", F.lit(percent / 100))
        return (
            (cents.cast("decimal(18,0)") / 100)
            .cast("decimal(18,2)")
            .alias(f"p{percent}")
        )

    return (
        monthly_sketches.select(
            F.explode(F.array(month_label(F.col("month")), F.lit(ALL))).alias(
                "order_month"
            ),
            "cents",
        )
        .groupBy("order_month")
        .agg(F.kll_merge_agg_bigint("cents", KLL_SIZE).alias("cents"))
        .select(
            "order_month",
            F.kll_sketch_get_n_bigint("cents").alias("orders"),
            *map(estimate_percentile, (50, 90, 99)),
        )
    )


def find_frequent_ids(df: DataFrame, id_col: str, min_share: float) -> DataFrame:
    """Return IDs whose estimated share of the non-null rows is at least ``min_share``, without shuffling by ID."""
    sketches = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(_merge_task_id())
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col(id_col), F.lit(MAX_TRACKED_IDS)
            ).alias("sketch"),
        )
    )
    # Group by a constant so empty input returns no rows instead of raising an error.
    merged = sketches.groupBy(F.lit(id_col)).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(MAX_TRACKED_IDS)
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_TRACKED_IDS)
    )
    estimates = merged.select(
        F.inline(top_k).alias("key_value", "estimated_rows"), "total_rows"
    )
    return estimates.where(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0045
) -> DataFrame:
    """Find the most frequent products and customers, such as best sellers and the guest checkout account.

    The default ``min_share`` allows for sketch error, so no ID with at least 0.5% of the rows is missed.
    """
    shop = Shop(spark, data_dir)
    dimensions = {
        "product": find_frequent_ids(shop.items, "product_id", min_share),
        "customer": find_frequent_ids(shop.orders, "customer_id", min_share),
    }
    return union_with_labels("dimension", dimensions)


def _merge_task_id() -> Column:
    return (F.spark_partition_id() % MERGE_TASKS).alias("merge_task")
