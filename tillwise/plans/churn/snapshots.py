"""Point-in-time training data. To prevent leakage, features use data before a cutoff and labels use data after it."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.dates import (
    calendar_date,
    moment,
    month_starts,
    latest_mature_cutoff,
)
from tillwise.functions.numbers import zero_if_null
from tillwise.operators.snapshots import aggregate_at_cutoffs
from tillwise.plans.churn.features import (
    days_since_last_order,
    build_customer_lines,
    feature_columns,
    order_aggregates,
)
from tillwise.plans.staging.models import Shop
from tillwise.sources.warehouse import Warehouse

OUTCOME = "will_churn"
TRAINING_SNAPSHOTS = "churn_training_snapshots"


def build_order_snapshots(
    shop: Shop, cutoffs: Sequence[datetime], horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Build one row per ``cutoff`` and staged customer with an order before that cutoff.

    Each row holds the order aggregates and ``days_since_last_order`` as of the cutoff, and the
    ``will_churn`` label: 1 if no order was placed in the ``horizon_days`` starting at the cutoff.
    """
    order_date = F.col("order_date")
    horizon = timedelta(days=horizon_days)

    def build_aggregates(cutoff: datetime) -> list[Column]:
        is_retained = F.bool_or(
            (order_date >= moment(cutoff)) & (order_date < moment(cutoff + horizon))
        )
        return [
            *order_aggregates(before=cutoff),
            (~is_retained).cast("int").alias(OUTCOME),
        ]

    orders_in_range = shop.orders.where(order_date < moment(max(cutoffs) + horizon))
    return (
        aggregate_at_cutoffs(
            orders_in_range, ["customer_id"], cutoffs, build_aggregates
        )
        .where(F.col("total_orders") > 0)
        .join(shop.customers.select("customer_id", "signup_date"), "customer_id")
        .withColumn("days_since_last_order", days_since_last_order(F.col("cutoff")))
    )


def build_feature_snapshots(
    shop: Shop, cutoffs: Sequence[datetime], horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Extend the order snapshots to all ten features (never null) and the label, per ``cutoff_date`` and customer."""
    return (
        build_order_snapshots(shop, cutoffs, horizon_days)
        .join(_build_item_snapshots(shop, cutoffs), "customer_id", "left")
        .withColumn("_items", F.try_element_at("_items_by_cutoff", "cutoff"))
        .select("*", "_items.*")
        .select(
            calendar_date("cutoff").alias("cutoff_date"),
            "customer_id",
            *feature_columns(F.col("cutoff")),
            OUTCOME,
        )
        .withColumn("customer_age_days", zero_if_null("customer_age_days"))
    )


def filter_by_cutoff(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter the output of ``build_feature_snapshots`` to a single cutoff."""
    return snapshots.where(F.col("cutoff_date") == moment(cutoff).cast("date"))


def churn_training_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 6,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Publish a training table for the latest monthly cutoffs whose outcome is known by ``as_of``."""
    cutoffs = month_starts(latest_mature_cutoff(as_of, horizon_days), months)
    snapshots = build_feature_snapshots(Shop(spark, data_dir), cutoffs, horizon_days)
    return Warehouse(spark, warehouse_dir).table(TRAINING_SNAPSHOTS).replace(snapshots)


def _build_item_snapshots(shop: Shop, cutoffs: Sequence[datetime]) -> DataFrame:
    """Build a per-customer map from cutoff to item features, counting each product from its first purchase onward.

    Keeping one row per customer lets the join with the order aggregates reuse their partitioning.
    """
    order_date = F.col("order_date")
    order_lines = build_customer_lines(
        shop.orders.where(order_date < moment(max(cutoffs))), shop.items, "order_date"
    )
    cutoff_by_column = {
        f"units_{index}": moment(cutoff) for index, cutoff in enumerate(cutoffs)
    }
    product_totals = order_lines.groupBy("customer_id", "product_id").agg(
        F.min(order_date).alias("first_bought"),
        *(
            F.sum(F.when(order_date < cutoff, F.col("quantity"))).alias(name)
            for name, cutoff in cutoff_by_column.items()
        ),
    )
    item_features = [
        F.struct(
            F.sum(name).alias("total_items"),
            F.count(F.when(F.col("first_bought") < cutoff, F.col("product_id"))).alias(
                "unique_products"
            ),
        )
        for name, cutoff in cutoff_by_column.items()
    ]
    features_by_cutoff = F.map_from_arrays(
        F.array(*cutoff_by_column.values()), F.array(*item_features)
    )
    return product_totals.groupBy("customer_id").agg(
        features_by_cutoff.alias("_items_by_cutoff")
    )
