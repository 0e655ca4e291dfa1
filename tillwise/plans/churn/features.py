"""The churn feature table: ten features and a label for every staged customer.

Unlike RFM, the features count orders of every status. They are built in two steps. A customer's
*profile* holds dates, counts and sums that do not depend on the as-of time, so it can be stored and
updated incrementally. The *features* are then derived from the profile and an as-of time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF, NEVER_ORDERED_DAYS, STATUS_COUNTS
from tillwise.functions.dates import moment, timestamp_literal_sql, full_days_between
from tillwise.functions.numbers import zero_if_null, safe_divide, total
from tillwise.operators.lines import build_weighted_lines
from tillwise.plans.staging.models import Shop

# The model's inputs, in the order of the feature table's columns.
FEATURES = (
    "customer_age_days",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "days_since_last_order",
    "cancelled_orders",
    "returned_orders",
    "completed_orders",
    "total_items",
    "unique_products",
)
LABEL = "is_churned"
RECENCY_FEATURE = "days_since_last_order"

_ORDER_TOTALS = {
    "last_order_date": "max(order_date)",
    "total_orders": "count(*)",
    "priced_orders": "count(order_total)",
    "spent": "sum(order_total)",
    **{
        name: f"count_if(status = '{status}')" for name, status in STATUS_COUNTS.items()
    },
}


def order_aggregates(
    before: datetime | None = None, where: str | None = None
) -> list[Column]:
    """Return a profile's order aggregates, optionally filtered by a ``before`` cutoff or a ``where`` SQL predicate."""
    condition = f"order_date < {timestamp_literal_sql(before)}" if before else where
    filter_clause = f"FILTER (WHERE {condition})" if condition else ""
    return [
        F.expr(f"{aggregate} {filter_clause} AS {name}")
        for name, aggregate in _ORDER_TOTALS.items()
    ]


def build_customer_lines(
    orders: DataFrame, items: DataFrame, *order_columns: str, tasks: int | None = None
) -> DataFrame:
    """Build weighted order lines with the columns needed for the item features."""
    return build_weighted_lines(
        orders.select("order_id", "customer_id", *order_columns),
        items.select("order_id", "product_id", "quantity"),
        tasks=tasks,
    )


def aggregate_item_totals(order_lines: DataFrame) -> DataFrame:
    """Compute the profile's item aggregates for each customer with at least one order line.

    Spark counts distinct products by grouping on customer and product first, which mitigates skew from hot customers.
    """
    return order_lines.groupBy("customer_id").agg(
        F.sum("lines").alias("line_count"),
        total("quantity").alias("total_items"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def build_profiles(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one profile per customer, pre-aggregating orders and items by customer before joining them."""
    return (
        customers.select("customer_id", "signup_date")
        .join(
            orders.groupBy("customer_id").agg(*order_aggregates()),
            "customer_id",
            "left",
        )
        .join(
            aggregate_item_totals(build_customer_lines(orders, items)).drop(
                "line_count"
            ),
            "customer_id",
            "left",
        )
    )


def days_since_last_order(as_of: Column) -> Column:
    """Return the whole days since ``last_order_date``, or the ``NEVER_ORDERED_DAYS`` sentinel if it is null."""
    return F.coalesce(
        full_days_between(F.col("last_order_date"), as_of), F.lit(NEVER_ORDERED_DAYS)
    )


def churn_label(as_of: Column, churn_days: int) -> Column:
    """Return 1 for customers inactive for more than ``churn_days``, including those who never ordered, else 0."""
    return (days_since_last_order(as_of) > churn_days).cast("int").alias(LABEL)


def feature_columns(as_of: Column) -> list[Column]:
    """Derive the ``FEATURES`` from a profile. Only ``customer_age_days`` can be null (unknown signup date)."""
    derived = {
        "customer_age_days": full_days_between(F.col("signup_date"), as_of),
        "total_spent": zero_if_null("spent").cast("double"),
        "avg_order_value": zero_if_null(safe_divide("spent", "priced_orders")),
        "days_since_last_order": days_since_last_order(as_of),
    }
    return [
        (derived[name] if name in derived else zero_if_null(name)).alias(name)
        for name in FEATURES
    ]


def build_features_as_of(
    profiles: DataFrame, as_of: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the feature table from customer profiles as of the given time."""
    as_of_ts = moment(as_of)
    return profiles.select(
        "customer_id", *feature_columns(as_of_ts), churn_label(as_of_ts, churn_days)
    )


def build_shop_profiles(shop: Shop) -> DataFrame:
    """Build profiles for all customers of a shop."""
    return build_profiles(shop.customers, shop.orders, shop.items)


def build_shop_features(
    shop: Shop,
    as_of: datetime,
    churn_days: int = CHURN_DAYS,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table for all customers of a shop, reusing precomputed ``profiles`` if provided."""
    return build_features_as_of(
        build_shop_profiles(shop) if profiles is None else profiles, as_of, churn_days
    )


def get_last_order_dates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's ``last_order_date``, the only column the label depends on."""
    last_order_dates = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    return customers.select("customer_id").join(last_order_dates, "customer_id", "left")


def build_churn_labels(
    customers: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute each customer's churn label without reading the order items."""
    return get_last_order_dates(customers, orders).select(
        "customer_id", churn_label(moment(as_of), churn_days)
    )


def churn_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build the ten order and item features and the churn label for every staged customer."""
    return build_shop_features(Shop(spark, data_dir), as_of, churn_days)


def customer_orders(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute order features for every customer with an order, including those without a staged account."""
    order_totals = (
        Shop(spark, data_dir).orders.groupBy("customer_id").agg(*order_aggregates())
    )
    feature_exprs = dict(zip(FEATURES, feature_columns(moment(as_of)), strict=True))
    order_features = [
        "total_orders",
        "total_spent",
        "avg_order_value",
        "days_since_last_order",
        *STATUS_COUNTS,
    ]
    return order_totals.select(
        "customer_id", *(feature_exprs[name] for name in order_features)
    )


def customer_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines, units and distinct products for every customer whose orders have items."""
    shop = Shop(spark, data_dir)
    return aggregate_item_totals(build_customer_lines(shop.orders, shop.items))
