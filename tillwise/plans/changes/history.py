"""Customer profile history (SCD Type 2) and point-in-time reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_month
from tillwise.functions.numbers import sum_money
from tillwise.functions.text import UNKNOWN, normalize_state
from tillwise.operators.changes import get_latest_changes
from tillwise.operators.joins import as_of_join
from tillwise.operators.skew import find_hot_keys
from tillwise.operators.windows import SlicedWindow, lead_value, lag_value, running_sum
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

CUSTOMER_HISTORY = "customer_history"
PROFILE_COLUMNS = ("nome", "email", "cidade", "estado", "signup_date", "is_active")


def build_profile_events(
    raw_customers: DataFrame, changes: DataFrame, profile_cols: tuple[str, ...]
) -> DataFrame:
    """Return each customer's ``profile`` as of each ``changed_at`` timestamp; deletes have a null profile.

    The initial profile has a null ``changed_at``, so it sorts first.
    """
    profile = F.struct(*profile_cols)
    initial_events = raw_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", profile.alias("profile")
    )
    profile_changes = changes.select(
        "customer_id", "changed_at", "change_id", "is_deleted", *profile_cols
    )
    change_events = get_latest_changes(
        profile_changes, "customer_id", "changed_at"
    ).select(
        "customer_id",
        "changed_at",
        F.when(~F.col("is_deleted"), profile).alias("profile"),
    )
    return change_events.unionByName(initial_events, allowMissingColumns=True)


def build_profile_versions(raw_customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per profile version with its validity period. No-op updates do not create a version."""
    events = build_profile_events(raw_customers, changes, PROFILE_COLUMNS)
    is_new_version = F.col("profile").isNotNull()
    periods = (
        SlicedWindow.per_key(
            events, "customer_id", ["changed_at"], find_hot_keys(changes, "customer_id")
        )
        .with_columns(earlier=lag_value(F.struct("profile")))
        .where(~F.col("profile").eqNullSafe(F.col("earlier.profile")))
        .with_columns(
            version=running_sum(is_new_version.cast("int")),
            valid_to=lead_value(F.col("changed_at")),
        )
    )
    return periods.rows.where(is_new_version).select(
        "customer_id",
        F.col("version").cast("int"),
        "profile.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 customer dimension, built from the raw customers and their full change feed."""
    shop = Shop(spark, data_dir)
    versions = build_profile_versions(
        shop.raw("raw_customers"), shop.raw("raw_customer_changes")
    )
    return Warehouse(spark, warehouse_dir).table(CUSTOMER_HISTORY).replace(versions)


def revenue_by_state_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed orders by month and by the customer's state of residence at order time."""
    shop = Shop(spark, data_dir)
    events = build_profile_events(
        shop.raw("raw_customers"), shop.raw("raw_customer_changes"), ("estado",)
    )
    state_history = events.select(
        "customer_id", "changed_at", normalize_state("profile.estado").alias("state")
    )
    orders = filter_completed(shop.dated_orders).select(
        "customer_id", "order_date", "order_total"
    )
    return (
        as_of_join(
            orders,
            materialized(state_history),
            "customer_id",
            "order_date",
            "changed_at",
            ["state"],
        )
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            F.coalesce("state", F.lit(UNKNOWN)).alias("state"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("order_total").alias("revenue"),
        )
    )
