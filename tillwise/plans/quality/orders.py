"""Row-level data quality checks for orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF, STATUSES
from tillwise.functions.dates import moment
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from tillwise.operators.joins import lookup_join
from tillwise.plans.staging.models import Shop
from tillwise.session import map_concurrently
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

CLEAN_ORDERS = "orders_clean"
REJECTED_ORDERS = "orders_quarantine"


def with_reject_reasons(
    raw_orders_df: DataFrame, raw_customers_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules a raw order fails (empty if valid).

    Orders are joined to the invalid ids only. These are usually few enough to broadcast, in which
    case only id columns are shuffled.
    """
    order_id = F.col("order_id")
    customer_id = F.col("customer_id")
    duplicate_ids_df = (
        raw_orders_df.where(order_id.isNotNull())
        .groupBy("order_id")
        .count()
        .where(F.col("count") > 1)
    )
    buyer_ids_df = (
        raw_orders_df.where(customer_id.isNotNull()).select("customer_id").distinct()
    )
    orphan_ids_df = buyer_ids_df.join(raw_customers_df, "customer_id", "left_anti")
    duplicate_ids_df, orphan_ids_df = map_concurrently(
        raw_orders_df.sparkSession,
        materialized,
        [
            duplicate_ids_df.select("order_id", F.lit(True).alias("repeated")),
            orphan_ids_df.withColumn("unknown", F.lit(True)),
        ],
    )
    # Map each reject reason to the condition a valid row must satisfy. A null result counts as a failure.
    rules = {
        "missing_id": order_id.isNotNull() & customer_id.isNotNull(),
        "repeated_order_id": F.col("repeated").isNull(),
        "unknown_customer": F.col("unknown").isNull(),
        "bad_status": F.col("status").isin(*STATUSES),
        "bad_total": F.col("total") > 0,
        "bad_date": F.col("created_at") <= moment(as_of),
    }
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_valid, F.lit(None)).otherwise(reason)
            for reason, is_valid in rules.items()
        )
    )
    flagged_df = lookup_join(
        lookup_join(raw_orders_df, orphan_ids_df, "customer_id"),
        duplicate_ids_df,
        "order_id",
        source=raw_orders_df,
    )
    return flagged_df.select(*raw_orders_df.columns, reasons.alias("reasons"))


def orders_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Split the raw orders into clean and quarantine tables, and return the quarantined rows with reject reasons."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = with_reject_reasons(
        shop.raw("raw_orders"), shop.raw("raw_customers"), as_of
    )
    is_clean = F.col("reasons") == ""
    outputs = {
        CLEAN_ORDERS: validated_df.where(is_clean).drop("reasons"),
        REJECTED_ORDERS: validated_df.where(~is_clean),
    }
    return warehouse.replace_tables(outputs)[REJECTED_ORDERS]


def dq_order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose total does not exactly match the sum of their item subtotals."""
    shop = Shop(spark, data_dir)
    item_totals_df = shop.items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"), F.sum("subtotal").alias("items_total")
    )
    difference = F.col("difference")
    problem = (
        F.when(F.col("item_rows") == 0, "no_items")
        .when(difference.isNull(), "missing_amount")
        .when(difference != 0, "differs")
    )
    return (
        lookup_join(
            shop.orders.select("order_id", "order_total"), item_totals_df, "order_id"
        )
        .withColumn("item_rows", zero_if_null("item_rows"))
        .withColumn(
            "difference",
            (F.col("order_total") - F.col("items_total")).cast(MONEY_TOTAL_TYPE),
        )
        .where(~difference.eqNullSafe(0))
        .withColumn("problem", problem)
    )
