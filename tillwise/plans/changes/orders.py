"""Order tables maintained incrementally from the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.functions.numbers import sum_money
from tillwise.operators.changes import (
    apply_changes,
    get_unapplied_changes,
    get_affected_rows,
)
from tillwise.operators.unions import union_with_labels
from tillwise.plans.changes.ledger import PendingChanges
from tillwise.sources.raw import read_raw
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse

CURRENT_ORDERS = "orders_current"
MONTHLY_ORDERS = "orders_by_month"


def merge_order_changes(target: Table, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes to ``target`` in a single upsert, writing only the changed orders.

    Changed rows keep their change metadata and deleted orders remain as ``is_deleted`` tombstones,
    so that stale, late-arriving changes can be detected.
    """
    applied_changes = target.read().where(F.col("change_id").isNotNull())
    target.upsert(
        get_unapplied_changes(changes, applied_changes, "order_id"), "order_id"
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the order change feed into the orders table and return the non-deleted orders.

    The first run initializes the target from the raw orders. ``change_id`` is null on rows that never changed.
    """
    target = Warehouse(spark, warehouse_dir).table(CURRENT_ORDERS)
    orders = read_raw(spark, data_dir, "raw_orders")
    changes = read_raw(spark, data_dir, "raw_order_changes")
    target.create_if_absent(
        lambda: orders.withColumn("is_deleted", F.lit(False)).to(changes.schema)
    )
    merge_order_changes(target, changes)
    return (
        target.read().where(~F.col("is_deleted")).select(*orders.columns, "change_id")
    )


def orders_month_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite only the monthly order partitions affected by the change feed and return a per-month summary.

    An order that moves to another month affects both its old and its new partition.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(MONTHLY_ORDERS)
    if not table.exists():
        table.replace_partitions(
            _with_month(read_raw(spark, data_dir, "raw_orders")), "order_month"
        )
    existing = table.read()

    change_feed = read_raw(spark, data_dir, "raw_order_changes")
    pending = PendingChanges(
        warehouse.table(f"{MONTHLY_ORDERS}_applied"), change_feed, "order_id"
    )
    changes = _with_month(pending.changes)
    months = [
        row[0]
        for row in get_affected_rows(existing, changes, "order_id")
        .select("order_month")
        .distinct()
        .collect()
    ]
    is_affected = F.col("order_month").isin(months)
    if months:
        table.replace_partitions(
            apply_changes(existing.where(is_affected), changes, "order_id"),
            "order_month",
            months,
        )
    pending.mark_applied()

    is_after = F.col("side") == "after"
    return (
        union_with_labels("side", {"before": existing, "after": table.read()})
        .groupBy("order_month")
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            sum_money(F.when(is_after, F.col("total"))).alias("total_after"),
        )
        .withColumn("rewritten", is_affected)
    )


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "order_month", month_label(truncate_to_month("created_at"))
    )
