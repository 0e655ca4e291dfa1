"""Streaming upserts of customer profile changes (CDC) into the staged customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.changes import get_latest_changes
from tillwise.plans.staging.models import CUSTOMERS, Shop
from tillwise.sources.raw import stream_raw
from tillwise.sources.tables import IS_REMOVAL
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import Stream, make_idempotent_writer, run_streams

LIVE_CUSTOMERS = "live_customers"


def stream_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Initialize the table from the staged customers, then apply updates and deletes as they arrive.

    The streaming state holds each customer's latest change, including deletes, so an older change that
    arrives out of order has no effect. Clearing the email removes a customer; setting one adds them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    customers = warehouse.table(LIVE_CUSTOMERS)
    customers.create_if_absent(
        lambda: Shop(spark, data_dir).customers.selectExpr(
            "*", "bigint(NULL) AS change_id"
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = CUSTOMERS.shape(batch_df).withColumn(
            IS_REMOVAL, F.expr(f"is_deleted OR NOT ({CUSTOMERS.condition})")
        )
        customers.upsert(
            updates.drop("changed_at", "is_deleted"), "customer_id", batch=batch_id
        )

    latest_changes = get_latest_changes(
        stream_raw(spark, data_dir, "raw_customer_changes", files_per_batch),
        "customer_id",
    )
    run_streams(
        warehouse,
        Stream(
            LIVE_CUSTOMERS,
            latest_changes,
            make_idempotent_writer(customers, upsert_batch),
        ),
        every=every,
    )
    return customers.read()
