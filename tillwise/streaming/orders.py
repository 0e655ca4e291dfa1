"""Streaming tables derived only from the order stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import DEFAULT_AS_OF
from tillwise.functions.dates import calendar_date
from tillwise.plans.rfm.scoring import (
    cast_monetary_to_double,
    aggregate_purchase_totals,
    with_recency,
)
from tillwise.plans.sales.orders import outcome_aggregates
from tillwise.plans.staging.models import ORDERS
from tillwise.sources.raw import stream_raw
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.history import OrderHistory
from tillwise.streaming.runner import (
    Stream,
    make_idempotent_writer,
    run_streams,
    make_upsert_writer,
)

LIVE_ORDERS = "live_orders"
LIVE_RFM_TOTALS = "live_rfm_totals"
LIVE_DAILY_REVENUE = "live_daily_revenue"


def read_order_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Return the staged orders as a streaming DataFrame."""
    return ORDERS.stage(stream_raw(spark, data_dir, ORDERS.source, files_per_batch))


def stream_stg_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage incoming orders, deduplicating redelivered rows no matter how late they arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = OrderHistory(warehouse.table(LIVE_ORDERS))

    def append_deduplicated(df: DataFrame, batch_id: int) -> None:
        history.add(
            (
                df.subtract(history.matching(df))
                if history.table.exists()
                else df.distinct()
            ),
            batch_id,
        )

    orders_df = read_order_stream(spark, data_dir, files_per_batch)
    run_streams(
        warehouse,
        Stream(
            LIVE_ORDERS,
            orders_df,
            make_idempotent_writer(history.table, append_deduplicated),
        ),
        every=every,
    )
    return history.read(like=orders_df)


def stream_rfm_base(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each buyer's last order date, frequency and monetary value. Recency is computed at read time."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LIVE_RFM_TOTALS)
    totals_df = aggregate_purchase_totals(
        read_order_stream(spark, data_dir, files_per_batch)
    )
    run_streams(
        warehouse,
        Stream(LIVE_RFM_TOTALS, totals_df, make_upsert_writer(table, "customer_id")),
        every=every,
    )
    return cast_monetary_to_double(
        with_recency(table.read_or_empty(totals_df.schema), as_of)
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily order counts and revenue. A late-arriving order updates the day on which it was placed."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LIVE_DAILY_REVENUE)
    dated_orders_df = read_order_stream(spark, data_dir, files_per_batch).dropna(
        subset="order_date"
    )
    daily_df = dated_orders_df.groupBy(
        calendar_date("order_date").alias("order_day")
    ).agg(*outcome_aggregates())
    run_streams(
        warehouse,
        Stream(LIVE_DAILY_REVENUE, daily_df, make_upsert_writer(table, "order_day")),
        every=every,
    )
    return table.read_or_empty(daily_df.schema)
