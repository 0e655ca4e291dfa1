"""Point-in-time RFM segment snapshots. Each includes only orders placed strictly before the snapshot time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF
from tillwise.functions.dates import (
    calendar_date,
    moment,
    month_starts,
    full_days_between,
)
from tillwise.functions.labels import NO_SEGMENT
from tillwise.functions.numbers import safe_divide
from tillwise.operators.snapshots import aggregate_at_cutoffs
from tillwise.plans.rfm.scoring import SEGMENT_SCORES, with_scores
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.sources.warehouse import Warehouse

RFM_SNAPSHOTS = "rfm_snapshots"


def build_segment_snapshots(
    orders_df: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Compute every buyer's scores and segment at each snapshot time in a single pass over the orders."""

    def build_aggregates(snapshot_time: datetime) -> list[Column]:
        prior_order_date = F.when(
            F.col("order_date") < moment(snapshot_time), F.col("order_date")
        )
        return [
            F.max(prior_order_date).alias("last_order_date"),
            F.count(prior_order_date).alias("frequency"),
        ]

    history_df = filter_completed(orders_df).where(
        F.col("order_date") < moment(max(snapshot_times))
    )
    measures_df = (
        aggregate_at_cutoffs(
            history_df, ["customer_id"], snapshot_times, build_aggregates
        )
        .where(F.col("frequency") > 0)
        .select(
            calendar_date("cutoff").alias("snapshot_date"),
            "customer_id",
            full_days_between(F.col("last_order_date"), F.col("cutoff")).alias(
                "recency_days"
            ),
            "frequency",
        )
    )
    return with_scores(measures_df, SEGMENT_SCORES, by=["snapshot_date"])


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill segment snapshots for the first of each month up to ``as_of``, and return the full history.

    Only missing partitions are computed, so an interrupted backfill can resume. With ``rebuild``, the
    requested partitions are overwritten. Partitions outside the requested months are never modified.
    """
    snapshot_table = Warehouse(spark, warehouse_dir).table(RFM_SNAPSHOTS)
    existing_partitions = [] if rebuild else snapshot_table.partitions()
    pending_partitions = {
        str(start.date()): start
        for start in month_starts(as_of, months)
        if str(start.date()) not in existing_partitions
    }
    if pending_partitions:
        snapshots_df = build_segment_snapshots(
            Shop(spark, data_dir).orders, list(pending_partitions.values())
        )
        snapshot_table.replace_partitions(
            snapshots_df, "snapshot_date", cleared=pending_partitions
        )
    return snapshot_table.read()


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 3,
) -> DataFrame:
    """Count segment transitions over the last ``months``; new buyers transition from ``none``."""
    start_time, *_, end_time = month_starts(as_of, months + 1)

    def get_segment_at(snapshot_time: datetime) -> Column:
        return F.max(
            F.when(
                F.col("snapshot_date") == moment(snapshot_time).cast("date"),
                F.col("segment"),
            )
        )

    transitions_df = (
        build_segment_snapshots(Shop(spark, data_dir).orders, [start_time, end_time])
        .groupBy("customer_id")
        .agg(
            F.coalesce(get_segment_at(start_time), F.lit(NO_SEGMENT)).alias(
                "from_segment"
            ),
            get_segment_at(end_time).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )
    return transitions_df.withColumn(
        "share",
        safe_divide(
            "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
        ),
    )
