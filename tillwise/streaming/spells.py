"""Sessionize orders into activity spells: runs of a customer's orders with no gap long enough to count as churn.

Spark's session windows need a watermark to emit output and drop data older than it. Here a late order can extend a
spell or merge two, regardless of age. One stream pre-aggregates each batch into partial spells, reducing even the
busiest customer to a few rows. A second collects these in per-customer state and merges them into spells.
State grows with the number of batches in which a customer orders, not with the number of orders.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.dates import calendar_date, moment
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.orders import read_order_stream
from tillwise.streaming.runner import (
    StreamRelay,
    Stream,
    run_streams,
    make_upsert_writer,
)

LIVE_SPELLS = "live_activity_spells"

_SPELL_DDL = f"spell_start timestamp_ntz, spell_end timestamp_ntz, orders bigint, spent {MONEY_TOTAL_TYPE}"
_PACKED_SPELLS_DDL = f"customer_id bigint, spells array<struct<{_SPELL_DDL}>>"


def aggregate_partial_spells(dated_orders_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate orders by customer and tumbling window of length ``gap``, which must be a whole number of days.

    Orders in the same window are less than ``gap`` apart, so each partial spell belongs to exactly one spell,
    and even the busiest customer is reduced to about a dozen rows per year.
    """
    window_index = F.floor(F.unix_date(calendar_date("order_date")) / gap.days)
    return (
        dated_orders_df.groupBy("customer_id", window_index.alias("stretch"))
        .agg(
            F.min("order_date").alias("spell_start"),
            F.max("order_date").alias("spell_end"),
            F.count("*").alias("orders"),
            sum_money("order_total").alias("spent"),
        )
        .drop("stretch")
    )


def merge_spells(spells: Column, gap: timedelta) -> Column:
    """Merge a customer's partial or complete spells that overlap or are less than ``gap`` apart."""

    def merge_or_prepend(acc: Column, spell: Column) -> Column:
        latest = F.get(acc, 0)
        merged_spell = F.struct(
            latest.spell_start.alias("spell_start"),
            F.greatest(latest.spell_end, spell.spell_end).alias("spell_end"),
            (latest.orders + spell.orders).alias("orders"),
            (latest.spent + spell.spent).cast(MONEY_TOTAL_TYPE).alias("spent"),
        )
        merged_acc = F.array_prepend(F.slice(acc, 2, F.size(acc)), merged_spell)
        is_within_gap = spell.spell_start < latest.spell_end + F.lit(gap)
        return F.when(is_within_gap, merged_acc).otherwise(F.array_prepend(acc, spell))

    return F.aggregate(
        F.sort_array(spells),
        F.array().cast(f"array<struct<{_SPELL_DDL}>>"),
        merge_or_prepend,
    )


def stream_churn_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    churn_days: int = CHURN_DAYS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's activity spells. ``churned_at`` is null unless the spell ended in churn by ``as_of``."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LIVE_SPELLS)
    # Churn means more than `churn_days` full days of inactivity.
    gap = timedelta(days=churn_days + 1)
    relay = StreamRelay(warehouse, LIVE_SPELLS, _PACKED_SPELLS_DDL)

    def publish_partial_spells(orders_df: DataFrame, batch_id: int) -> None:
        relay.put(_pack_spells(aggregate_partial_spells(orders_df, gap), gap), batch_id)

    dated_orders_df = read_order_stream(spark, data_dir, files_per_batch).dropna(
        subset="order_date"
    )
    merged_spells = merge_spells(F.flatten(F.collect_list("spells")), gap)
    updates_df = _unpack_spells(
        relay.rows().groupBy("customer_id").agg(merged_spells.alias("spells"))
    )
    run_streams(
        warehouse,
        Stream(
            f"{LIVE_SPELLS}_pieces",
            dated_orders_df.select("customer_id", "order_date", "order_total"),
            publish_partial_spells,
        ),
        Stream(LIVE_SPELLS, updates_df, make_upsert_writer(table, "customer_id")),
        every=every,
    )
    churned_at = F.col("spell_end") + F.lit(gap)
    stored_df = table.read_or_empty(updates_df.schema)
    return stored_df.withColumn(
        "churned_at", F.when(churned_at <= moment(as_of), churned_at)
    )


def _pack_spells(partial_spells_df: DataFrame, gap: timedelta) -> DataFrame:
    """Collect partial spells into one row per customer, merging them within the batch to keep state small."""
    spell = F.struct("spell_start", "spell_end", "orders", "spent")
    return partial_spells_df.groupBy("customer_id").agg(
        merge_spells(F.collect_list(spell), gap).alias("spells")
    )


def _unpack_spells(packed_df: DataFrame) -> DataFrame:
    return packed_df.select("customer_id", F.inline("spells"))
