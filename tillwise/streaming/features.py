"""Churn features and scores updated incrementally per micro-batch, without reprocessing customer history.

Each job runs two streams. The first joins new orders and items to each other and to the history on order ID, then
aggregates the new matches by customer. The second accumulates those increments in keyed state, one entry per customer.
An entry holds the customer's distinct product IDs, so its size is bounded by the product catalog.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF
from tillwise.functions.numbers import total
from tillwise.models.boosting import PROBABILITY, Boosting, with_probability
from tillwise.plans.churn.features import (
    build_customer_lines,
    build_features_as_of,
    order_aggregates,
    build_shop_features,
)
from tillwise.plans.churn.mart import CHURN_MODEL, MART_BOOSTING, train, with_risk
from tillwise.plans.staging.models import CUSTOMERS, ORDER_ITEMS, Shop
from tillwise.session import (
    ROWS_PER_TASK,
    fits_broadcast,
    run_concurrently,
    create_small_dataframe,
)
from tillwise.sources.raw import stream_raw
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import cached
from tillwise.streaming.history import OrderHistory
from tillwise.streaming.orders import read_order_stream
from tillwise.streaming.runner import (
    StreamRelay,
    Stream,
    make_idempotent_writer,
    run_streams,
    make_upsert_writer,
)

LIVE_CUSTOMER_ITEMS = "live_customer_items"
LIVE_CHURN_SCORES = "live_churn_scores"
# Each join task holds three sort buffers: orders, items, and the joined lines being aggregated.
ROWS_PER_JOIN_TASK = ROWS_PER_TASK // 3

_AMOUNTS = ("lines", "quantity")


def stream_customer_items(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the order and item streams and maintain line, unit and distinct product counts per customer.

    An order-item pair is counted in the micro-batch in which its second row arrives, regardless of the delay.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    totals = warehouse.table(LIVE_CUSTOMER_ITEMS)
    join_stream, increments = _build_item_increment_streams(
        warehouse, LIVE_CUSTOMER_ITEMS, data_dir, files_per_batch
    )
    updated_totals = increments.groupBy("customer_id").agg(*_item_aggregates())
    aggregation_stream = Stream(
        LIVE_CUSTOMER_ITEMS, updated_totals, make_upsert_writer(totals, "customer_id")
    )
    run_streams(warehouse, join_stream, aggregation_stream, every=every)
    return totals.read_or_empty(updated_totals.schema)


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score a customer with the warehouse's saved classifier whenever one of their orders arrives.

    An account or item that arrives after its order also updates the score.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    model = warehouse.model(CHURN_MODEL).load()
    scores = warehouse.table(LIVE_CHURN_SCORES)
    join_stream, events = _build_item_increment_streams(
        warehouse, LIVE_CHURN_SCORES, data_dir, files_per_batch
    )
    accounts = CUSTOMERS.stage(
        stream_raw(spark, data_dir, CUSTOMERS.source, files_per_batch)
    )
    for df in (
        read_order_stream(spark, data_dir, files_per_batch),
        accounts.withColumn("is_account", F.lit(True)),
    ):
        events = events.unionByName(df, allowMissingColumns=True)
    profiles = events.groupBy("customer_id").agg(
        *order_aggregates(where="order_id IS NOT NULL"),
        *_item_aggregates(),
        F.max("signup_date").alias("signup_date"),
        F.max("is_account").alias("has_account"),
    )

    def score_profiles(df: DataFrame) -> DataFrame:
        return with_risk(
            model,
            build_features_as_of(df.where("has_account AND total_orders > 0"), as_of),
        )

    writer = make_idempotent_writer(
        scores,
        lambda df, batch_id: scores.upsert(
            score_profiles(df), "customer_id", batch=batch_id
        ),
    )
    run_streams(
        warehouse, join_stream, Stream(LIVE_CHURN_SCORES, profiles, writer), every=every
    )
    return (
        scores.read()
        if scores.exists()
        else score_profiles(create_small_dataframe(spark, [], profiles.schema))
    )


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
    boosting: Boosting = MART_BOOSTING,
) -> DataFrame:
    """Update the streaming scores and join them to the batch scores for comparison. The two must be equal.

    If the warehouse has no classifier yet, one is trained and saved before the stream starts.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    saved_model = warehouse.model(CHURN_MODEL)
    if saved_model.exists():
        features = build_shop_features(shop, as_of)
    else:
        training = train(shop, as_of, boosting=boosting)
        saved_model.save(training.model)
        features = training.customers
    streaming_scores = stream_churn_scores(
        spark,
        data_dir,
        warehouse_dir=warehouse.path,
        as_of=as_of,
        files_per_batch=files_per_batch,
    )
    batch_scores = with_probability(saved_model.load(), features, "batch_probability")
    return streaming_scores.join(
        batch_scores.select("customer_id", "batch_probability"), "customer_id"
    ).select(
        "customer_id",
        "total_orders",
        "days_since_last_order",
        PROBABILITY,
        "batch_probability",
        "churn_segment",
    )


def _build_item_increment_streams(
    warehouse: Warehouse, name: str, data_dir: str, files_per_batch: int | None
) -> tuple[Stream, DataFrame]:
    """Build the order-item join stream and a streaming DataFrame of the per-customer increments it produces."""
    spark = warehouse.spark
    order_history, item_history = (
        OrderHistory(warehouse.table(f"{name}_{suffix}"))
        for suffix in ("orders", "items")
    )
    relay = StreamRelay(
        warehouse,
        name,
        "customer_id bigint, lines bigint, quantity bigint, products array<bigint>",
    )

    def emit_increments(lines: DataFrame, batch_id: int) -> None:
        relay.put(_aggregate_by_customer(lines), batch_id)

    def join_and_emit(
        orders: DataFrame, items: DataFrame, row_count: int, batch_id: int
    ) -> None:
        if not order_history.table.exists():
            emit_increments(_join_order_items(orders, items, row_count), batch_id)
            return
        with (
            cached(order_history.matching(items)) as (old_orders, old_order_count),
            cached(item_history.matching(orders)) as (old_items, old_item_count),
        ):
            new_order_lines = _join_order_items(
                orders, items.unionByName(old_items), row_count + old_item_count
            )
            emit_increments(
                new_order_lines.unionByName(
                    _join_order_items(old_orders, items, row_count + old_order_count)
                ),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as (events, row_count):
            is_order = F.col("customer_id").isNotNull()
            orders = events.where(is_order).select("order_id", "customer_id")
            items = events.where(~is_order).drop("customer_id")
            if relay.lacks_batch(batch_id):
                join_and_emit(orders, items, row_count, batch_id)
            run_concurrently(
                spark,
                lambda: order_history.add(orders, batch_id),
                lambda: item_history.add(items, batch_id),
            )

    orders = read_order_stream(spark, data_dir, files_per_batch).select(
        "order_id", "customer_id"
    )
    items = ORDER_ITEMS.stage(
        stream_raw(spark, data_dir, ORDER_ITEMS.source, files_per_batch)
    )
    orders_and_items = orders.unionByName(
        items.select("order_id", "product_id", "quantity"), allowMissingColumns=True
    )
    return Stream(
        f"{name}_matching", orders_and_items, process_batch
    ), _explode_products(relay.rows())


def _join_order_items(orders: DataFrame, items: DataFrame, max_rows: int) -> DataFrame:
    """Join orders to items, given at most ``max_rows`` input rows. A shuffle join runs in tasks of bounded size."""
    is_broadcast = fits_broadcast(orders) or fits_broadcast(items)
    return build_customer_lines(
        orders,
        items,
        tasks=None if is_broadcast else math.ceil(max_rows / ROWS_PER_JOIN_TASK),
    )


def _aggregate_by_customer(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer. Partial aggregation before the shuffle mitigates skew from hot keys."""
    sums = (F.sum(amount).alias(amount) for amount in _AMOUNTS)
    return lines.groupBy("customer_id").agg(
        *sums, F.collect_set("product_id").alias("products")
    )


def _explode_products(increments: DataFrame) -> DataFrame:
    """Explode each customer's products, keeping one row if there are none. Only the first row carries the amounts.

    The explode runs after the shuffle on the state key, so no task has to sort the exploded rows of entire files.
    """
    product = F.posexplode_outer("products").alias("position", "product_id")
    amounts = (
        F.when(F.col("position") > 0, 0).otherwise(F.col(amount)).alias(amount)
        for amount in _AMOUNTS
    )
    return (
        increments.repartition("customer_id")
        .select("*", product)
        .select("customer_id", "product_id", *amounts)
    )


def _item_aggregates() -> list[Column]:
    return [
        total("lines").alias("line_count"),
        total("quantity").alias("total_items"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products"),
    ]
