"""Skew-aware join of orders to their items, for jobs that aggregate the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import salted_join
from tillwise.operators.skew import HotKeys, find_hot_keys_per_table, is_hot_key

# Additive item measures. All other columns on both sides are treated as dimensions.
ITEM_AMOUNTS = ("quantity", "subtotal")


def find_hot_order_ids(orders: DataFrame, items: DataFrame) -> list[HotKeys]:
    """Return the hot order ids of ``orders`` and of ``items``, in that order."""
    return find_hot_keys_per_table([orders, items], "order_id")


def build_weighted_lines(
    orders: DataFrame,
    items: DataFrame,
    hot_keys: Sequence[HotKeys] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join orders to items on ``order_id``; an output row may represent several order-item pairs.

    ``lines`` counts those pairs, and ``quantity`` and ``subtotal`` are summed over them. Rows with a hot order id
    are pre-aggregated on each side, so duplicate orders and items multiply the measures instead of fanning out
    the join. Without hot ids this is a plain join. Pass only the columns needed, and pass ``hot_keys`` from the
    underlying tables if the inputs are expensive to sample. ``tasks`` sets the join's partition count.
    """
    hot_orders, hot_items = hot_keys or find_hot_order_ids(orders, items)
    measures = [
        "lines",
        *(column for column in ITEM_AMOUNTS if column in items.columns),
    ]
    items = _preaggregate_hot_rows(
        items.withColumn("lines", F.lit(1).cast("bigint")), hot_items, measures
    )
    if not hot_orders:
        return salted_join(
            orders, items, "order_id", "inner", hot_orders, hot_items, tasks
        )
    orders = _preaggregate_hot_rows(
        orders.withColumn("_copies", F.lit(1)), hot_orders, ["_copies"]
    )
    joined_df = salted_join(
        orders, items, "order_id", "inner", hot_orders, hot_items, tasks
    )
    return joined_df.withColumns(
        {measure: F.col(measure) * F.col("_copies") for measure in measures}
    ).drop("_copies")


def _preaggregate_hot_rows(
    df: DataFrame, hot_keys: HotKeys, measures: Sequence[str]
) -> DataFrame:
    if not hot_keys:
        return df
    is_hot = is_hot_key("order_id", hot_keys)
    aggregated_df = (
        df.where(is_hot)
        .groupBy(*(column for column in df.columns if column not in measures))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    return df.where(~is_hot).unionByName(aggregated_df)
