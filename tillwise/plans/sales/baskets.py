"""Market basket analysis: products that are bought together.

A basket is the set of products in a completed order. Pairs from regular baskets are aggregated map-side,
so only partial counts per pair are shuffled, never a row per basket and pair.

A heavy basket is one whose order id is a hot key. Enumerating its pairs is quadratic in its size, so it is
never collected into a single task. Instead, each product stores the ids of the heavy baskets that contain it,
and the size of the intersection of two products' ids is added to their pair count. Pairs that occur only in
heavy baskets are found by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). All counts are exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import safe_divide
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.operators.skew import HotKeys, find_hot_keys, is_hot_key
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.session import get_shuffle_partitions
from tillwise.storage import materialized


def compute_pair_affinity(
    orders: DataFrame, items: DataFrame, min_baskets: int
) -> DataFrame:
    """Compute support, confidence and lift for product pairs that co-occur in at least ``min_baskets`` orders."""
    order_products = items.select("order_id", "product_id").where(
        "product_id IS NOT NULL"
    )
    hot_keys = find_hot_keys(order_products, "order_id")
    baskets = materialized(_build_baskets(orders, order_products, hot_keys))
    product_stats = materialized(
        baskets.select(F.explode("products").alias("product"), "heavy_basket")
        .groupBy("product")
        .agg(
            F.count("*").alias("baskets"),
            F.sort_array(F.collect_set("heavy_basket")).alias("heavy"),
        )
        .where(F.col("baskets") >= min_baskets)
    )

    candidate_pairs = _generate_regular_basket_pairs(baskets)
    if len(hot_keys) >= min_baskets:
        candidate_pairs = candidate_pairs.unionByName(
            _find_heavy_candidate_pairs(product_stats, min_baskets)
        )
    pairs = candidate_pairs.groupBy("product_a", "product_b").agg(
        F.sum("ordinary").alias("ordinary")
    )
    # Prune before joining: most pairs would miss the threshold even if they were in every heavy basket.
    pairs = pairs.where(F.col("ordinary") + len(hot_keys) >= min_baskets)
    for side in "ab":
        side_stats = product_stats.toDF(
            *(f"{column}_{side}" for column in product_stats.columns)
        )
        pairs = pairs.join(side_stats, f"product_{side}")

    total_baskets = baskets.agg(
        F.count_if(F.isnull("heavy_basket")) + F.count_distinct("heavy_basket")
    ).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.withColumn(
            "pair_baskets",
            F.col("ordinary") + F.size(F.array_intersect("heavy_a", "heavy_b")),
        )
        .where(F.col("pair_baskets") >= min_baskets)
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            safe_divide("pair_baskets", "baskets_a").alias("confidence_a_to_b"),
            safe_divide("pair_baskets", "baskets_b").alias("confidence_b_to_a"),
            safe_divide(
                F.col("pair_baskets").cast("double") * total_baskets, lift_denominator
            ).alias("lift"),
        )
    )


def product_pair_affinity(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in completed orders, with confidence and lift, for cross-sell offers."""
    shop = Shop(spark, data_dir)
    return compute_pair_affinity(filter_completed(shop.orders), shop.items, min_baskets)


def _build_baskets(
    orders: DataFrame, order_products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Collect each order's distinct products into a sorted ``products`` array.

    Heavy baskets keep one row per product and get a ``heavy_basket`` id, numbered from the largest.
    """
    is_heavy = is_hot_key("order_id", hot_keys)
    hot_key_rank = F.array_position(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.col("order_id")
    )
    return (
        salted_join(
            order_products,
            orders.select("order_id").distinct(),
            "order_id",
            "left_semi",
            hot_keys,
        )
        .groupBy("order_id", F.when(is_heavy, F.col("product_id")))
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .select("products", F.when(is_heavy, hot_key_rank).alias("heavy_basket"))
    )


def _generate_regular_basket_pairs(baskets: DataFrame) -> DataFrame:
    remaining_products = F.slice("products", F.col("place") + 2, F.size("products"))
    exploded = baskets.select(
        "products", F.posexplode("products").alias("place", "product_a")
    )
    return exploded.select(
        "product_a",
        F.explode(remaining_products).alias("product_b"),
        F.lit(1).alias("ordinary"),
    )


def _find_heavy_candidate_pairs(products: DataFrame, min_baskets: int) -> DataFrame:
    """Use prefix filtering to find pairs that may co-occur in at least ``min_baskets`` heavy baskets.

    A qualifying pair still co-occurs in its smallest shared basket after each product's ``min_baskets - 1``
    largest baskets are dropped, so the largest baskets overall are never self-joined.
    """
    prefix_baskets = F.slice("heavy", F.lit(min_baskets), F.size("heavy"))
    members = products.select(F.explode(prefix_baskets).alias("basket"), "product")
    left = members.repartition(
        get_shuffle_partitions(products.sparkSession), "product"
    ).toDF("basket", "product_a")
    pairs = lookup_join(left, members.toDF("basket", "product_b"), "basket", "inner")
    return pairs.where("product_a < product_b").select(
        "product_a", "product_b", F.lit(0).alias("ordinary")
    )
