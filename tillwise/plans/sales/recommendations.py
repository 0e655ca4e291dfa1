"""Next-purchase product recommendations.

A product's score is the probability that it is the customer's next new purchase: its share of purchases in its
category, times that category's share of the customer's purchases. The latter is smoothed towards the global average,
so customers with few purchases are mostly recommended best sellers.

Product ranking within a category is the same for every customer. Only the top products of the categories a customer
bought from and the top products overall therefore need to be scored. These candidates are generated in the partition
that holds the customer's purchases, and ranked without another shuffle if the catalog can be broadcast.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.dates import moment, latest_mature_cutoff
from tillwise.operators.joins import lookup_join
from tillwise.operators.lines import build_weighted_lines
from tillwise.operators.windows import SlicedWindow, group_sum, row_number
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.session import estimate_task_count
from tillwise.storage import materialized

log = logging.getLogger(__name__)

_PURCHASE_KEYS = ["customer_id", "product_id"]


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    offers: int = 10,
    prior_purchases: float = 10.0,
) -> DataFrame:
    """Recommend the products each buyer is most likely to buy for the first time, and evaluate on a holdout period.

    Training uses purchases before the latest complete month; ``is_hit`` marks recommendations bought since. The hit
    count is logged against a best-seller baseline. ``prior_purchases`` is the pseudo-count for the global average.
    """
    shop = Shop(spark, data_dir)
    num_tasks = estimate_task_count(shop.orders, shop.items)
    purchases = materialized(
        _get_purchases(shop, latest_mature_cutoff(as_of, CHURN_DAYS), num_tasks)
    )
    products = materialized(_rank_products(shop, purchases.where("is_known")))

    # Negate global ranks so that one join key can hold either a global or a category rank.
    ranks = products.selectExpr(
        "product_id", "-shop_place AS shop_place", "shelf_place", "shelf", "shelf_end"
    )
    ranked_purchases = lookup_join(purchases, ranks, "product_id", "inner").repartition(
        num_tasks, "customer_id"
    )
    products_by_rank = products.withColumn(
        "place", F.explode(F.array("shelf_place", -F.col("shop_place")))
    )
    candidates = lookup_join(
        _generate_candidates(ranked_purchases, offers),
        products_by_rank,
        "place",
        "inner",
    )
    # Deduplicate: a best seller in a category the customer bought from is already a candidate for that category.
    candidates = candidates.where("NOT array_contains(listed_shelves, shelf)")

    weight = F.col("own") / F.col("category_purchases") + prior_purchases / F.col(
        "all_purchases"
    )
    scored = candidates.withColumn(
        "score",
        F.col("purchases") * weight / (F.col("known_products") + prior_purchases),
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = scored.withColumn("product_rank", F.row_number().over(rank_window)).where(
        F.col("product_rank") <= offers
    )
    output_columns = [
        "customer_id",
        "product_rank",
        "product_id",
        "score",
        "known_products",
        "is_hit",
    ]
    results = materialized(ranked.select(*output_columns, "baseline_hits"))

    hits = results.selectExpr(
        "count_if(is_hit)",
        "coalesce(sum(baseline_hits) FILTER (WHERE product_rank = 1), 0)",
    )
    log.info(
        "Offers that were bought later: %d, against %d for best sellers", *hits.first()
    )
    return results.select(*output_columns)


def _get_purchases(shop: Shop, cutoff: datetime, num_tasks: int) -> DataFrame:
    """Return each staged customer's distinct products, with ``is_known`` true if first bought before the cutoff."""
    orders = filter_completed(shop.dated_orders).withColumn(
        "is_known", F.col("order_date") < moment(cutoff)
    )
    orders = orders.select("order_id", "customer_id", "is_known")
    items = shop.items.select("order_id", "product_id")
    pairs = (
        build_weighted_lines(orders, items, tasks=num_tasks)
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.bool_or("is_known").alias("is_known"))
    )
    return pairs.join(shop.customers, "customer_id", "left_semi")


def _rank_products(shop: Shop, training_purchases: DataFrame) -> DataFrame:
    """Rank sold catalog products by purchase count, globally (``shop_place``) and by category (``shelf_place``).

    Category ranks do not restart at 1: each category occupies the contiguous range from ``shelf`` to ``shelf_end``.
    """
    categories = shop.products.selectExpr(
        "product_id", "coalesce(lower(trim(category)), '') AS category"
    )
    purchase_counts = (
        training_purchases.groupBy("product_id").count().join(categories, "product_id")
    )
    sold_products = materialized(
        purchase_counts.withColumnRenamed("count", "purchases")
    )
    sort_keys = [-F.col("purchases"), "product_id"]
    purchases = F.col("purchases")
    global_columns = {"shop_place": row_number(), "all_purchases": group_sum(purchases)}
    global_ranks = SlicedWindow.over(sold_products, sort_keys).with_columns(
        **global_columns
    )
    ranked = (
        SlicedWindow.over(global_ranks.rows, ["category", *sort_keys])
        .with_columns(shelf_place=row_number())
        .rows
    )
    category_stats = ranked.groupBy("category").agg(
        F.sum(purchases).alias("category_purchases"),
        F.min("shelf_place").alias("shelf"),
        F.max("shelf_place").alias("shelf_end"),
    )
    return lookup_join(ranked, materialized(category_stats), "category")


def _generate_candidates(ranked_purchases: DataFrame, top_k: int) -> DataFrame:
    """Return a row for each of a buyer's ``top_k`` unpurchased product ranks, globally and per purchased category."""

    def collect_ranks(column: str, condition: str) -> Column:
        return F.collect_list(F.when(F.expr(condition), F.col(column)))

    def top_unpurchased_ranks(start: str, end: str) -> Column:
        return F.expr(
            f"slice(array_except(sequence({start}, {end}), owned), 1, {top_k})"
        )

    by_category = ranked_purchases.groupBy("customer_id", "shelf", "shelf_end").agg(
        collect_ranks("shelf_place", "is_known").alias("owned"),
        collect_ranks("shelf_place", "NOT is_known").alias("later"),
        collect_ranks("shop_place", "is_known").alias("owned_in_shop"),
        collect_ranks("shop_place", "NOT is_known").alias("later_in_shop"),
    )
    category_struct = "struct(picks, later, size(owned) AS own, CAST(array() AS array<bigint>) AS listed_shelves)"
    buyers = (
        by_category.withColumn(
            "picks",
            top_unpurchased_ranks(
                "shelf", f"least(shelf_end, shelf + size(owned) + {top_k})"
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"collect_list(if(size(owned) > 0, {category_struct}, NULL)) AS on_shelves"
            ),
            collect_ranks("shelf", "size(owned) > 0").alias("listed_shelves"),
            F.flatten(F.collect_list("owned_in_shop")).alias("owned"),
            F.flatten(F.collect_list("later_in_shop")).alias("later"),
        )
        .where("size(owned) > 0")
        .withColumn("picks", top_unpurchased_ranks("-1L", f"-size(owned) - {top_k}L"))
    )
    candidate_lists = buyers.selectExpr(
        "customer_id",
        "bigint(size(owned)) AS known_products",
        "size(array_intersect(picks, later)) AS baseline_hits",
        "concat(on_shelves, array(struct(picks, later, 0 AS own, listed_shelves))) AS lists",
    )
    candidates = candidate_lists.select("*", F.inline("lists")).withColumn(
        "place", F.explode("picks")
    )
    return candidates.withColumn(
        "is_hit", F.array_contains("later", F.col("place"))
    ).drop("lists", "picks", "later")
