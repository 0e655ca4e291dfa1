"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_results_equal, collect_rows
from tillwise.operators.joins import as_of_join, lookup_join, salted_join
from tillwise.operators.lines import build_weighted_lines
from tillwise.operators.skew import find_hot_keys, with_row_id
from tillwise.session import fits_broadcast


def create_skewed_df(spark, num_rows=12_000):
    """Create a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 997 END"
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"{key_expr} AS key", "id AS value"
    )


def dimension(spark):
    return spark.range(700).selectExpr(
        "nullif(id % 600, 5) AS key", "string(id) AS name"
    )


def test_find_hot_keys_returns_most_frequent_first(spark):
    assert list(find_hot_keys(create_skewed_df(spark), "key")) == [7, None]
    assert not find_hot_keys(create_skewed_df(spark), "value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spread_spark, how):
    fact_df = create_skewed_df(spread_spark)
    dim_df = dimension(spread_spark)
    assert_results_equal(
        lookup_join(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "value"], ["key"]], ids=["different rows", "exact copies"]
)
def test_lookup_join_distributes_hot_keys_when_it_cannot_broadcast(
    spread_spark, columns
):
    joined_df = lookup_join(
        create_skewed_df(spread_spark, 60_000).coalesce(1).select(*columns),
        dimension(spread_spark),
        "key",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_row_ids_are_independent_of_input_order(spark):
    def build_rows_with_ids(range_df):
        df = range_df.selectExpr(
            "nullif(id % 3, 0) AS a", "nullif(id % 4, 0) AS b", "id % 5 > 0 AS needed"
        )
        return with_row_id(df, F.col("needed")).where("needed")

    assert_results_equal(
        build_rows_with_ids(spark.range(0, 500, 1, 1)),
        build_rows_with_ids(spark.range(499, -1, -1, 1)),
    )


def test_fits_broadcast_respects_threshold(spark, spread_spark):
    assert fits_broadcast(dimension(spark))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(dimension(spread_spark))


def test_inner_join_supports_salting_both_sides(spread_spark):
    left_df = create_skewed_df(spread_spark, 200)
    right_df = create_skewed_df(spread_spark, 300).toDF("key", "other")
    joined_df = salted_join(
        left_df, right_df, "key", "inner", {7: 2, 1: 4, None: 3}, {7: 5, 1: 2, 5: 3}
    )
    assert_results_equal(joined_df, left_df.join(right_df, "key"))


@pytest.mark.parametrize(
    ("how", "hot_right"), [("full", None), ("right", None), ("left", {7: 2})]
)
def test_salted_join_rejects_joins_that_are_unsafe_to_salt(spark, how, hot_right):
    with pytest.raises(ValueError, match="salting"):
        salted_join(
            create_skewed_df(spark), dimension(spark), "key", how, {7: 2}, hot_right
        )


def test_weighted_lines_multiply_duplicate_counts_without_row_explosion(spread_spark):
    orders_df = spread_spark.range(200_000).selectExpr(
        "if(id < 10, id, 0) AS order_id", "1L AS customer_id"
    )
    items_df = spread_spark.range(300_000).selectExpr(
        "if(id < 10, id, 0) AS order_id", "2L AS quantity"
    )
    expected_lines = 199_991 * 299_991 + 9
    totals = (
        build_weighted_lines(orders_df, items_df)
        .agg(F.count("*"), F.sum("lines"), F.sum("quantity"))
        .first()
    )
    assert totals == (10, expected_lines, 2 * expected_lines)


def test_as_of_join_selects_latest_version_at_or_before_each_event(spread_spark):
    events_df = spread_spark.range(0, 5000, 1, 4).selectExpr(
        "if(id % 2 = 0, 0, id % 40) AS key", "id % 97 AS at", "id"
    )
    versions_df = spread_spark.range(300).selectExpr(
        "id % 30 AS key",
        "if(id < 15, NULL, id div 30 * 9 + 3) AS since",
        "nullif(id % 7, 0) AS state",
    )
    history = sorted(
        collect_rows(versions_df), key=lambda version: version["since"] or 0
    )
    joined_rows = collect_rows(
        as_of_join(events_df, versions_df, "key", "at", "since", ["state"])
    )
    assert len(joined_rows) == 5000
    for event in joined_rows:
        prior_states = [
            row["state"]
            for row in history
            if row["key"] == event["key"] and (row["since"] or 0) <= event["at"]
        ]
        assert event["state"] == (prior_states[-1] if prior_states else None)
