"""Tests that sliced windows match native Spark windows while splitting large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_results_equal
from tillwise.operators import windows
from tillwise.operators.skew import find_hot_keys
from tillwise.operators.windows import UNBOUNDED_FRAME, SlicedWindow


@pytest.fixture
def events(spread_spark):
    """Return skewed events: half share one key, and ``note`` is sparse enough to be all null in some slices."""
    return spread_spark.range(0, 6000, 1, 5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN 1 + id % 301 END AS key",
        "id % 3 AS side",
        "nullif(xxhash64(id), xxhash64(0L)) AS moment",
        "id % 7 - 2 AS amount",
        "if(id % 2999 = 0 OR id % 10 = 1, id, NULL) AS note",
    )


def apply_window_functions(window: SlicedWindow):
    amount = F.col("amount")
    return window.with_columns(
        place=windows.row_number(),
        so_far=windows.running_sum(amount),
        overall=windows.group_sum(amount),
        before=windows.lag_value(amount),
        after=windows.lead_value(amount),
        known=windows.last_non_null(F.col("note")),
    ).rows


def apply_native_window_functions(df, partition_cols):
    window = Window.partitionBy(*partition_cols).orderBy("moment")
    return df.select(
        "*",
        F.count("*").over(window).alias("place"),
        F.sum("amount").over(window).alias("so_far"),
        F.sum("amount").over(window.rowsBetween(*UNBOUNDED_FRAME)).alias("overall"),
        F.lag("amount").over(window).alias("before"),
        F.lead("amount").over(window).alias("after"),
        F.last("note", ignorenulls=True).over(window).alias("known"),
    )


@pytest.mark.parametrize("by", [[], ["side"]])
def test_low_cardinality_window_matches_native(events, by):
    assert_results_equal(
        apply_window_functions(SlicedWindow.over(events, ["moment"], by)),
        apply_native_window_functions(events, by),
    )


@pytest.mark.parametrize("hot", [{}, {0: 4, 5: 2, None: 2}])
def test_per_key_window_matches_native_regardless_of_hot_keys(events, hot):
    assert_results_equal(
        apply_window_functions(SlicedWindow.per_key(events, "key", ["moment"], hot)),
        apply_native_window_functions(events, ["key"]),
    )


def test_hot_key_is_split_evenly_when_all_sort_values_tie(events):
    window = SlicedWindow.per_key(
        events.withColumn("instant", F.lit(1)),
        "key",
        ["instant"],
        find_hot_keys(events, "key"),
    )
    slice_sizes = [
        size
        for _, size in window.sliced.where("key = 0")
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert sum(slice_sizes) == 3000
    assert max(slice_sizes) < 1000
