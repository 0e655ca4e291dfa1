"""Tests that rank bands and random samples match the result of a global sort."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_results_equal
from tillwise.functions.ordering import numeric_sort_fields
from tillwise.operators.ranking import make_ntile_edges, with_bands, with_ntiles_per_key


def readings(spark, num_rows):
    """Create a DataFrame with many ties, nulls, amounts that differ only at decimal precision, and one hot key."""
    return spark.range(0, num_rows, 1, 5).selectExpr(
        "xxhash64(id) AS id",
        "nullif(id % 3, 2) AS tied",
        "9999999999999999.00 + CAST(id % 50 / 100 AS DECIMAL(2, 2)) AS amount",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 401) END AS state",
        "int(id % 10 < 3) AS label",
    )


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 5), (1, 5), (3, 5), (11, 1), (5003, 5), (5003, 7)]
)
def test_bands_match_window_ntile(spread_spark, count, tiles):
    df = readings(spread_spark, count)
    orderings = {
        "rising": (numeric_sort_fields("tied"), F.asc_nulls_last("tied")),
        "falling": (
            numeric_sort_fields("tied", descending=True, nulls_first=True),
            F.desc_nulls_first("tied"),
        ),
        "exact": (numeric_sort_fields("amount"), F.asc("amount")),
    }
    actual_df = with_bands(
        df,
        {name: [*fields, "id"] for name, (fields, _) in orderings.items()},
        make_ntile_edges(tiles),
    )
    ntile_cols = {
        name: F.ntile(tiles).over(Window.orderBy(sort_col, "id"))
        for name, (_, sort_col) in orderings.items()
    }
    assert_results_equal(actual_df, df.withColumns(ntile_cols))


def test_ntiles_per_key_match_window_ntile_for_hot_small_and_null_groups(spread_spark):
    df = readings(spread_spark, 6000)
    ntile_col = F.ntile(5).over(
        Window.partitionBy("state").orderBy(F.asc_nulls_last("tied"), "id")
    )
    actual_df = with_ntiles_per_key(
        df, {"tile": [*numeric_sort_fields("tied"), "id"]}, 5, "state"
    )
    assert_results_equal(actual_df, df.withColumn("tile", ntile_col))
