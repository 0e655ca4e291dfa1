"""Exact rank bands, such as quintiles, over tables of any size.

``NTILE`` over a whole table runs in a single task. Since each band is defined by the sort key of its first
row, this module runs a distributed sort on the keys alone and looks up the band boundaries by position.
Rows are then assigned to bands by comparison with those boundaries, so full rows are never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.ordering import SortOrder, sort_key
from tillwise.operators.skew import find_hot_keys, is_hot_key
from tillwise.operators.unions import union_with_labels
from tillwise.session import create_small_dataframe
from tillwise.storage import materialized

# Maps a group's row count to the zero-based start offset of each band after the first.
BandEdges = Callable[[int], list[int]]


def make_ntile_edges(num_tiles: int) -> BandEdges:
    """Return an edge function matching ``NTILE``: band sizes differ by at most one, larger bands first."""
    return lambda size: [
        size // num_tiles * tile + min(size % num_tiles, tile)
        for tile in range(1, num_tiles)
    ]


def with_bands(
    df: DataFrame,
    sort_orders: Mapping[str, SortOrder],
    edges_fn: BandEdges,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each named sort order with the row's 1-based rank band within its group.

    Each sort order must be unique within a group. Groups must be few and non-null because one row per group
    is broadcast; use ``with_ntiles_per_key`` for high-cardinality keys. ``df`` is evaluated several times.
    """
    sort_keys = {name: sort_key(order) for name, order in sort_orders.items()}
    boundaries = _find_band_boundaries(
        _build_sorted_keys(df, sort_orders, by), list(sort_orders), edges_fn, by
    )
    if by:
        with_boundaries = df.join(F.broadcast(boundaries), list(by))
    else:
        with_boundaries = df.withColumn("_starts", boundaries.scalar())
    band_cols = [
        _assign_band(name, later_bands=len(edges_fn(0))) for name in sort_orders
    ]
    return with_boundaries.withColumns(sort_keys).select(*df.columns, *band_cols)


def with_ntiles_per_key(
    df: DataFrame, sort_orders: Mapping[str, SortOrder], num_tiles: int, key: str
) -> DataFrame:
    """Add ``NTILE`` columns partitioned by ``key``, which may be high-cardinality and skewed."""
    ntile_cols = {
        name: F.ntile(num_tiles).over(Window.partitionBy(key).orderBy(*order))
        for name, order in sort_orders.items()
    }
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumns(ntile_cols)
    hot_df = with_bands(
        df.where(is_hot_key(key, hot_keys)),
        sort_orders,
        make_ntile_edges(num_tiles),
        [key],
    )
    return hot_df.unionByName(
        df.where(~is_hot_key(key, hot_keys)).withColumns(ntile_cols)
    )


def _build_sorted_keys(
    df: DataFrame, sort_orders: Mapping[str, SortOrder], by: Sequence[str]
) -> DataFrame:
    """Return the sorted keys of each ``_order``. ``_row`` increases in sort order and is consecutive per ``_slice``."""

    def sort_keys_for(name: str) -> DataFrame:
        sort_cols = [f"field_{index}" for index in range(len(sort_orders[name]))]
        projected_df = df.select(*by, *sort_orders[name]).toDF(*by, *sort_cols)
        sorted_df = projected_df.repartitionByRange(
            *by, *sort_cols
        ).sortWithinPartitions(*by, *sort_cols)
        return sorted_df.select(*by, sort_key(sort_cols).alias(name))

    keys_df = union_with_labels(
        "_order", {name: sort_keys_for(name) for name in sort_orders}
    )
    return materialized(
        keys_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _find_band_boundaries(
    keys_df: DataFrame,
    order_names: Sequence[str],
    edges_fn: BandEdges,
    by: Sequence[str],
) -> DataFrame:
    """Return one row per group, with ``_starts`` holding each sort order's start keys for the bands after the first."""
    # Small enough to collect: one row per shuffle partition, plus one per group.
    slice_stats = (
        keys_df.groupBy(*by, "_order", "_slice")
        .agg(F.min("_row"), F.count("*"))
        .collect()
    )
    row_ranges = defaultdict(list)
    for *group, name, _, first_row, row_count in sorted(
        slice_stats, key=lambda row: row["_slice"]
    ):
        row_ranges[tuple(group), name].append(range(first_row, first_row + row_count))

    boundary_ids = {
        ranking: _get_row_numbers_at(ranges, edges_fn(sum(map(len, ranges))))
        for ranking, ranges in row_ranges.items()
    }
    ids_sql = ", ".join(
        str(row_id) for row_ids in boundary_ids.values() for row_id in row_ids
    )
    keys_by_id = {
        row["_row"]: row[row["_order"]]
        for row in keys_df.where(f"_row IN ({ids_sql or 'NULL'})").collect()
    }

    groups = {group for group, _ in row_ranges}
    boundaries = [
        (
            *group,
            tuple(
                [keys_by_id[row_id] for row_id in boundary_ids[group, name]]
                for name in order_names
            ),
        )
        for group in groups
    ]
    template_df = keys_df.select(
        *by,
        F.struct(*(F.array(name).alias(name) for name in order_names)).alias("_starts"),
    )
    return create_small_dataframe(keys_df.sparkSession, boundaries, template_df.schema)


def _get_row_numbers_at(
    row_ranges: Sequence[range], positions: Sequence[int]
) -> list[int]:
    """Return the row numbers at ascending zero-based positions in the concatenated ranges, skipping any past the end."""
    row_numbers, offset = [], 0
    for row_range in row_ranges:
        row_numbers += [
            row_range[position - offset]
            for position in positions
            if offset <= position < offset + len(row_range)
        ]
        offset += len(row_range)
    return row_numbers


def _assign_band(name: str, later_bands: int) -> Column:
    """Return 1 plus the number of band boundaries at or below the sort key in column ``name``."""
    indicators = [
        f"if(`{name}` >= get(_starts.`{name}`, {index}), 1, 0)"
        for index in range(later_bands)
    ]
    return F.expr(f"{' + '.join(['1', *indicators])} AS `{name}`")
