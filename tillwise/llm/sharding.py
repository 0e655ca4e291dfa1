"""Size-balanced sharding using range partitioning with sampled splitters.

Rows are sorted by a three-part key: the group hash, the id hash, and a serial number that breaks ties between
duplicate rows. A size-weighted sample of the keys gives quantile boundaries, and the exact size of each resulting
range is computed. Oversized ranges are resampled and split again. Each shard consists of consecutive ranges, and
row positions are assigned per range, so no task has to hold a whole shard.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import unnest_columns, nest_columns
from tillwise.session import create_small_dataframe
from tillwise.storage import materialized

SORT_KEY_COLUMNS = ("group", "member", "serial")
# Maximum range size as a fraction of the shard size. Single-row ranges are exempt.
MAX_RANGE_FRACTION = 1 / 16
MIN_PARTS = 16
SAMPLES_PER_PART = 16

# A sort key prefix that serves as the inclusive lower bound of a range.
Splitter = tuple[int, ...]


@dataclass(frozen=True)
class RangeStats:
    """Exact statistics for the rows between two splitters. All their sort keys start with ``prefix``."""

    number: int
    rows: int
    size: int
    size_before: int
    largest_row: int
    prefix: Splitter
    highest: Splitter


def with_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    id_column: str = "doc_id",
    group_column: str = "text",
    tolerance: float = 0.005,
    max_group_fraction: float = 0.02,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's zero-based, contiguous position within its shard.

    Shard sizes are within ``tolerance`` of the mean, as far as row and group boundaries allow. Rows with the same
    ``group_column`` value are adjacent and share a shard, unless their total size exceeds both
    ``max_group_fraction`` of a shard and the largest row. The result does not depend on input partitioning.

    Null groups and ids are treated as regular values, and a size that is null or below 1 counts as 1. Duplicate
    rows each get their own slot. Some shards may be empty if there are few or very large rows. Existing ``shard``
    and ``slot`` columns are overwritten; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = nest_columns(
        df,
        size=F.greatest(size.cast("long"), F.lit(1)),
        group=F.shiftright(F.xxhash64(group_column), 1),
        member=F.shiftright(F.xxhash64(id_column), 1),
        serial=F.monotonically_increasing_id(),
    )
    keyed_df, splitters = materialized(keyed_df), []
    while True:
        ranged_df = _with_range(keyed_df, splitters)
        ranges = _collect_range_stats(ranged_df)
        shard_size = sum(stats.size for stats in ranges) / num_shards
        oversized = list(
            _find_oversized_ranges(ranges, shard_size, tolerance, max_group_fraction)
        )
        if not oversized:
            break
        splitters = sorted(
            {*splitters, *_sample_splitters(ranged_df, oversized, shard_size)}
        )

    # Small enough to broadcast: a few dozen rows per shard, regardless of data volume.
    assignments = create_small_dataframe(
        df.sparkSession,
        _assign_ranges_to_shards(ranges, shard_size),
        "range int, shard int, first_slot long",
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy(*SORT_KEY_COLUMNS))
        - 1
    )
    return unnest_columns(
        ranged_df.join(F.broadcast(assignments), "range"),
        shard=F.col("shard"),
        slot=slot,
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``with_shards`` output to a new directory, partitioned as ``shard=N/part=M`` and sorted by ``slot``.

    If the input already has a ``part`` column, underscores are appended to the partition column name.
    """
    part_column = "part"
    while part_column in map(str.lower, sharded_df.columns):
        part_column += "_"
    partitioned_df = sharded_df.withColumn(
        part_column, F.expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", part_column)
    partitioned_df.sortWithinPartitions("shard", part_column, "slot").write.partitionBy(
        "shard", part_column
    ).parquet(path)


def _with_range(keyed_df: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    """Add ``range``, the number of splitters less than or equal to the sort key, using binary search."""
    bounds = create_small_dataframe(
        keyed_df.sparkSession, [(splitters,)], "bounds array<array<long>>"
    ).scalar()
    ranged_df = keyed_df.withColumn("range", F.lit(0))
    # Run one step even without splitters; otherwise Spark plans a join on this constant as a nested loop join.
    for power in reversed(range(max(1, len(splitters).bit_length()))):
        candidate = F.col("range") + (1 << power)
        meets_lower_bound = F.array(*SORT_KEY_COLUMNS) >= F.get(bounds, candidate - 1)
        ranged_df = ranged_df.withColumn(
            "range", F.when(meets_lower_bound, candidate).otherwise(F.col("range"))
        )
    return ranged_df


def _collect_range_stats(ranged_df: DataFrame) -> list[RangeStats]:
    """Collect statistics for each non-empty range, in range order."""
    key_bounds = [
        F.array(*map(agg_func, SORT_KEY_COLUMNS)) for agg_func in (F.min, F.max)
    ]
    stats_rows = (
        ranged_df.groupBy("range")
        .agg(F.count("*"), F.sum("size"), F.max("size"), *key_bounds)
        .collect()
    )
    ranges, size_before = [], 0
    for range_id, row_count, size, max_row_size, min_key, max_key in sorted(stats_rows):
        prefix_length = next(
            (
                depth
                for depth in range(len(SORT_KEY_COLUMNS))
                if min_key[depth] != max_key[depth]
            ),
            len(SORT_KEY_COLUMNS),
        )
        ranges.append(
            RangeStats(
                range_id,
                row_count,
                size,
                size_before,
                max_row_size,
                tuple(min_key[:prefix_length]),
                tuple(max_key),
            )
        )
        size_before += size
    return ranges


def _find_oversized_ranges(
    ranges: Sequence[RangeStats],
    shard_size: float,
    tolerance: float,
    max_group_fraction: float,
) -> Iterator[RangeStats]:
    """Yield ranges that are too large for one task, or that span a shard boundary and exceed the tolerance."""
    max_group_size = max(
        [max_group_fraction * shard_size, *(stats.largest_row for stats in ranges)]
    )
    for stats in ranges:
        spans_boundary = (
            stats.size_before // shard_size
            != (stats.size_before + stats.size - 1) // shard_size
        )
        limit = (tolerance if spans_boundary else MAX_RANGE_FRACTION) * shard_size
        if stats.rows > 1 and stats.size > (
            max(limit, max_group_size) if stats.prefix else limit
        ):
            yield stats


def _sample_splitters(
    ranged_df: DataFrame, oversized: Sequence[RangeStats], shard_size: float
) -> Iterator[Splitter]:
    """Yield splitters for each range at the quantiles of a size-weighted sample of its first varying key column."""
    part_sizes = {
        stats.number: min(stats.size / MIN_PARTS, shard_size * MAX_RANGE_FRACTION / 2)
        for stats in oversized
    }
    sampling_params = [
        (stats.number, len(stats.prefix), part_sizes[stats.number] / SAMPLES_PER_PART)
        for stats in oversized
    ]
    params_df = F.broadcast(
        create_small_dataframe(
            ranged_df.sparkSession,
            sampling_params,
            "range int, depth int, stride double",
        )
    )
    values = ranged_df.join(params_df, "range").withColumn(
        "value", F.get(F.array(*SORT_KEY_COLUMNS), "depth")
    )
    value_sizes = values.groupBy("range", "value", "stride").agg(
        F.sum("size").alias("size")
    )
    # Sample each value with probability size / stride, then give it a weight of at least one stride.
    uniform = F.pmod(F.xxhash64("value", "stride"), F.lit(1 << 53)) / (1 << 53)
    sampled_df = value_sizes.where(uniform * F.col("stride") < F.col("size"))
    samples = defaultdict(list)
    for range_id, value, size in sampled_df.select(
        "range", "value", F.greatest("size", "stride")
    ).collect():
        samples[range_id].append((value, size))
    for stats in oversized:
        split_points = _quantiles(
            sorted(samples[stats.number]), part_sizes[stats.number]
        )
        yield from (
            (*stats.prefix, point)
            for point in split_points or [stats.highest[len(stats.prefix)]]
        )


def _quantiles(samples: Sequence[tuple[int, float]], part_size: float) -> list[int]:
    """Return split points for sorted, weighted samples. A value weighing at least ``part_size`` gets its own part."""
    split_points, running_size = [], 0.0
    for value, size in samples:
        if size >= part_size:
            split_points.append(value)
        running_size += size
        if running_size >= part_size:
            split_points.append(value + 1)
            running_size = 0.0
    return split_points


def _assign_ranges_to_shards(
    ranges: Sequence[RangeStats], shard_size: float
) -> Iterator[tuple[int, int, int]]:
    """Assign each range to the shard containing its midpoint, yielding ``(range, shard, first_slot)``."""
    row_counts = Counter()
    for stats in ranges:
        shard = int((stats.size_before + stats.size / 2) // shard_size)
        yield stats.number, shard, row_counts[shard]
        row_counts[shard] += stats.rows
