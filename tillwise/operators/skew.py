"""Skew detection: find hot keys with too many rows for one task, such as a guest checkout account.

Hot keys are estimated from a sample. Operators use them only to distribute work, so they never affect results.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.unions import union_with_labels
from tillwise.session import get_shuffle_partitions

# A key is hot at roughly 1,000 rows or more. Keys outside the top few hundred each account for a
# small share of the table and get no special handling.
SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 512
# Use several salts per shuffle partition to even out hash collisions.
SALTS_PER_PARTITION = 4

# Maps each hot key value to its salt count, most frequent key first.
HotKeys = Mapping[Any, int]


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the hot values of ``key``, which may include null."""
    return find_hot_keys_per_table([df], key)[0]


def find_hot_keys_per_table(dfs: Sequence[DataFrame], key: str) -> list[HotKeys]:
    """Return each table's hot values of ``key`` using a single query. ``MAX_HOT_KEYS`` applies per table."""

    def sample_top_keys(df: DataFrame) -> DataFrame:
        counts = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
        return (
            counts.where(f"count >= {MIN_SAMPLED_ROWS}")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )

    key_counts = union_with_labels("_table", dict(enumerate(map(sample_top_keys, dfs))))
    sorted_counts = sorted(key_counts.collect(), key=lambda row: -row["count"])
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession)
    hot_keys_per_table = [{} for _ in dfs]
    for table_index, value, sample_count in sorted_counts:
        hot_keys_per_table[table_index][value] = min(
            max_salts, 1 + sample_count // MIN_SAMPLED_ROWS
        )
    return hot_keys_per_table


def is_hot_key(key: str, hot_keys: HotKeys) -> Column:
    """Return a predicate matching non-null hot keys. It never evaluates to null, so it is safe to negate."""
    values = [value for value in hot_keys if value is not None]
    return F.isnotnull(key) & F.col(key).isin(values) if values else F.lit(False)


def salt_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the salt count for the row's key, or 1 if the key is not hot."""
    map_entries = [
        F.lit(item)
        for value, num_salts in hot_keys.items()
        if value is not None
        for item in (value, num_salts)
    ]
    count_expr = F.when(F.isnull(key), hot_keys.get(None, 1))
    if map_entries:
        count_expr = count_expr.when(
            is_hot_key(key, hot_keys),
            F.try_element_at(F.create_map(*map_entries), F.col(key)),
        )
    return count_expr.otherwise(1)


def with_row_id(df: DataFrame, needs_id: Column) -> DataFrame:
    """Add ``_serial``, an increasing row ID that is unique even across duplicate rows.

    Like Spark's ``repartition(n)``, and unlike ``rand()``, this is safe under task retries: rows
    matching ``needs_id`` are first sorted deterministically within their partition.
    """
    sort_cols = [
        F.when(needs_id, key)
        for key in (F.xxhash64(*df.columns), F.struct(*df.columns))
    ]
    return df.sortWithinPartitions(*sort_cols).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
