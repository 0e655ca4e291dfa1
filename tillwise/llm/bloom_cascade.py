"""Exact set membership without a join, using a Bloom filter cascade and only built-in Spark functions.

The first filter holds the member keys. The second holds the first filter's false positives from the rest of the
universe, the third holds the members that are false positives of the second, and so on until a filter has no false
positives. A key in the universe is a member if it passes an odd number of filters before being rejected. See
Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.storage import materialized

# Tasks receive one cascade at a time. This limit fits about 10 million members in a universe of 100 billion keys.
MAX_BYTES = 48 << 20
MIN_HASHES = 4


def build_cascades(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> list[DataFrame]:
    """Build cascades (usually one) that distinguish the keys in ``members_df`` from the rest of ``universe_df``.

    Both inputs must have a single column of the same type; nulls and duplicates are ignored. The universe is scanned
    but never shuffled. Cascade size scales with the member count and only logarithmically with the universe size.
    If it would exceed ``max_bytes``, the keys are hash-partitioned across as many cascades as needed.
    """
    member_keys_df = materialized(members_df.toDF("key").dropna().distinct())
    other_keys_df = universe_df.toDF("key").dropna()
    other_count = other_keys_df.agg(F.approx_count_distinct("key")).first()[0]
    num_partitions = 1
    cascades = []
    while len(cascades) < num_partitions:
        in_partition = _is_in_partition(F.col("key"), len(cascades), num_partitions)
        cascade_df = _build_cascade(
            member_keys_df.where(in_partition),
            other_keys_df.where(in_partition),
            other_count // num_partitions,
            max_bytes,
        )
        cascades, num_partitions = (
            ([], 2 * num_partitions)
            if cascade_df is None
            else ([*cascades, cascade_df], num_partitions)
        )
    return cascades


def with_matching_keys(
    df: DataFrame, output_col: str, keys: Column, cascades: Sequence[DataFrame]
) -> DataFrame:
    """Add a column with the ``keys`` array filtered to members. Each additional cascade costs a pass over the data.

    Results are exact for members and for keys in the universe. Null keys never match.
    """
    for partition_id, cascade_df in enumerate(cascades):
        df = _apply_cascade(
            materialized(df) if partition_id else df,
            output_col,
            keys,
            cascade_df,
            partition_id,
            len(cascades),
        )
        keys = F.col(output_col)
    return df


def _build_cascade(
    members_df: DataFrame, other_keys_df: DataFrame, other_count: int, max_bytes: int
) -> DataFrame | None:
    """Return a single-row DataFrame with the cascade's ``levels``, or None if they exceed the size limit."""
    level_keys_df = members_df
    key_count = members_df.count()
    levels = []
    remaining_words = max(max_bytes // 8, 16)
    while key_count or not levels:
        # A false positive rate of key_count / other_count keeps the next filter no larger than this one.
        num_hashes = max(MIN_HASHES, (other_count // max(key_count, 1)).bit_length())
        num_words = max(1, math.ceil(key_count * num_hashes / math.log(2) / 64))
        if (remaining_words := remaining_words - num_words) < 0:
            return None
        levels.append(
            materialized(
                _build_bloom_filter(level_keys_df, len(levels), num_hashes, num_words)
            )
        )
        positives_df = _apply_bloom_filter(other_keys_df, levels[-1])
        false_positives_df = materialized(
            _subtract_keys(positives_df, members_df)
            if len(levels) == 1
            else positives_df
        )
        level_keys_df, other_keys_df, key_count, other_count = (
            false_positives_df,
            level_keys_df,
            false_positives_df.count(),
            key_count,
        )
    return reduce(DataFrame.union, levels).agg(
        F.sort_array(F.collect_list("level")).alias("levels")
    )


def _apply_cascade(
    df: DataFrame,
    output_col: str,
    keys: Column,
    cascade_df: DataFrame,
    partition_id: int,
    num_partitions: int,
) -> DataFrame:
    """Remove one hash partition's non-members from ``keys``, leaving keys in other partitions unchanged."""
    # A lambda can only reference a subquery through a column. The explode separates that column from earlier
    # projections, so Spark inlines the subquery at its only use instead of copying it into every row.
    with_levels_df = df.withColumn(
        output_col, F.explode_outer(F.array(keys))
    ).withColumn(f"{output_col}_levels", cascade_df.scalar())
    filtered_keys = F.filter(
        output_col,
        lambda key: ~_is_in_partition(key, partition_id, num_partitions)
        | _cascade_contains(key, F.col(f"{output_col}_levels")),
    )
    return with_levels_df.select(
        *df.drop(output_col).columns, filtered_keys.alias(output_col)
    )


def _is_in_partition(key: Column, partition_id: int, num_partitions: int) -> Column:
    return (
        F.pmod(F.hash(key), F.lit(num_partitions)) == partition_id
        if num_partitions > 1
        else F.lit(True)
    )


def _cascade_contains(key: Column, levels: Column) -> Column:
    def count_passed_levels(num_passed: Column, level: Column) -> Column:
        return F.when(
            (num_passed == level["depth"]) & _might_contain(key, level), num_passed + 1
        ).otherwise(num_passed)

    return key.isNotNull() & (
        F.aggregate(levels, F.lit(0), count_passed_levels) % 2 == 1
    )


def _bit_index(key: Column, depth: Column, seed: Column, num_words: Column) -> Column:
    return F.pmod(F.xxhash64(key, depth, seed), num_words.cast("long") * 64)


def _might_contain(key: Column, level: Column) -> Column:
    def is_bit_set(seed: Column) -> Column:
        bit = _bit_index(key, level["depth"], seed, F.size(level["words"]))
        return (
            F.bit_get(
                F.get(level["words"], F.shiftright(bit, 6).cast("int")),
                (bit % 64).cast("int"),
            )
            == 1
        )

    return F.forall(level["attempts"], is_bit_set)


def _build_bloom_filter(
    keys_df: DataFrame, depth: int, num_hashes: int, num_words: int
) -> DataFrame:
    """Return a single-row DataFrame whose ``level`` struct stores the Bloom filter as an array of 64-bit words."""
    seeds = F.sequence(F.lit(1), F.lit(num_hashes))
    key_seeds_df = keys_df.select("key", F.explode(seeds).alias("attempt"))
    bits_df = key_seeds_df.select(
        _bit_index(
            F.col("key"), F.lit(depth), F.col("attempt"), F.lit(num_words)
        ).alias("bit")
    )
    zero_words_df = keys_df.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "id", "0L"
    )
    bitmasks_df = bits_df.selectExpr(
        "bit DIV 64 AS place", "shiftleft(1L, int(bit % 64)) AS word"
    ).union(zero_words_df)
    words_df = bitmasks_df.groupBy("place").agg(F.bit_or("word").alias("word"))
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    level = F.struct(
        F.lit(depth).alias("depth"),
        seeds.alias("attempts"),
        ordered_words.alias("words"),
    )
    return words_df.agg(level.alias("level"))


def _apply_bloom_filter(keys_df: DataFrame, level_df: DataFrame) -> DataFrame:
    with_filter_df = keys_df.withColumn(
        "levels", level_df.select(F.array("level")).scalar()
    )
    return with_filter_df.where(
        F.exists("levels", lambda level: _might_contain(F.col("key"), level))
    ).select("key")


def _subtract_keys(keys_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    flagged_df = keys_df.withColumn("unwanted", F.lit(False)).union(
        excluded_df.withColumn("unwanted", F.lit(True))
    )
    return (
        flagged_df.groupBy("key")
        .agg(F.max("unwanted").alias("unwanted"))
        .where("NOT unwanted")
        .select("key")
    )
