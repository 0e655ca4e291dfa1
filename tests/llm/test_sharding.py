"""Tests for shard balancing, slot assignment, co-location of duplicates and file output."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tillwise.llm.sharding import with_shards, write_shards
from tillwise.session import create_small_dataframe

SCHEMA = "doc_id long, text string, bytes long"


def collect_shards(sharded_df):
    shards = defaultdict(list)
    for row in collect_rows(sharded_df):
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def assert_balanced(shards, num_shards, tolerance):
    sizes = [sum(row["bytes"] for row in shards[shard]) for shard in range(num_shards)]
    assert len(shards) == num_shards
    assert sizes == pytest.approx([sum(sizes) / num_shards] * num_shards, rel=tolerance)


def test_shards_are_balanced_colocate_duplicates_and_ignore_input_partitioning(
    spread_spark,
):
    rng = random.Random(0)
    rows = [
        (doc_id, f"text {rng.randrange(20_000)}", rng.choice([1, 1, 1, 20]))
        for doc_id in range(30_000)
    ]
    df = create_small_dataframe(spread_spark, rows, SCHEMA)
    sharded_df = with_shards(df, 6, F.col("bytes"))
    shards = collect_shards(sharded_df)
    assert_balanced(shards, 6, 0.005)
    assert sum(len({row["text"] for row in shard}) for shard in shards.values()) == len(
        {row[1] for row in rows}
    )
    assert sorted(sharded_df.collect()) == sorted(
        with_shards(df.repartition(7), 6, F.col("bytes")).collect()
    )


def test_hot_key_and_heavily_duplicated_row_are_split_across_shards(spread_spark):
    rows = [
        (doc_id, "hot" if doc_id % 2 else str(doc_id), 10) for doc_id in range(8000)
    ] + [(None, None, 10)] * 4000
    shards = collect_shards(
        with_shards(
            create_small_dataframe(spread_spark, rows, SCHEMA), 12, F.col("bytes")
        )
    )
    assert sum(map(len, shards.values())) == len(rows)
    assert_balanced(shards, 12, 0.02)


def test_handles_invalid_sizes_oversized_row_and_conflicting_columns(spark):
    rows = [
        (1, "", None),
        (2, None, -5),
        (3, "x" * 1_000_000, 10**12),
        (4, "a", 0),
        (4, "a", 0),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA)
    ).withColumn("Shard", F.lit("old"))
    sharded_df = with_shards(df, 24, F.col("bytes"))
    sharded_rows = [
        row for shard in collect_shards(sharded_df).values() for row in shard
    ]
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "bytes",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert sorted(row["doc_id"] for row in sharded_rows) == [1, 2, 3, 4, 4]
    assert all(
        0 <= row["shard"] < 24 and row[name] == name
        for row in sharded_rows
        for name in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert with_shards(empty_df, 3, F.col("bytes")).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        with_shards(empty_df, 0, F.col("bytes"))


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(doc_id, str(doc_id), 1) for doc_id in range(100)], SCHEMA
    )
    write_shards(
        with_shards(df, 2, F.col("bytes")), str(tmp_path / "shards"), rows_per_file=20
    )
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert slots == [list(range(0, 20)), list(range(20, 40)), list(range(40, 50))] * 2
