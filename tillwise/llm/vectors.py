"""Helpers that validate, deduplicate, sample and normalize embeddings for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tillwise.llm.arrays import flatten_lists
from tillwise.llm.samples import hash_sample
from tillwise.operators.joins import lookup_join
from tillwise.storage import materialized, replace_materialized


def select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Materialize one ``(id, vector)`` row for each id with a finite, non-zero vector that contains no nulls.

    Rows with a null id are dropped. Duplicate ids keep their smallest valid vector in array order.
    """
    is_float32 = isinstance(
        rows.select(vector_column).schema[0].dataType.elementType, FloatType
    )
    vector = F.col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors_df.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return keep_first_per_key(materialized(valid_df), "id", order="vector")


def keep_first_per_key(df: DataFrame, key: str, order: str, rows: int = 1) -> DataFrame:
    """Replace a materialized table with its first ``rows`` rows per ``key``, ordered by ``order``.

    Key hashes are counted first, so only the vectors of keys that exceed the limit have to be sorted.
    """
    hashed_df = df.withColumn("hash", F.xxhash64(key))
    over_limit_df = materialized(
        hashed_df.groupBy("hash").count().where(F.col("count") > rows).select("hash")
    )
    if over_limit_df.isEmpty():
        return df
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(order))
    top_df = (
        lookup_join(hashed_df, over_limit_df, "hash", "left_semi")
        .withColumn("place", row_num)
        .where(F.col("place") <= rows)
    )
    within_limit_df = lookup_join(hashed_df, over_limit_df, "hash", "left_anti")
    return replace_materialized(
        df, top_df.select(*df.columns).union(within_limit_df.select(*df.columns))
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension (the larger on a tie) and its count, or ``(0, 0)`` for empty input."""
    counts = vectors.groupBy(F.size("vector").alias("dimension")).count()
    return tuple(counts.orderBy(F.desc("count"), F.desc("dimension")).first() or (0, 0))


def sample_vectors(
    vectors: DataFrame, rows: int, salt: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``rows`` vectors, independently of partitioning, and return their ids and matrix."""
    sampled_ids = F.broadcast(hash_sample(vectors.select("id"), rows, salt))
    sample = (
        vectors.select("id", "vector").join(sampled_ids, "id").toArrow().sort_by("id")
    )
    return sample["id"].to_numpy(), to_matrix(sample["vector"])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return flatten_lists(vectors)[0].reshape(len(vectors), -1).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Dividing by the largest absolute component first avoids overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
