"""Size-limited sampling for fitting classifiers and indexes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.storage import materialized

MAX_EXAMPLES = 20_000
# Each hash takes four bytes.
MAX_HASHES = 16_000_000


def hash_sample(df: DataFrame, sample_size: int, salt: int = 0) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``id`` hashes, regardless of partitioning.

    A plain top-k would send that many rows from every partition to a single task, so a map-side filter first
    reduces the input to slightly more rows than needed.
    """
    sample_key = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 53)) / (1 << 53)
    return (
        df.where(sample_key * df.count() < 1.5 * sample_size + 100)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    max_examples: int,
    max_hashes: int,
) -> DataFrame:
    """Sample labelled documents, returning a pseudorandom ``draw``, the ``label`` and the ``features`` struct fields.

    ``docs`` needs ``id``, ``text`` and any other columns the features use; ``labels`` needs ``id`` and ``label``.
    The sample has at most ``max_examples`` rows and ``max_hashes`` total elements in ``hashes``, and does not depend
    on partitioning. Null ids and labels are ignored, and a document with several labels gets the highest. Identical
    documents with the same label are deduplicated so that a large group of them cannot bias the model. Only the
    sampled texts are shuffled.
    """
    doc_labels = labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    doc_labels = materialized(
        doc_labels.join(docs.select("id").distinct(), "id", "left_semi")
    )
    sampled_labels = F.broadcast(hash_sample(doc_labels, max_examples))
    examples = docs.join(sampled_labels, "id").drop("id")
    examples = examples.withColumn(
        "draw", F.xxhash64(*examples.columns)
    ).dropDuplicates(["draw"])
    examples = materialized(
        examples.withColumn("features", features).select("draw", "label", "features.*")
    )

    sizes = (
        examples.select("draw", F.size("hashes").alias("size"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    selected_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_hashes
    ]
    within_limits = (
        F.col("draw") <= int(selected_keys[-1]) if len(selected_keys) else F.lit(False)
    )
    return examples.where(within_limits)
