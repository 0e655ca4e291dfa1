"""Text quality scoring with a factorisation machine over words, structural statistics and metadata.

The pairwise terms capture feature interactions: for example, a low ratio of distinct words is normal in a long text
but suggests low quality in a short one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import SEED
from tillwise.llm.arrays import flatten_lists, list_array
from tillwise.llm.factorisation import FactorisationMachine, FeatureRows
from tillwise.llm.samples import MAX_EXAMPLES, MAX_HASHES, labelled_sample
from tillwise.llm.tasks import map_texts
from tillwise.llm.text_features import STATISTICS, words_and_statistics

# Clip statistics to this many standard deviations so that a single outlier cannot dominate the other features.
MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 (low quality) to 1 (high quality). Create an instance with ``fit``."""

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        metadata: Sequence[Column | str] = (),
        rank: int = 4,
        num_buckets: int = 1 << 18,
        max_examples: int = MAX_EXAMPLES,
        max_hashes: int = MAX_HASHES,
    ) -> "QualityModel":
        """Train on at most ``max_examples`` labelled documents, with at most ``max_hashes`` word hashes in total.

        Labels are 1 for high quality and 0 for low quality; other values and nulls are ignored. ``metadata`` lists
        categorical columns, where null is its own category. Words and categories are hashed into ``num_buckets``
        buckets. With no negative examples the model always predicts 1; with only negative examples it predicts 0.
        """
        inputs = docs.select(id_column, text_column, _hash_categories(metadata)).toDF(
            "id", "text", "categories"
        )
        valid_labels = (
            labels.select(id_column, F.col(label_column).cast("int"))
            .toDF("id", "label")
            .where("label IN (0, 1)")
        )
        feature_schema = (
            "hashes array<int>, statistics array<double>, categories array<int>"
        )
        features = map_texts(_describe, feature_schema, "text", F.col("categories"))
        examples = (
            labelled_sample(inputs, valid_labels, features, max_examples, max_hashes)
            .toArrow()
            .sort_by("draw")
        )

        rng = np.random.default_rng(SEED)
        targets = examples["label"].to_numpy()
        machine = FactorisationMachine.untrained(
            len(STATISTICS), num_buckets, rank, rng
        )
        if targets.all() or not targets.any():
            machine.bias[:] = np.inf if targets.all() else -np.inf
            return cls(machine, np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
        train_features = examples.to_struct_array().combine_chunks()
        statistics = flatten_lists(train_features.field("statistics"))[0].reshape(
            len(targets), -1
        )
        model = cls(
            machine, statistics.mean(axis=0), np.maximum(statistics.std(axis=0), 0.01)
        )
        machine.train(
            lambda batch: model._rows(train_features.take(batch)), targets, rng
        )
        return model

    def score(
        self, text: Column | str, metadata: Sequence[Column | str] = ()
    ) -> Column:
        """Return the probability that a text is high quality. ``metadata`` must match the columns used in ``fit``.

        Null text is scored as empty text, which has no words and all-zero statistics. Texts are never truncated.
        Scores are deterministic and depend only on the given columns.
        """

        def score_texts(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(self._rows(_describe(texts, categories)))
            )

        return map_texts(score_texts, "double", text, _hash_categories(metadata))

    def _rows(self, features: pa.StructArray) -> FeatureRows:
        """Build the model input: standardized statistics, L2-normalized word features and one-hot categories."""
        num_rows = len(features)
        statistics = flatten_lists(features.field("statistics"))[0].reshape(
            num_rows, -1
        )
        dense = np.clip(
            (statistics - self.means) / self.deviations, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        word_hashes, offsets = flatten_lists(features.field("hashes"))
        categories, category_offsets = flatten_lists(features.field("categories"))
        values = np.repeat(np.maximum(np.diff(offsets), 1) ** -0.5, np.diff(offsets))
        row_ends = np.repeat(offsets[1:], np.diff(category_offsets))
        feature_indices = (
            np.insert(word_hashes, row_ends, categories) % self.machine.sparse.shape[1]
        )
        return FeatureRows(
            dense,
            feature_indices,
            np.insert(values, row_ends, 1),
            offsets + category_offsets,
        )


def _hash_categories(metadata: Sequence[Column | str]) -> Column:
    return F.array(
        *(F.hash(F.lit(index), column) for index, column in enumerate(metadata))
    ).cast("array<int>")


def _describe(texts: pa.Array, categories: pa.Array) -> pa.StructArray:
    bags, statistics = words_and_statistics(texts)
    statistics_array = list_array(
        statistics.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )
    fields = [
        list_array(bags.hashes, bags.offsets),
        statistics_array,
        list_array(*flatten_lists(categories)),
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "statistics", "categories"])
