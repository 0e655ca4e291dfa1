"""Toxicity scoring as an expected severity grade, using cumulative-link ordinal regression.

The features are the hashed words and stems that occur in a text, plus separate features for densely repeated ones.
Weights are sparse and non-negative, so non-toxic text of any length neither accumulates a toxic score nor dilutes an
explicit insult embedded in it. A stem shared with non-toxic words can contribute only where it is densely repeated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import flatten_lists, isin_hashes, list_array, reduce_segments
from tillwise.llm.ordinal import OrdinalModel
from tillwise.llm.samples import MAX_EXAMPLES, MAX_HASHES, labelled_sample
from tillwise.llm.tasks import map_batches, map_texts
from tillwise.llm.text_features import lexical_features

# A candidate feature occurs in at least MIN_EXAMPLES toxic examples, at MIN_LIFT or more times its non-toxic rate.
MIN_EXAMPLES = 3
MIN_LIFT = 20
PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts by toxicity severity. Create an instance with ``fit``."""

    ordinal: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_column: str = "toxic",
        id_column: str = "doc_id",
        text_column: str = "text",
        toxic_grades: int = 3,
        max_examples: int = MAX_EXAMPLES,
        max_hashes: int = MAX_HASHES,
    ) -> "ToxicityModel":
        """Fit on at most ``max_examples`` labelled documents, with at most ``max_hashes`` features in total.

        Grades are small integers, where 0 is non-toxic. If the labels are binary, the toxic examples are split into
        up to ``toxic_grades`` quantile buckets by their number of features with non-zero weight, and the model is
        refitted on those. Null and negative grades are ignored. Without toxic examples, no text is scored as toxic.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [list_array(*lexical_features(texts))], ["hashes"]
            )

        texts_df = docs.select(id_column, text_column).toDF("id", "text")
        grades_df = (
            labels.select(id_column, F.col(grade_column).cast("int"))
            .toDF("id", "label")
            .where("label >= 0")
        )
        features = map_texts(extract_features, "hashes array<int>", "text")
        sample_df = labelled_sample(
            texts_df, grades_df, features, max_examples, max_hashes
        )
        examples = _select_features_by_lift(sample_df).toArrow().sort_by("draw")
        grades, (hashes, offsets) = examples["label"].to_numpy(), flatten_lists(
            examples["hashes"]
        )
        ordinal = OrdinalModel.fit(hashes, offsets, grades, PENALTY)
        if grades.max(initial=0) == 1 < toxic_grades:
            hit_counts = reduce_segments(
                np.add, np.sign(ordinal.weights_of(hashes)), offsets
            )
            ordinal = OrdinalModel.fit(
                hashes,
                offsets,
                _assign_grades(hit_counts, grades > 0, toxic_grades),
                PENALTY,
            )
        return cls(ordinal)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of expected ``severity``, the ``probability`` of a grade above 0, and the median ``grade``.

        A null or empty text has no features, so it gets the lowest severity. Long texts are not truncated.
        The result is a column expression that depends only on the text, not on other columns or their names.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            probs = self.ordinal.exceedance(
                *lexical_features(texts, wanted=self.ordinal.features)
            )
            results = [
                probs.sum(axis=1),
                probs.max(axis=1, initial=0),
                (probs >= 0.5).sum(axis=1, dtype=np.int32),
            ]
            return pa.StructArray.from_arrays(
                results, ["severity", "probability", "grade"]
            )

        return map_texts(
            score_texts, "severity double, probability double, grade int", text
        )


def _select_features_by_lift(examples: DataFrame) -> DataFrame:
    """Filter each example's features to those that meet the minimum support and lift in toxic examples."""
    class_counts = [
        F.count_if(F.col("label") > 0).alias("toxic"),
        F.count_if(F.col("label") == 0).alias("harmless"),
    ]
    num_toxic, num_non_toxic = examples.agg(*class_counts).first()
    counts = (
        examples.select("label", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(*class_counts)
    )
    has_lift = (
        F.col("toxic") * num_non_toxic >= F.col("harmless") * num_toxic * MIN_LIFT
    )
    selected = (
        counts.where(has_lift & (F.col("toxic") >= MIN_EXAMPLES))
        .select("hash")
        .toArrow()["hash"]
        .to_numpy()
    )

    def filter_features(batch: pa.Array) -> pa.Array:
        hashes, offsets = flatten_lists(batch)
        indices = np.flatnonzero(isin_hashes(hashes, selected))
        return list_array(hashes[indices], np.searchsorted(indices, offsets))

    return examples.withColumn(
        "hashes", map_batches(filter_features, "array<int>", "hashes")
    )


def _assign_grades(
    hit_counts: np.ndarray, is_toxic: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Assign grade 0 to non-toxic examples, and consecutive grades from 1 to toxic ones by hit-count quantile."""
    thresholds = np.quantile(
        hit_counts[is_toxic], np.arange(1, num_buckets) / num_buckets
    )
    grades = np.zeros(len(hit_counts), np.int64)
    grades[is_toxic] = (
        1
        + np.unique(
            np.searchsorted(thresholds, hit_counts[is_toxic]), return_inverse=True
        )[1]
    )
    return grades
