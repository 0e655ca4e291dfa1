"""Tests for the toxicity and quality classifiers: numerical correctness and held-out accuracy."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    column_values,
    insert_insults,
    junk,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tests.measure import work_done
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.factorisation import FactorisationMachine, FeatureRows
from tillwise.llm.optimizer import sigmoid
from tillwise.llm.ordinal import OrdinalModel
from tillwise.llm.quality import QualityModel
from tillwise.llm.samples import hash_sample, labelled_sample
from tillwise.llm.text_features import (
    STEM_BYTES,
    STRESS_WORDS,
    lexical_features,
    words_and_statistics,
)
from tillwise.llm.toxicity import ToxicityModel
from tillwise.session import create_small_dataframe


def create_labels_df(spark, label_col, values):
    return create_small_dataframe(
        spark, enumerate(values), f"doc_id long, {label_col} int"
    )


def test_word_counts_and_hashes_are_independent_of_batch_position():
    texts = [
        "",
        "Été, “été” x1—X1 x1!",
        " \n",
        prose(random.Random(0), 500),
        "a" * 100_000 + " " + "a" * 99_999 + "b",
    ]
    bags, stats = words_and_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        doc_slice, (single_bag, single_stats) = slice(
            *bags.offsets[i : i + 2]
        ), words_and_statistics(pa.array([text]))
        assert sorted(bags.counts[doc_slice]) == sorted(
            Counter(re.findall(r"\w+", text.lower())).values()
        )
        assert bags.hashes[doc_slice].tolist() == single_bag.hashes.tolist()
        assert stats[i].tolist() == single_stats[0].tolist()
    assert not stats[0].any()


def test_lexical_features_include_words_stems_and_frequent_terms():
    texts = [
        "",
        "Bakeli bakemo, BAKE été",
        prose(random.Random(0), 900),
        " ",
        "zu zu" + " a" * 2 * STRESS_WORDS,
    ]
    features, offsets = lexical_features(pa.array(texts))
    requested = features[::7]
    filtered, filtered_offsets = lexical_features(pa.array(texts), requested)
    for text, full, subset in zip(
        texts,
        np.split(features, offsets[1:-1]),
        np.split(filtered, filtered_offsets[1:-1]),
    ):
        words = [word.encode() for word in re.findall(r"\w+", text.lower())]
        stems = [
            (word[:size], "stem")
            for word in words
            for size in STEM_BYTES
            if len(word) >= size
        ]
        counts = Counter(words + stems).values()
        assert np.sum(full >= 0) == len(counts)
        assert np.sum(full < 0) == sum(
            count >= max(2, len(words) / STRESS_WORDS) for count in counts
        )
        assert set(full) & set(requested) <= set(subset) <= set(full)


def test_labelled_sample_respects_row_and_hash_limits_regardless_of_partitioning(spark):
    docs = spark.range(500).selectExpr("id", "string(id) AS text")
    labels = docs.selectExpr("id", "1 AS label")
    features = F.expr("named_struct('hashes', array(1, 2, 3))")
    sample = sorted(
        labelled_sample(
            docs.union(docs), labels.union(labels), features, 50, max_hashes=1000
        ).collect()
    )
    assert len({row.draw for row in sample}) == len(sample) == 50
    assert sample == sorted(
        labelled_sample(
            docs.repartition(7), labels, features, 50, max_hashes=1000
        ).collect()
    )
    assert labelled_sample(docs, labels, features, 50, max_hashes=31).count() == 10


def test_hash_sample_shuffles_less_than_twice_the_sample_size(spark):
    with work_done(spark) as metrics:
        assert hash_sample(spark.range(100_000, numPartitions=20), 1000).agg(
            F.count("id")
        ).first() == (1000,)
    assert metrics.rows_shuffled < 2000


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.5, 1, 2, 3])
    thresholds = np.array([1, 2.5, 4.5])
    present = rng.random((20_000, 4)) < 0.4
    grades = (
        (present @ weights + rng.logistic(size=20_000))[:, None] > thresholds
    ).sum(axis=1)
    features = np.nonzero(present)[1]
    offsets = lengths_to_offsets(present.sum(axis=1))
    model = OrdinalModel.fit(features, offsets, grades, penalty=0)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.exceedance(features, offsets).sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


@pytest.mark.parametrize("highest_label", [1, 3])
def test_severity_increases_with_insult_count_on_held_out_texts(spark, highest_label):
    rng = random.Random(1)
    grades = [rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(900)]
    docs = create_texts_df(
        spark,
        [
            insert_insults(rng, prose(rng, rng.randint(5, 80)), grade)
            for grade in grades
        ],
    )
    model = ToxicityModel.fit(
        docs,
        create_labels_df(
            spark, "toxic", [min(grade, highest_label) for grade in grades[:600]]
        ),
    )
    predictions = column_values(docs, model.assess("text"))[600:]
    severities = np.array([row["severity"] for row in predictions])
    means = [severities[np.equal(grades[600:], grade)].mean() for grade in range(4)]
    assert len(model.ordinal.thresholds) > 1
    assert [row["grade"] > 0 for row in predictions] == [
        grade > 0 for grade in grades[600:]
    ]
    assert means == sorted(means)
    assert highest_label == 1 or means == pytest.approx([0, 1, 2, 3], abs=0.1)

    filler = prose(rng, 300_000)
    edge_case_docs = with_conflicting_columns(
        create_texts_df(
            spark, [None, "", filler, filler + " GROBNIK!", "wuxxle", "wuxxle"]
        )
    )
    assert column_values(edge_case_docs, model.assess("text")["grade"]) == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    rng = random.Random(4)
    template = insert_insults(rng, prose(rng, 100), 2)
    toxic = [i % 3 == 0 or i % 10 == 1 for i in range(900)]
    texts = [insert_insults(rng, prose(rng, 40), 2 * is_toxic) for is_toxic in toxic]
    texts[::3] = [f"{template} {number % 150}" for number in range(300)]
    docs = create_texts_df(spark, texts)
    model = ToxicityModel.fit(
        docs, create_labels_df(spark, "toxic", map(int, toxic[:600]))
    )
    assert column_values(docs, model.assess("text")["grade"] > 0) == toxic


def test_stem_seen_in_benign_texts_is_toxic_when_repeated_in_any_inflection(spark):
    rng = random.Random(5)
    toxic = [i % 5 == 0 for i in range(900)]

    def make_text(i):
        suffixes = rng.sample(
            SYLLABLES[:9] if i < 600 else SYLLABLES[9:], 3 if toxic[i] else i % 2
        )
        return " ".join(
            [
                prose(rng, rng.randint(20, 200)),
                *("wuxx" + suffix for suffix in suffixes),
            ]
        )

    docs = create_texts_df(spark, map(make_text, range(900)))
    model = ToxicityModel.fit(
        docs, create_labels_df(spark, "toxic", map(int, toxic[:600]))
    )
    assert column_values(docs, model.assess("text")["grade"] > 0) == toxic


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([None, -1], 0), ([0, 0], 0), ([1, 1], 1)]
)
def test_toxicity_is_constant_with_fewer_than_two_classes(spark, labels, grade):
    docs = create_texts_df(spark, ["grobnik", None])
    model = ToxicityModel.fit(docs, create_labels_df(spark, "toxic", labels))
    assert column_values(docs, model.assess("text")["grade"]) == [grade, grade]


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=(4, 2)) / 2, rng.normal(size=(4, 9)) / 2
    )
    rows = FeatureRows(
        rng.normal(size=(3, 2)),
        np.array([1, 4, 8, 0, 4]),
        rng.normal(size=5),
        np.array([0, 3, 3, 5]),
    )
    for i, probability in enumerate(model.probabilities(rows)):
        row_slice = slice(*rows.offsets[i : i + 2])
        terms = np.hstack(
            [
                model.dense * rows.dense[i],
                model.sparse[:, rows.slots[row_slice]] * rows.values[row_slice],
            ]
        ).T
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert probability == pytest.approx(
            sigmoid(0.3 + terms[:, 0].sum() + pairwise_sum)
        )


def test_quality_model_classifies_held_out_texts(spark):
    rng = random.Random(2)
    labels = [rng.random() < 0.8 for _ in range(900)]
    docs = create_texts_df(
        spark,
        [(prose if is_good else junk)(rng, rng.randint(20, 400)) for is_good in labels],
    )
    model = QualityModel.fit(
        docs, create_labels_df(spark, "quality", map(int, labels[:600]))
    )
    assert [
        score >= 0.7 for score in column_values(docs, model.score("text"))[600:]
    ] == labels[600:]

    edge_case_docs = with_conflicting_columns(
        create_texts_df(spark, [None, "", "Bake li.", "Bake li.", "spam " * 400_000])
    )
    null_score, empty_score, text_score, duplicate_score, spam_score = column_values(
        edge_case_docs, model.score("text")
    )
    assert 0 <= null_score == empty_score <= 1
    assert text_score == duplicate_score
    assert spam_score < 0.1


def test_quality_model_learns_text_metadata_interaction(spark):
    rng = random.Random(3)
    cases = [(rng.choice(["telegram", None]), rng.random() < 0.5) for _ in range(900)]
    rows = [
        (i, (str.upper if is_upper else str)(prose(rng, 50)), kind)
        for i, (kind, is_upper) in enumerate(cases)
    ]
    labels = [is_upper == (kind == "telegram") for kind, is_upper in cases]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string, kind string")
    model = QualityModel.fit(
        docs,
        create_labels_df(spark, "quality", map(int, labels[:600])),
        metadata=["kind"],
    )
    assert [
        score >= 0.5
        for score in column_values(docs, model.score("text", ["kind"]))[600:]
    ] == labels[600:]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([None, 7], 1), ([1, 1], 1), ([0, 0], 0)]
)
def test_quality_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_texts_df(spark, ["Bake li.", None])
    model = QualityModel.fit(docs, create_labels_df(spark, "quality", labels))
    assert column_values(docs, model.score("text")) == [score, score]
