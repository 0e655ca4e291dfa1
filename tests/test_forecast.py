"""Tests for next-month churn forecasts, evaluated on held-out months and folds."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pytest

from tests.compare import (
    assert_results_equal,
    index_by_key,
    pairwise_auc,
    collect_rows,
    run_sql,
)
from tests.shops import customer, days_ago, generate_edge_case_tables, order
from tillwise.plans.churn.baselines import churn_logistic_baseline
from tillwise.plans.churn.features import RECENCY_FEATURE
from tillwise.plans.churn.forecast import (
    FORECAST_BOOSTING,
    FORECAST_MODEL,
    TUNED_MODEL,
    compute_band_calibration,
    churn_band_calibration,
    churn_forward_model,
    churn_model_tuning,
    churn_reason_codes,
    churn_revenue_at_risk,
    forecast_at,
)
from tillwise.plans.churn.sql import CHURN_TRAINING_SNAPSHOTS
from tillwise.plans.staging.models import Shop
from tillwise.plans.staging.sql import STAGING_CTES
from tillwise.session import map_concurrently, create_small_dataframe
from tillwise.sources.warehouse import Warehouse

pytestmark = pytest.mark.slow


def query_training_snapshot(shop: str, cutoff: str):
    return run_sql(
        f"FROM ({CHURN_TRAINING_SNAPSHOTS}) WHERE cutoff_date = '{cutoff}' ORDER BY customer_id",
        shop,
    )


def column_mean(rows, column: str) -> float:
    return fmean(row[column] for row in rows)


@pytest.fixture(scope="module")
def december(medium_shop):
    return query_training_snapshot(medium_shop, "2025-12-01")


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    return Warehouse(spark)


@pytest.fixture(scope="module")
def results(spark, spread_spark, medium_shop, warehouse):
    """Return each training job's result. The jobs run concurrently because they are mostly idle on data this small."""
    jobs = [
        partial(churn_forward_model, spark, warehouse_dir=warehouse.path),
        partial(churn_model_tuning, spark, warehouse_dir=warehouse.path),
        partial(churn_band_calibration, spark),
        partial(churn_reason_codes, spark),
        partial(churn_revenue_at_risk, spread_spark),
    ]
    return dict(
        map_concurrently(
            spark, lambda job: (job.func, job(medium_shop).toArrow()), jobs
        )
    )


def test_forecast_generalizes_to_next_month(results, medium_shop, warehouse, december):
    forecast = results[churn_forward_model]
    snapshot_columns = ["customer_id", "will_churn", RECENCY_FEATURE]
    assert_results_equal(
        forecast.select(snapshot_columns), december.select(snapshot_columns)
    )
    scored = collect_rows(forecast)
    assert (
        pairwise_auc(scored, "churn_probability", "will_churn")
        >= pairwise_auc(scored, RECENCY_FEATURE, "will_churn") - 0.03
    )
    training_rate = column_mean(
        collect_rows(query_training_snapshot(medium_shop, "2025-11-01")), "will_churn"
    )
    assert column_mean(scored, "churn_probability") == pytest.approx(
        training_rate, abs=0.1
    )
    assert warehouse.model(FORECAST_MODEL).exists()


def test_orders_at_or_after_cutoff_do_not_leak_into_predictions(spark, make_shop):
    cutoff = datetime(2025, 12, 1)
    tables = generate_edge_case_tables(customers=400)
    pre_cutoff_orders = [
        row for row in tables["raw_orders"] if row[-1] and row[-1] < cutoff
    ]
    with_future_df, without_future_df = (
        forecast_at(
            Shop(spark, shop), cutoff, replace(FORECAST_BOOSTING, trees=2)
        ).scored.drop("will_churn")
        for shop in (
            make_shop(**tables),
            make_shop(**tables | {"raw_orders": pre_cutoff_orders}),
        )
    )
    assert_results_equal(with_future_df, without_future_df)


def test_risk_bands_are_calibrated(results, december):
    bands = collect_rows(results[churn_band_calibration])
    assert (
        sum(band["customers"] for band in bands)
        == bands[0]["all_customers"]
        == december.num_rows
    )
    assert sum(band["churners"] for band in bands) == sum(
        december["will_churn"].to_pylist()
    )
    large_bands = [band for band in bands if band["customers"] >= 200]
    assert [band["observed_rate"] for band in large_bands] == sorted(
        band["observed_rate"] for band in large_bands
    )
    assert all(
        band["observed_rate"] == pytest.approx(band["mean_probability"], abs=0.15)
        for band in large_bands
    )


def test_calibration_keeps_empty_bands_and_assigns_no_band_to_zero_probability(spark):
    scored_df = create_small_dataframe(
        spark,
        [(0.0, 1), (0.25, 0), (0.7, 1), (0.8, 0)],
        "churn_probability double, will_churn int",
    )
    assert compute_band_calibration(scored_df).collect() == [
        ("Baixo Risco", 1, 0, 0.25, 0.0, 4, 2),
        ("Medio Risco", 0, 0, None, None, 4, 2),
        ("Alto Risco", 2, 1, 0.75, 0.5, 4, 2),
    ]


def test_tuning_saves_depth_with_best_mean_auc(results, warehouse, december):
    trials = results[churn_model_tuning].to_pandas()
    by_depth = trials.groupby("max_depth")
    assert by_depth.fold.agg(list).to_dict() == dict.fromkeys((2, 4, 6), [1, 2, 3])
    assert (
        set(by_depth.fold_customers.sum())
        == set(trials.customers)
        == {december.num_rows}
    )
    assert trials.fold_churners.max() - trials.fold_churners.min() <= 1
    assert np.allclose(trials.mean_auc, by_depth.auc.transform("mean"))
    assert (
        trials.mean_auc.max()
        >= pairwise_auc(collect_rows(december), RECENCY_FEATURE, "will_churn") - 0.03
    )
    saved_model = warehouse.model(TUNED_MODEL).load().stages[-1]
    assert (
        set(trials.max_depth[trials.is_best])
        == {by_depth.auc.mean().idxmax()}
        == {saved_model.getMaxDepth()}
    )


def test_revenue_at_risk_ranks_by_recent_revenue_times_churn_probability(
    results, medium_shop, december
):
    ranked = collect_rows(results[churn_revenue_at_risk].sort_by("risk_rank"))
    recent_revenue_expr = (
        "sum(order_total) FILTER (is_completed AND order_date >= '2025-10-03')"
    )
    buyers_sql = f"""
        WITH {STAGING_CTES} SELECT customer_id, greatest({recent_revenue_expr}, 0) AS revenue, max(order_date) < '2025-12-01' AS absent
        FROM placed JOIN accounts USING (customer_id) WHERE order_date < '2026-01-01' GROUP BY customer_id"""
    expected = index_by_key(run_sql(buyers_sql, medium_shop), "customer_id")
    assert [row["risk_rank"] for row in ranked] == list(range(1, len(expected) + 1))
    assert ranked == sorted(
        ranked, key=lambda row: (-row["revenue_at_risk"], row["customer_id"])
    )
    probabilities_by_inactivity = {True: [], False: []}
    for row in ranked:
        assert row["revenue_90d"] == expected[row["customer_id"]]["revenue"]
        assert row["revenue_at_risk"] == pytest.approx(
            row["churn_probability"] * float(row["revenue_90d"]) / 3
        )
        probabilities_by_inactivity[expected[row["customer_id"]]["absent"]].append(
            row["churn_probability"]
        )
    assert fmean(probabilities_by_inactivity[True]) > fmean(
        probabilities_by_inactivity[False]
    )
    assert column_mean(ranked, "churn_probability") == pytest.approx(
        column_mean(collect_rows(december), "will_churn"), abs=0.1
    )


def test_high_risk_customers_get_up_to_three_risk_increasing_reason_codes(results):
    reasons = results[churn_reason_codes].sort_by("reason_rank").to_pandas()
    high_risk_ids = [
        row["customer_id"]
        for row in collect_rows(results[churn_revenue_at_risk])
        if row["churn_probability"] > 0.6
    ]
    assert set(reasons.customer_id) == set(high_risk_ids)
    assert reasons.log_odds_increase.min() > 0
    assert len(reasons) > 2.5 * len(high_risk_ids)
    for _, customer_reasons in reasons.groupby("customer_id"):
        assert list(customer_reasons.reason_rank) == [1, 2, 3][: len(customer_reasons)]
        assert (
            customer_reasons.feature.is_unique
            and customer_reasons.log_odds_increase.is_monotonic_decreasing
        )
    top_reasons = reasons[reasons.reason_rank == 1]
    assert top_reasons.feature.mode()[0] == RECENCY_FEATURE
    assert (top_reasons.value > top_reasons.typical_value)[
        top_reasons.feature == RECENCY_FEATURE
    ].all()


def test_calibration_reuses_saved_model_only_for_matching_month(
    spark, results, medium_shop, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "tillwise.plans.churn.forecast.fit_classifier",
        Mock(side_effect=RuntimeError("trained")),
    )
    calibration_df = churn_band_calibration(
        spark, medium_shop, warehouse_dir=warehouse.path
    )
    assert_results_equal(calibration_df, results[churn_band_calibration])
    with pytest.raises(RuntimeError, match="trained"):
        churn_band_calibration(
            spark,
            medium_shop,
            warehouse_dir=warehouse.path,
            as_of=datetime(2025, 12, 1),
        )


def test_forecast_uses_tuned_depth_unless_it_would_leak_labels(
    spark, results, medium_shop, warehouse
):
    def fit_and_get_depth(cutoff: datetime) -> int:
        stump_params = replace(FORECAST_BOOSTING, trees=1, depth=1)
        forecast = forecast_at(
            Shop(spark, medium_shop), cutoff, stump_params, warehouse, retrain=True
        )
        return forecast.model.stages[-1].getMaxDepth()

    tuned_model = warehouse.model(TUNED_MODEL).load().stages[-1]
    assert (
        tuned_model.getMaxIter() >= FORECAST_BOOSTING.trees
        and tuned_model.getMaxBins() >= FORECAST_BOOSTING.bins
    )
    assert fit_and_get_depth(datetime(2026, 1, 1)) == tuned_model.getMaxDepth()
    assert fit_and_get_depth(datetime(2025, 12, 1)) == 1


def test_logistic_baseline_converges_to_optimum(spark, medium_shop, december):
    snapshot = december.to_pandas()
    failed_ratio = (
        snapshot.cancelled_orders + snapshot.returned_orders
    ) / snapshot.total_orders
    features = np.column_stack(
        [
            np.log1p(snapshot[RECENCY_FEATURE]),
            np.log1p(snapshot.total_orders),
            failed_ratio,
        ]
    )
    features = np.column_stack(
        [np.ones(len(snapshot)), (features - features.mean(0)) / features.std(0)]
    )
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    weights = np.zeros(4)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probability - snapshot.will_churn) / len(snapshot)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            features.T * probability * (1 - probability) @ features / len(snapshot)
            + ridge,
            gradient,
        )
    scored = (
        churn_logistic_baseline(spark, medium_shop).toArrow().sort_by("customer_id")
    )
    assert np.abs(scored["churn_probability"].to_numpy() - probability).max() < 1e-7


def test_logistic_baseline_trained_on_single_class_predicts_that_class(
    spark, make_shop
):
    shop = make_shop(
        raw_customers=[customer(1)], raw_orders=[order(1, 1, days_ago(99))]
    )
    assert churn_logistic_baseline(spark, shop).collect() == [(1, 1, 1.0)]
