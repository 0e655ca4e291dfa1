"""Tests for customer clustering and the lifetime model against reference implementations."""

from math import exp, lgamma, log
from statistics import fmean

import numpy as np
import pytest

from tests.compare import assert_results_equal, collect_rows, run_sql
from tests.shops import days_ago, order
from tillwise.models import ConvergenceWarning, clustering, lifetime
from tillwise.plans.customers.cohorts import customer_cohort_sample
from tillwise.plans.customers.modelling import (
    CLUSTER_FEATURES,
    customer_lifetime_model,
    rfm_clusters,
)
from tillwise.plans.rfm.sql import rfm_measures_sql
from tillwise.plans.staging.sql import AS_OF, STAGING_CTES

pytestmark = pytest.mark.slow

KNOWN_ORDERS_CTE = (
    f"WITH {STAGING_CTES}, known AS (FROM delivered WHERE order_date < {AS_OF})"
)


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    labels = (
        ((points[:, None] - np.random.default_rng(seed).choice(points, 6)) ** 2)
        .sum(2)
        .argmin(1)
    )
    for _ in range(100):
        labels = squared_distances_to_centroids(points, labels).argmin(1)
    return squared_distances_to_centroids(points, labels).min(1).sum()


def churn_log_odds(row: dict, r, alpha, a, b) -> float:
    x = row["repeat_days"]
    span = row["span_days"]
    age = row["age_days"]
    return (
        log(a / (b + x - 1)) + (r + x) * log((alpha + age) / (alpha + span))
        if x
        else -np.inf
    )


def log_likelihood(row: dict, r, alpha, a, b) -> float:
    x = row["repeat_days"]
    purchase_term = (
        lgamma(r + x)
        - lgamma(r)
        + r * log(alpha)
        - (r + x) * log(alpha + row["age_days"])
    )
    survival_term = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    return (
        purchase_term
        + survival_term
        + np.logaddexp(0, churn_log_odds(row, r, alpha, a, b))
    )


def test_k_means_converges_with_cost_close_to_reference(spark, medium_shop):
    clusters = (
        rfm_clusters(spark, medium_shop).toArrow().sort_by("customer_id").to_pandas()
    )
    measures = run_sql(
        f"{KNOWN_ORDERS_CTE} {rfm_measures_sql('known')} ORDER BY customer_id",
        medium_shop,
    ).to_pandas()
    log_features = np.log1p(
        measures[list(CLUSTER_FEATURES.values())]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
        .to_numpy()
    )
    points = clusters[list(CLUSTER_FEATURES)].to_numpy()
    labels = clusters.cluster_id.to_numpy() - 1
    assert np.allclose(
        points, (log_features - log_features.mean(0)) / log_features.std(0)
    )

    sizes = np.bincount(labels).tolist()
    distances = squared_distances_to_centroids(points, labels)
    assert len(sizes) == 6 and sizes == sorted(sizes, reverse=True)
    assert (distances.argmin(1) == labels).mean() >= 0.99
    best_cost = min(k_means_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * best_cost


def test_cluster_count_is_capped_by_distinct_points(spark, make_shop):
    orders = [
        order(1, customer_id, total=total)
        for customer_id, total in {1: 10, 2: 50, 3: 50, 4: 900}.items()
    ]
    clusters_df = rfm_clusters(spark, make_shop(raw_orders=orders))
    assert dict(clusters_df.select("customer_id", "cluster_id").collect()) == {
        2: 1,
        3: 1,
        1: 2,
        4: 3,
    }


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_lifetime_model_maximizes_the_likelihood(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    fitted = customer_lifetime_model(spark, data_dir).toArrow()
    summary_sql = f"""{KNOWN_ORDERS_CTE}
        SELECT customer_id, count(DISTINCT bought) - 1 AS repeat_days, (max(bought) - min(bought))::INT AS span_days,
               (DATE '2026-01-01' - min(bought))::INT AS age_days
        FROM (SELECT *, order_date::DATE AS bought FROM known) GROUP BY customer_id"""
    assert_results_equal(fitted.select(range(4)), run_sql(summary_sql, data_dir))

    customers = collect_rows(fitted)
    params = np.array([customers[0][name] for name in ("r", "alpha", "a", "b")])
    fitted_loglik = fmean(log_likelihood(row, *params) for row in customers)
    for perturbation in (
        np.random.default_rng(0).normal(size=(60, 4))
        * np.geomspace(0.01, 2, 60)[:, None]
    ):
        assert (
            fmean(
                log_likelihood(row, *params * np.exp(perturbation)) for row in customers
            )
            <= fitted_loglik + 1e-5
        )
    for row in customers:
        assert row["p_alive"] == pytest.approx(
            exp(-np.logaddexp(0, churn_log_odds(row, *params)))
        )


def test_lapsed_daily_customer_gets_zero_p_alive_without_overflow(spark, make_shop):
    daily_orders = [order(day, 1, days_ago(day)) for day in range(3000, 4000)]
    fitted_df = customer_lifetime_model(
        spark, make_shop(raw_orders=[*daily_orders, order(1, 2)])
    )
    assert dict(fitted_df.select("customer_id", "p_alive").collect()) == {
        1: pytest.approx(0),
        2: 1,
    }


def test_cohort_sample_draws_from_all_customers_with_non_null_id(
    spread_spark, odd_shop
):
    sample = customer_cohort_sample(spread_spark, odd_shop).toArrow()
    ids = run_sql(
        "SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL", odd_shop
    )
    assert_results_equal(sample.drop("in_sample"), ids)
    assert sum(sample["in_sample"].to_pylist()) == ids.num_rows * 3 // 10


@pytest.mark.parametrize(
    ("job", "module"), [(rfm_clusters, clustering), (customer_lifetime_model, lifetime)]
)
def test_fit_warns_when_not_converged_within_max_steps(
    spark, small_shop, monkeypatch, job, module
):
    monkeypatch.setattr(module, "MAX_STEPS", 1)
    with pytest.warns(ConvergenceWarning, match="had not settled after 1 steps"):
        job(spark, small_shop)
