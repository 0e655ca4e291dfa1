"""The BG/NBD model of repeat buying (Fader, Hardie and Lee, Marketing Science 24(2), 2005).

While active, a customer buys at a Poisson rate drawn from a gamma(r, alpha) distribution. After each
repeat purchase they drop out permanently, with a probability drawn from a beta(a, b) distribution. The model reads
three columns: ``repeat_days``, the ``span_days`` from first to last purchase, and ``age_days``.
"""

import itertools
import warnings
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.models import ConvergenceWarning
from tillwise.storage import materialized

# Parameters are fitted in log space and clipped to this magnitude, since they diverge on data without dropout.
LOG_BOUND = 18.0
MAX_STEPS = 100
# Fitting stops when a step would improve the mean log-likelihood by less than this.
TOLERANCE = 1e-7
# Finite-difference step size for estimating the gradient and Hessian.
PROBE = 1e-3


class Parameters(NamedTuple):
    """The four BG/NBD parameters, as floats or as columns."""

    r: float | Column
    alpha: float | Column
    a: float | Column
    b: float | Column


def probability_alive(parameters: Parameters) -> Column:
    """Return the probability that a customer is still active, which is 1 until their first repeat purchase."""
    log_odds = _log_odds_of_leaving(Parameters(*map(F.lit, parameters)))
    return F.when(F.col("repeat_days") == 0, 1.0).otherwise(F.exp(-_softplus(log_odds)))


def fit_lifetime_model(customers: DataFrame) -> Parameters:
    """Estimate the BG/NBD parameters by maximum likelihood.

    Customers are pre-aggregated into counts by the three input columns. Each iteration of Newton's method makes
    one pass over these counts, evaluating the likelihood at every point that the iteration needs.
    """
    grouped_df = materialized(
        customers.groupBy("repeat_days", "span_days", "age_days").count()
    )
    # Safe to collect: one row per distinct repeat_days value, which is bounded by the date range.
    counts_by_repeats = dict(
        grouped_df.groupBy("repeat_days").agg(F.sum("count")).collect()
    )
    if not counts_by_repeats:
        return Parameters(1.0, 1.0, 1.0, 1.0)
    counts = np.bincount(
        list(counts_by_repeats), weights=list(counts_by_repeats.values())
    )

    def mean_log_likelihood(log_points: np.ndarray) -> np.ndarray:
        points = np.exp(log_points)
        return (
            _sum_count_terms(counts, points) + _sum_timing_terms(grouped_df, points)
        ) / counts.sum()

    initial_points = np.log(
        list(
            itertools.product(
                [0.2, 0.6, 2.0], [3.0, 30.0, 300.0], [0.1, 1.0], [1.0, 4.0, 16.0]
            )
        )
    )
    optimum = _maximize(
        mean_log_likelihood,
        initial_points[np.argmax(mean_log_likelihood(initial_points))],
    )
    return Parameters(*np.exp(optimum).tolist())


def _log_odds_of_leaving(parameters: Parameters) -> Column:
    r, alpha, a, b = parameters
    repeats = F.col("repeat_days")
    span = F.col("span_days")
    return F.log(a / (b + (repeats - 1))) + (r + repeats) * F.log1p(
        (F.col("age_days") - span) / (alpha + span)
    )


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def _sum_count_terms(counts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Sum the gamma and beta terms of the log-likelihood, which reduce to sums of logarithms for integer counts."""
    r, _, a, b = points.T[:, :, None]
    repeats = np.arange(len(counts))
    tail_counts = counts.sum() - np.cumsum(counts)
    return (np.log(r + repeats) - np.log1p(a / (b + repeats))) @ tail_counts


def _sum_timing_terms(grouped_df: DataFrame, points: np.ndarray) -> np.ndarray:
    """Sum the time-dependent terms of the log-likelihood over all customers, for each parameter point."""
    parameters = Parameters(
        *(F.col("point")[index] for index in range(len(Parameters._fields)))
    )
    repeats = F.col("repeat_days")
    age = F.col("age_days")
    active_term = -parameters.r * F.log1p(age / parameters.alpha) - repeats * F.log(
        parameters.alpha + age
    )
    dropout_term = F.when(repeats > 0, _softplus(F.col("log_odds"))).otherwise(0.0)
    points_array = F.from_json(F.lit(str(points.tolist())), "array<array<double>>")
    sums_df = (
        grouped_df.select("*", F.posexplode(points_array).alias("index", "point"))
        .withColumn("log_odds", F.when(repeats > 0, _log_odds_of_leaving(parameters)))
        .groupBy("index")
        .agg(F.sum((active_term + dropout_term) * F.col("count")))
    )
    return np.array([value for _, value in sorted(sums_df.collect())])


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Maximize ``objective`` with a trust-region Newton method, shrinking the radius when a step fails to improve."""
    value, gradient, hessian = _estimate_derivatives(objective, point)
    radius = 2.0
    for _ in range(MAX_STEPS):
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ np.clip(
            eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-9), -radius, radius
        )
        trial = np.clip(point + step, -LOG_BOUND, LOG_BOUND)
        if gradient @ step < TOLERANCE:
            return point
        trial_result = _estimate_derivatives(objective, trial)
        if trial_result[0] > value:
            point, (value, gradient, hessian), radius = (
                trial,
                trial_result,
                min(2 * radius, 2.0),
            )
        else:
            radius = min(radius, np.abs(step).max()) / 4
    warnings.warn(
        f"The lifetime model had not settled after {MAX_STEPS} steps",
        ConvergenceWarning,
        stacklevel=2,
    )
    return point


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at ``point``, using central differences from one ``objective`` call."""
    dim = len(point)
    i, j = np.triu_indices(dim, 1)
    offsets = PROBE * np.vstack([np.eye(dim), np.eye(dim)[i] + np.eye(dim)[j]])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = np.split(values[1:], 2)
    second_derivatives = (forward + backward - 2 * values[0]) / PROBE**2
    hessian = np.diag(second_derivatives[:dim])
    hessian[i, j] = hessian[j, i] = (
        second_derivatives[dim:] - second_derivatives[i] - second_derivatives[j]
    ) / 2
    return values[0], (forward - backward)[:dim] / (2 * PROBE), hessian
