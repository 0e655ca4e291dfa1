"""Forecasts of which customers will place no order in the coming month.

The model is trained at one cutoff and applied at a later one to prevent target leakage.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.dates import moment, latest_mature_cutoff
from tillwise.functions.labels import HIGH_RISK, RISK_BANDS, risk_band
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, total
from tillwise.functions.ordering import numeric_sort_fields
from tillwise.models.boosting import (
    PROBABILITY,
    Boosting,
    fit_classifier,
    with_probability,
)
from tillwise.models.explain import with_contributions
from tillwise.models.folds import out_of_fold_probabilities
from tillwise.operators.metrics import roc_areas
from tillwise.operators.sampling import with_folds
from tillwise.operators.windows import SlicedWindow, row_number
from tillwise.plans.churn.features import RECENCY_FEATURE, FEATURES
from tillwise.plans.churn.snapshots import (
    OUTCOME,
    filter_by_cutoff,
    build_feature_snapshots,
)
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.session import create_small_dataframe
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

log = logging.getLogger(__name__)

FORECAST_MODEL = "churn_forecast"
TUNED_MODEL = "churn_forecast_tuned"

# The label is noisy, so use few trees and large leaves to limit overfitting.
FORECAST_BOOSTING = Boosting(trees=20, depth=3, learning_rate=0.1, min_leaf_rows=40)
# Tuning halves the learning rate and doubles the number of trees to compensate.
TUNING_BOOSTING = replace(FORECAST_BOOSTING, trees=40, learning_rate=0.05)

REVENUE_MONTHS = 3


@dataclass(frozen=True)
class Forecast:
    """A fitted model with its training cutoff, training snapshot (``learned_from``) and later ``scored`` snapshot."""

    model: PipelineModel
    training_cutoff: datetime
    learned_from: DataFrame
    scored: DataFrame


class FoldResult(NamedTuple):
    """Validation metrics for one tree depth on one fold."""

    depth: int
    fold: int
    customers: int = 0
    churners: int = 0
    auc: float | None = None


def forecast_at(
    shop: Shop,
    cutoff: datetime,
    boosting: Boosting = FORECAST_BOOSTING,
    warehouse: Warehouse | None = None,
    retrain: bool = False,
) -> Forecast:
    """Score the customers at ``cutoff`` with a model trained only on outcomes that were known by then.

    Reuses the model saved in ``warehouse`` if its training cutoff matches, unless ``retrain`` is set.
    A new model uses the saved tuned model's depth, provided tuning did not use a later cutoff than training.
    """
    training_cutoff = latest_mature_cutoff(cutoff, CHURN_DAYS)
    warehouse = warehouse or Warehouse(shop.spark)
    snapshots = materialized(build_feature_snapshots(shop, [training_cutoff, cutoff]))
    training_data = filter_by_cutoff(snapshots, training_cutoff)
    saved_model = warehouse.model(FORECAST_MODEL)
    tuned_model = warehouse.model(TUNED_MODEL)
    if not retrain and saved_model.cutoff() == training_cutoff:
        model = saved_model.load()
    else:
        if (tuned_model.cutoff() or datetime.max) <= training_cutoff:
            boosting = replace(
                boosting, depth=tuned_model.load().stages[-1].getMaxDepth()
            )
        model = fit_classifier(training_data, FEATURES, OUTCOME, boosting)
    return Forecast(
        model,
        training_cutoff,
        training_data,
        with_probability(model, filter_by_cutoff(snapshots, cutoff)),
    )


def churn_forward_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    boosting: Boosting = FORECAST_BOOSTING,
) -> DataFrame:
    """Backtest the forecast on the latest month with a known outcome, and save the model.

    Returns each customer's predicted probability and actual outcome, and logs the model and baseline AUCs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    forecast = forecast_at(
        Shop(spark, data_dir),
        latest_mature_cutoff(as_of, CHURN_DAYS),
        boosting,
        warehouse,
        retrain=True,
    )
    warehouse.model(FORECAST_MODEL).save(forecast.model, forecast.training_cutoff)
    scored = materialized(
        forecast.scored.select("customer_id", OUTCOME, RECENCY_FEATURE, PROBABILITY)
    )
    predictor_scores = scored.unpivot(
        OUTCOME, [PROBABILITY, RECENCY_FEATURE], "rival", "score"
    )
    aucs = {
        row.rival: row.auc
        for row in roc_areas(predictor_scores, "score", OUTCOME, by=["rival"]).collect()
    }
    log.info(
        "AUC in the later month: model %s, days since last order %s",
        aucs.get(PROBABILITY),
        aucs.get(RECENCY_FEATURE),
    )
    return scored


def compute_band_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed churn for each of the three risk bands, including empty bands."""

    def build_band_metrics(band: str) -> Column:
        outcome, probability = (
            F.when(F.col("band") == band, F.col(column))
            for column in (OUTCOME, PROBABILITY)
        )
        return F.struct(
            F.lit(band).alias("churn_segment"),
            F.count(outcome).alias("customers"),
            total(outcome).alias("churners"),
            F.avg(probability).alias("mean_probability"),
            F.avg(outcome).alias("observed_rate"),
            F.count("*").alias("all_customers"),
            total(OUTCOME).alias("all_churners"),
        )

    banded = scored.withColumn("band", risk_band(PROBABILITY))
    return banded.agg(
        F.array(*map(build_band_metrics, RISK_BANDS)).alias("bands")
    ).select(F.inline("bands"))


def churn_band_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    boosting: Boosting = FORECAST_BOOSTING,
) -> DataFrame:
    """Evaluate risk band calibration on the latest month with a known outcome.

    Reuses the model that ``churn_forward_model`` saved for that month if there is one; otherwise trains a new one.
    """
    cutoff = latest_mature_cutoff(as_of, CHURN_DAYS)
    warehouse = Warehouse(spark, warehouse_dir)
    return compute_band_calibration(
        forecast_at(Shop(spark, data_dir), cutoff, boosting, warehouse).scored
    )


def cross_validate(
    snapshot: DataFrame, depths: Sequence[int], folds: int, boosting: Boosting
) -> list[FoldResult]:
    """Run stratified k-fold cross-validation for each tree depth and return the per-fold results.

    Implemented here because MLlib's ``CrossValidator`` keeps only the mean of a binned AUC.
    """
    cv_data = with_folds(snapshot, "customer_id", OUTCOME, folds, boosting.seed)
    oof_predictions = out_of_fold_probabilities(
        cv_data, FEATURES, OUTCOME, depths, folds, boosting
    )
    auc_rows = roc_areas(
        oof_predictions, PROBABILITY, OUTCOME, by=["depth", "fold"]
    ).collect()
    metrics = {
        (depth, fold): (churned + retained, churned, auc)
        for depth, fold, churned, retained, auc in auc_rows
    }
    return [
        FoldResult(*key, *metrics.get(key, ()))
        for key in product(depths, range(1, folds + 1))
    ]


def churn_model_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    depths: tuple[int, ...] = (2, 4, 6),
    folds: int = 3,
    boosting: Boosting = TUNING_BOOSTING,
) -> DataFrame:
    """Tune the forecast's tree depth by stratified cross-validation, then refit and save the best model.

    Later forecasts that use the same warehouse are trained with the selected depth.
    """
    cutoff = latest_mature_cutoff(as_of, CHURN_DAYS)
    snapshot = materialized(build_feature_snapshots(Shop(spark, data_dir), [cutoff]))
    cv_results = cross_validate(snapshot, depths, folds, boosting)

    def mean_auc(depth: int) -> float | None:
        aucs = [
            result.auc
            for result in cv_results
            if result.depth == depth and result.auc is not None
        ]
        return fmean(aucs) if aucs else None

    best_depth = max(sorted(depths), key=lambda depth: mean_auc(depth) or 0.0)
    best_model = fit_classifier(
        snapshot, FEATURES, OUTCOME, replace(boosting, depth=best_depth)
    )
    Warehouse(spark, warehouse_dir).model(TUNED_MODEL).save(best_model, cutoff)

    customer_count = snapshot.count()
    return create_small_dataframe(
        spark,
        [
            (
                depth,
                fold,
                customer_count,
                *metrics,
                mean_auc(depth),
                depth == best_depth,
            )
            for depth, fold, *metrics in cv_results
        ],
        "max_depth int, fold int, customers bigint, fold_customers bigint, fold_churners bigint, "
        "auc double, mean_auc double, is_best boolean",
    )


def churn_revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    boosting: Boosting = FORECAST_BOOSTING,
) -> DataFrame:
    """Rank customers by revenue at risk: next month's churn probability times recent average monthly revenue."""
    shop = Shop(spark, data_dir)
    order_date = F.col("order_date")
    recent_revenue = (
        filter_completed(shop.orders)
        .where(
            (order_date >= moment(as_of - timedelta(days=REVENUE_MONTHS * CHURN_DAYS)))
            & (order_date < moment(as_of))
        )
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("revenue"))
    )
    customer_risk = (
        forecast_at(shop, as_of, boosting, Warehouse(spark, warehouse_dir))
        .scored.join(recent_revenue, "customer_id", "left")
        .select(
            "customer_id",
            F.greatest("revenue", F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("revenue_90d"),
            PROBABILITY,
        )
        .withColumn(
            "revenue_at_risk",
            F.col(PROBABILITY) * F.col("revenue_90d") / REVENUE_MONTHS,
        )
    )
    rank_window = SlicedWindow.over(
        customer_risk,
        [*numeric_sort_fields("revenue_at_risk", descending=True), "customer_id"],
    )
    return rank_window.with_columns(risk_rank=row_number()).rows


def get_top_contributions(
    explanations: DataFrame, typical_values: Mapping[str, float], reasons: int
) -> DataFrame:
    """Return one row for each of a customer's top positive ``contributions``, breaking ties by feature name."""
    candidates = [
        F.struct(
            (-F.col("contributions")[name]).alias("order"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("value"),
            F.lit(value).cast("double").alias("typical_value"),
            F.col("contributions")[name].alias("log_odds_increase"),
        )
        for name, value in typical_values.items()
    ]
    top_reasons = F.posexplode(
        F.slice(F.sort_array(F.array(*candidates)), 1, reasons)
    ).alias("place", "reason")
    positive_reasons = explanations.select(
        "customer_id", PROBABILITY, top_reasons
    ).where("reason.log_odds_increase > 0")
    return positive_reasons.selectExpr(
        "customer_id", PROBABILITY, "place + 1 AS reason_rank", "reason.*"
    ).drop("order")


def churn_reason_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    reasons: int = 3,
    boosting: Boosting = FORECAST_BOOSTING,
) -> DataFrame:
    """Return the features that contribute most to each high-risk customer's predicted churn risk.

    A feature's effect is its path contribution to the log-odds. Only positive contributions are reported, so a
    customer can have fewer than ``reasons`` rows. ``typical_value`` is the median among retained customers.
    """
    forecast = forecast_at(
        Shop(spark, data_dir), as_of, boosting, Warehouse(spark, warehouse_dir)
    )
    retained = forecast.learned_from.where(F.col(OUTCOME) == 0)
    medians = (
        retained.agg(*(F.percentile_approx(name, 0.5).alias(name) for name in FEATURES))
        .first()
        .asDict()
    )
    scored = materialized(forecast.scored.select("customer_id", PROBABILITY, *FEATURES))
    high_risk = scored.where(risk_band(PROBABILITY) == HIGH_RISK)
    return get_top_contributions(
        with_contributions(forecast.model, high_risk), medians, reasons
    )
