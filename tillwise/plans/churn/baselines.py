"""Baseline predictors of next month's churn, used to benchmark models.

Each job is evaluated at the latest monthly cutoff whose outcome is known by ``as_of``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF
from tillwise.functions.dates import latest_mature_cutoff
from tillwise.functions.numbers import safe_divide
from tillwise.models.logistic import LogisticModel
from tillwise.operators.metrics import classification_report, roc_curve
from tillwise.operators.ranking import make_ntile_edges, with_bands
from tillwise.operators.windows import UNBOUNDED_FRAME
from tillwise.plans.churn.features import RECENCY_FEATURE
from tillwise.plans.churn.snapshots import OUTCOME, build_order_snapshots
from tillwise.plans.staging.models import Shop
from tillwise.storage import materialized

log = logging.getLogger(__name__)


def get_latest_labelled_snapshot(shop: Shop, as_of: datetime) -> DataFrame:
    """Return the order snapshot at the latest monthly cutoff whose outcome is known by ``as_of``."""
    return build_order_snapshots(shop, [latest_mature_cutoff(as_of, CHURN_DAYS)])


def build_gains_table(customers: DataFrame, score_col: str) -> DataFrame:
    """Compute churner count, lift and cumulative capture per score decile, with the highest scores in the first."""
    scores = materialized(customers.select("customer_id", score_col, OUTCOME))
    deciles = (
        with_bands(
            scores, {"decile": [-F.col(score_col), "customer_id"]}, make_ntile_edges(10)
        )
        .groupBy("decile")
        .agg(
            F.count("*").alias("customers"),
            F.sum(OUTCOME).alias("churners"),
            F.min(score_col).alias("min_score"),
            F.max(score_col).alias("max_score"),
            F.avg(OUTCOME).alias("churn_rate"),
        )
    )
    # Unpartitioned windows are safe here because they only cover the ten decile rows.
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(*UNBOUNDED_FRAME)
    total_churners = F.sum("churners").over(total_window)
    return deciles.select(
        "*",
        safe_divide(
            "churn_rate",
            safe_divide(total_churners, F.sum("customers").over(total_window)),
        ).alias("lift"),
        safe_divide(F.sum("churners").over(cumulative_window), total_churners).alias(
            "cumulative_capture"
        ),
    )


def churn_baseline_roc(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the exact ROC curve and AUC using days since the last order as the churn score."""
    curve = roc_curve(
        get_latest_labelled_snapshot(Shop(spark, data_dir), as_of),
        RECENCY_FEATURE,
        OUTCOME,
    )
    return curve.withColumnRenamed("threshold", "threshold_days")


def churn_baseline_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the classification report for a baseline that predicts churned customers will remain churned."""
    return classification_report(
        get_latest_labelled_snapshot(Shop(spark, data_dir), as_of),
        F.col(RECENCY_FEATURE) > CHURN_DAYS,
        OUTCOME,
    )


def churn_baseline_gains(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the decile gains table for a campaign that targets the longest-inactive customers first."""
    return build_gains_table(
        get_latest_labelled_snapshot(Shop(spark, data_dir), as_of), RECENCY_FEATURE
    )


def churn_logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    penalty: float = 0.005
) -> DataFrame:
    """Score customers by logistic regression on recency, order count and failed-order rate, and log the weights."""
    feature_exprs = {
        "log_absence": F.log1p(RECENCY_FEATURE),
        "log_orders": F.log1p("total_orders"),
        "failed_share": safe_divide(
            F.col("cancelled_orders") + F.col("returned_orders"), "total_orders"
        ),
    }
    customers = get_latest_labelled_snapshot(Shop(spark, data_dir), as_of)
    training_data = materialized(
        customers.withColumns(feature_exprs).select(
            "customer_id", OUTCOME, *feature_exprs
        )
    )
    model = LogisticModel.fit(training_data, list(feature_exprs), OUTCOME, penalty)
    log.info(
        "Logistic baseline: intercept %.4f, weights %s", model.intercept, model.weights
    )
    return model.with_probability(training_data)
