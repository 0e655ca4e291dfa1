"""Unsupervised models of purchase behaviour that need no churn label."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF, SEED
from tillwise.functions.dates import moment
from tillwise.models.clustering import with_clusters
from tillwise.models.lifetime import fit_lifetime_model, probability_alive
from tillwise.models.scaling import Scaler
from tillwise.plans.customers.activity import purchase_days
from tillwise.plans.rfm.scoring import aggregate_purchase_totals, with_recency
from tillwise.plans.staging.models import Shop
from tillwise.storage import materialized

CLUSTER_FEATURES = {
    "z_recency": "recency_days",
    "z_frequency": "frequency",
    "z_monetary": "monetary",
}


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    groups: int = 6,
    seed: int = SEED
) -> DataFrame:
    """Cluster buyers with k-means on the RFM measures, as an alternative to rule-based segments.

    The measures are long-tailed, so they are log-transformed before standardization.
    """
    orders_df = Shop(spark, data_dir).orders.where(F.col("order_date") < moment(as_of))
    log_features = [
        F.log1p(F.greatest(measure, F.lit(0))).alias(feature)
        for feature, measure in CLUSTER_FEATURES.items()
    ]
    features_df = materialized(
        with_recency(aggregate_purchase_totals(orders_df), as_of).select(
            "customer_id", *log_features
        )
    )
    scaled_df = Scaler.fit(features_df, list(CLUSTER_FEATURES)).transform(features_df)
    return with_clusters(scaled_df, list(CLUSTER_FEATURES), "customer_id", groups, seed)


def customer_lifetime_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the probability that each buyer is still active from their purchase history (BG/NBD).

    A month of inactivity is a weak churn signal for a yearly buyer but a strong one for a daily buyer,
    which a fixed churn threshold cannot capture.
    """
    buyers_df = materialized(
        purchase_days(Shop(spark, data_dir).orders, as_of)
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            F.datediff(F.max("day"), F.min("day")).alias("span_days"),
            F.datediff(moment(as_of).cast("date"), F.min("day")).alias("age_days"),
        )
    )
    parameters = fit_lifetime_model(buyers_df)
    parameter_columns = {
        name: F.lit(value) for name, value in parameters._asdict().items()
    }
    return buyers_df.withColumns(parameter_columns).withColumn(
        "p_alive", probability_alive(parameters)
    )
