"""Training data preparation jobs: class balance, train/test split, feature scaling, and leakage and drift checks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import CHURN_DAYS, DEFAULT_AS_OF, INACTIVE_DAYS, SEED
from tillwise.functions.dates import moment, month_starts
from tillwise.functions.numbers import zero_if_null, safe_divide, total
from tillwise.functions.ordering import numeric_sort_fields
from tillwise.models.scaling import Scaler
from tillwise.operators.metrics import roc_areas
from tillwise.operators.sampling import with_train_flag
from tillwise.operators.windows import SlicedWindow, group_sum, running_sum
from tillwise.plans.churn.features import (
    FEATURES,
    LABEL,
    churn_label,
    build_churn_labels,
    get_last_order_dates,
    build_shop_features,
)
from tillwise.plans.churn.mart import split_features
from tillwise.plans.churn.snapshots import build_order_snapshots
from tillwise.plans.staging.models import Shop
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

FEATURE_SCALES = "churn_feature_scales"

# A single-feature AUC this close to 0 or 1 indicates target leakage.
LEAKAGE_AUC_BOUNDS = (0.01, 0.99)
DRIFT_BINS = 10


def churn_label_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    thresholds: tuple[int, ...] = (CHURN_DAYS, INACTIVE_DAYS),
) -> DataFrame:
    """Count the churned customers at each inactivity threshold (in days), and the customers with no dated order."""
    shop = Shop(spark, data_dir)

    def build_balance_metrics(churn_days: int) -> Column:
        churned_count = total(churn_label(moment(as_of), churn_days))
        return F.struct(
            F.lit(churn_days).alias("churn_days"),
            F.count("*").alias("customers"),
            churned_count.alias("churned"),
            safe_divide(100 * churned_count, F.count("*")).alias("churned_pct"),
            F.count_if(F.col("last_order_date").isNull()).alias("without_dated_order"),
        )

    metrics = get_last_order_dates(shop.customers, shop.orders).agg(
        F.array(*map(build_balance_metrics, thresholds)).alias("balances")
    )
    return metrics.select(F.inline("balances"))


def churn_stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Return the classifier's stratified split: a seeded random 20% of each class is ``test``, the rest ``train``."""
    shop = Shop(spark, data_dir)
    labels = materialized(build_churn_labels(shop.customers, shop.orders, as_of))
    split = F.when(F.col("is_train"), "train").otherwise("test")
    return with_train_flag(labels, "customer_id", LABEL, seed=seed).select(
        "customer_id", LABEL, split.alias("split")
    )


def churn_features_standardized(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit a scaler on the training split, save its means and standard deviations, and apply it to all customers."""
    features = split_features(Shop(spark, data_dir), as_of)
    scaler = Scaler.fit(features.where("is_train"), FEATURES)
    Warehouse(spark, warehouse_dir).table(FEATURE_SCALES).replace(
        scaler.as_table(spark).coalesce(1)
    )
    return scaler.transform(features).select(
        "customer_id", LABEL, "is_train", *FEATURES
    )


def churn_feature_leakage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each feature's class means and univariate AUC to detect target leakage."""
    features = materialized(build_shop_features(Shop(spark, data_dir), as_of))
    imputed = features.select(
        LABEL, *(zero_if_null(name).cast("double").alias(name) for name in FEATURES)
    )
    feature_values = imputed.unpivot(LABEL, list(FEATURES), "feature", "value")
    class_means = feature_values.groupBy("feature").agg(
        F.avg(F.when(F.col(LABEL) == 1, F.col("value"))).alias("mean_churned"),
        F.avg(F.when(F.col(LABEL) == 0, F.col("value"))).alias("mean_retained"),
    )
    # Round so that averages differing only by floating-point error count as ties.
    rounded = F.when(
        F.col("feature") == "avg_order_value", F.round("value", 6)
    ).otherwise(F.col("value"))
    aucs = roc_areas(
        feature_values.withColumn("value", rounded), "value", LABEL, by=["feature"]
    ).select("feature", "auc")
    is_leaky = (F.col("auc") <= LEAKAGE_AUC_BOUNDS[0]) | (
        F.col("auc") >= LEAKAGE_AUC_BOUNDS[1]
    )
    return class_means.join(aucs, "feature").withColumn(
        "is_leaky", is_leaky.eqNullSafe(True)
    )


def compute_population_stability(feature_values: DataFrame) -> DataFrame:
    """Bin both populations by the base deciles and compute the population stability index (PSI) per ``feature``.

    ``feature_values`` has the columns ``feature``, ``value`` and ``is_base``. A value is above the k-th decile edge
    exactly when at least k tenths of the base values are below it, so a cumulative count determines the bin.
    """
    value_counts = feature_values.groupBy("feature", "value").agg(
        F.count_if("is_base").alias("base"),
        F.count_if(~F.col("is_base")).alias("current"),
    )
    cumulative_counts = SlicedWindow.over(
        value_counts, numeric_sort_fields("value"), by=["feature"]
    ).with_columns(
        base_so_far=running_sum(F.col("base")), all_base=group_sum(F.col("base"))
    )
    bin_index = F.call_function(
        "div", DRIFT_BINS * (F.col("base_so_far") - F.col("base")), F.col("all_base")
    )

    def count_in_bin(population: str) -> Column:
        return total(F.when(F.col("bin") == F.col("own_bin"), F.col(population))).alias(
            f"{population}_customers"
        )

    bin_counts = (
        cumulative_counts.rows.where(F.col("all_base") > 0)
        .groupBy("feature", F.least(bin_index, F.lit(DRIFT_BINS - 1)).alias("own_bin"))
        .agg(F.sum("base").alias("base"), F.sum("current").alias("current"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(DRIFT_BINS - 1))))
        .groupBy("feature", "bin")
        .agg(count_in_bin("base"), count_in_bin("current"))
    )
    feature_window = Window.partitionBy("feature")
    # Additive smoothing: add 0.5 to each bin count so that the logarithm is defined for empty bins.
    base_share, current_share = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(feature_window)
        for name in ("base_customers", "current_customers")
    )
    psi_terms = bin_counts.withColumn(
        "psi", (current_share - base_share) * F.log(current_share / base_share)
    )
    return psi_terms.withColumn("psi", F.sum("psi").over(feature_window))


def churn_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 6,
) -> DataFrame:
    """Measure drift in the main features over the last ``months``; a PSI above 0.25 calls for retraining."""
    base_cutoff = month_starts(as_of, months + 1)[0]
    features = build_order_snapshots(
        Shop(spark, data_dir), [base_cutoff, as_of]
    ).select(
        (F.col("cutoff") == moment(base_cutoff)).alias("is_base"),
        "days_since_last_order",
        "total_orders",
        zero_if_null("spent").alias("total_spent"),
    )
    return compute_population_stability(
        features.unpivot("is_base", None, "feature", "value")
    )
