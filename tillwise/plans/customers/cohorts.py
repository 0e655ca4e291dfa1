"""Customer cohort analysis and random cohort sampling.

Window partitions hold one row per month for a customer or cohort, so the number of months bounds their size.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF, SEED
from tillwise.functions.dates import (
    moment,
    truncate_to_month,
    calendar_months_between,
    full_days_between,
)
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide, total
from tillwise.operators.sampling import with_sample_flag
from tillwise.plans.customers.activity import active_months
from tillwise.plans.staging.models import Shop, filter_completed
from tillwise.sources.warehouse import Warehouse

COHORT_RETENTION = "mart_cohort_retention"
CONVERSION_DAYS = 30


def with_cohort(customer_months: DataFrame) -> DataFrame:
    """Add ``cohort_month`` (the customer's first ``month``) and ``months_since`` (calendar months elapsed)."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_df = customer_months.withColumn("cohort_month", first_month)
    return cohort_df.withColumn(
        "months_since", calendar_months_between("cohort_month", "month")
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly retention rates for cohorts defined by first order month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    retention_df = (
        with_cohort(active_months(Shop(spark, data_dir).dated_orders))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )
    return Warehouse(spark, warehouse_dir).table(COHORT_RETENTION).replace(retention_df)


def cohort_revenue_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each cohort's cumulative completed revenue per customer for every month up to ``as_of``."""
    monthly_revenue_df = (
        filter_completed(Shop(spark, data_dir).orders)
        .where(F.col("order_date") < moment(as_of))
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("order_total").alias("spent"))
        .transform(with_cohort)
        .groupBy("cohort_month", F.col("months_since").alias("age"))
        .agg(F.count("*").alias("buyers"), sum_money("spent").alias("revenue"))
        .withColumn(
            "last_instant", moment(as_of - timedelta(microseconds=1)).cast("date")
        )
    )
    # Forward-fill cohort size and cumulative revenue across months with no orders.
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    fill_end_age = F.coalesce(
        F.lead("age").over(cohort_window) - 1,
        calendar_months_between("cohort_month", "last_instant"),
    )
    window_columns = {
        "cohort_size": F.first("buyers").over(cohort_window),
        "cumulative_revenue": F.sum("revenue")
        .over(cohort_window)
        .cast(MONEY_TOTAL_TYPE),
        "quiet_until": fill_end_age,
    }
    revenue = F.when(F.col("months_since") == F.col("age"), F.col("revenue")).otherwise(
        0
    )
    return (
        monthly_revenue_df.withColumns(window_columns)
        .withColumn("months_since", F.explode(F.sequence("age", "quiet_until")))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            revenue.alias("revenue"),
            "cumulative_revenue",
        )
        .withColumn(
            "value_per_customer", safe_divide("cumulative_revenue", "cohort_size")
        )
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and median days to first order for each signup month.

    The median is exact and computed from a histogram with one row per signup month and days to first order.
    """
    shop = Shop(spark, data_dir)
    first_orders_df = shop.dated_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order")
    )
    days = full_days_between(F.col("signup_date"), F.col("first_order"))
    wait_days = F.col("wait")
    customer_count = F.col("count")
    return (
        shop.customers.where(F.col("signup_date").isNotNull())
        .join(first_orders_df, "customer_id", "left")
        .groupBy(
            truncate_to_month("signup_date").alias("signup_month"),
            F.when(days < 0, 0).otherwise(days).alias("wait"),
        )
        .count()
        .groupBy("signup_month")
        .agg(
            total(customer_count).alias("signups"),
            total(F.when(wait_days.isNotNull(), customer_count)).alias("buyers"),
            total(F.when(wait_days <= CONVERSION_DAYS, customer_count)).alias(
                "converted_30d"
            ),
            F.percentile(wait_days, 0.5, customer_count).alias("median_wait_days"),
        )
        .withColumn("conversion_rate", safe_divide("converted_30d", "signups"))
        .select(
            "signup_month",
            "signups",
            "buyers",
            "converted_30d",
            "conversion_rate",
            "median_wait_days",
        )
    )


def customer_cohort_sample(
    spark: SparkSession, data_dir: str, *, percent: int = 30, seed: int = SEED
) -> DataFrame:
    """Flag a reproducible, exact-size random sample of all accounts as a test cohort or control group."""
    customer_ids_df = (
        Shop(spark, data_dir).raw("raw_customers").select("customer_id").dropna()
    )
    return with_sample_flag(customer_ids_df, "customer_id", percent, seed)
