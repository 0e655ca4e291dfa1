"""Data quality checks for customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.ordering import sort_key
from tillwise.functions.text import email_key
from tillwise.operators.joins import lookup_join
from tillwise.plans.staging.models import Shop


def find_shared_emails(customers_df: DataFrame) -> DataFrame:
    """Return accounts with duplicate emails, ignoring case and surrounding spaces, with the oldest as primary."""
    normalized_df = customers_df.where(F.col("email").contains("@")).withColumn(
        "email_key", email_key("email")
    )
    signup_sort_key = sort_key([F.isnull("signup_date"), "signup_date", "customer_id"])
    shared_emails_df = (
        normalized_df.groupBy("email_key")
        .agg(
            F.count("*").alias("accounts"),
            F.min_by("customer_id", signup_sort_key).alias("primary_customer_id"),
        )
        .where(F.col("accounts") > 1)
    )
    matched_df = lookup_join(
        normalized_df.select("customer_id", "email_key"),
        shared_emails_df,
        "email_key",
        "inner",
    )
    return matched_df.select(
        "customer_id", "email_key", "accounts", "primary_customer_id"
    )


def dq_shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email: they split one person's history across segments and scores."""
    return find_shared_emails(Shop(spark, data_dir).customers)
