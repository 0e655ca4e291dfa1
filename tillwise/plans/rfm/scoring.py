"""Compute RFM measures, quintile scores and segments from staged orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days_before
from tillwise.functions.labels import SCORE_LEVELS, segment
from tillwise.functions.ordering import SortOrder, numeric_sort_fields
from tillwise.operators.ranking import make_ntile_edges, with_bands, with_ntiles_per_key
from tillwise.plans.staging.models import filter_completed
from tillwise.storage import materialized

MEASURES = {"r_score": "recency_days", "f_score": "frequency", "m_score": "monetary"}
ALL_SCORES = tuple(MEASURES)
# Only these scores determine the segment, so jobs that need nothing else can skip the monetary ranking.
SEGMENT_SCORES = ("r_score", "f_score")


def aggregate_purchase_totals(orders_df: DataFrame) -> DataFrame:
    """Aggregate completed orders into the latest order date, order count and exact total spend per customer.

    The totals are independent of the as-of time, so they can be persisted or maintained by a streaming query.
    """
    return (
        filter_completed(orders_df)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("frequency"),
            F.sum("order_total").alias("monetary"),
        )
    )


def with_recency(totals_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``recency_days``, the number of full days since the last completed order."""
    return totals_df.withColumn("recency_days", days_before("last_order_date", as_of))


def with_scores(
    measures_df: DataFrame,
    scores: Sequence[str] = ALL_SCORES,
    by: Sequence[str] = (),
    recent_first: bool = False,
) -> DataFrame:
    """Add exact quintile scores from 1 to 5, with ties broken by customer id, and the ``segment`` column.

    By default every measure ranks ascending with nulls last, so the *least recent* customers get
    recency score 5. With ``recent_first``, the most recent customers get 5 and null measures score lowest.
    """
    scored_df = with_bands(
        materialized(measures_df),
        _get_score_sort_orders(scores, recent_first),
        make_ntile_edges(SCORE_LEVELS),
        by,
    )
    return scored_df.withColumn("segment", segment(*SEGMENT_SCORES))


def with_scores_per_key(measures_df: DataFrame, key: str) -> DataFrame:
    """Add scores and segments as in ``with_scores``, partitioned by a potentially high-cardinality ``key``."""
    scored_df = with_ntiles_per_key(
        materialized(measures_df), _get_score_sort_orders(ALL_SCORES), SCORE_LEVELS, key
    )
    return scored_df.withColumn("segment", segment(*SEGMENT_SCORES))


def build_customer_segments(orders_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each buyer's measures and segment, consistent with the RFM mart."""
    return with_scores(
        with_recency(aggregate_purchase_totals(orders_df), as_of), SEGMENT_SCORES
    )


def cast_monetary_to_double(measures_df: DataFrame) -> DataFrame:
    """Cast ``monetary`` to double for published tables. Ranking uses the exact decimal."""
    return measures_df.withColumn("monetary", F.col("monetary").cast("double"))


def build_rfm_mart(
    totals_df: DataFrame, as_of: datetime, recent_first: bool = False
) -> DataFrame:
    """Build the RFM mart from the output of ``aggregate_purchase_totals``."""
    scored_df = with_scores(with_recency(totals_df, as_of), recent_first=recent_first)
    rfm_total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return cast_monetary_to_double(scored_df).select(
        *totals_df.columns,
        "recency_days",
        *ALL_SCORES,
        rfm_total.alias("rfm_total"),
        "segment"
    )


def _get_score_sort_orders(
    scores: Sequence[str], recent_first: bool = False
) -> dict[str, SortOrder]:
    def get_sort_order(score: str) -> SortOrder:
        descending = recent_first and score == "r_score"
        return [
            *numeric_sort_fields(MEASURES[score], descending, nulls_first=recent_first),
            "customer_id",
        ]

    return {score: get_sort_order(score) for score in scores}
