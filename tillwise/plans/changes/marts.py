"""Incrementally refresh the per-customer tables, recomputing only the customers affected by changes.

The stored per-customer values are independent of the as-of time, so changing it requires no rewrite.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import CHURN_DAYS, DEFAULT_REFRESH_AS_OF
from tillwise.operators.joins import lookup_join
from tillwise.plans.changes.ledger import PendingChanges
from tillwise.plans.churn.features import build_features_as_of, build_profiles
from tillwise.plans.rfm.mart import publish_rfm_mart
from tillwise.plans.rfm.scoring import aggregate_purchase_totals
from tillwise.plans.staging.models import CUSTOMERS, ORDERS, Shop, StagingModel
from tillwise.session import run_concurrently
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

RFM_TOTALS = "rfm_totals"
CHURN_PROFILES = "churn_profiles"


def rfm_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_REFRESH_AS_OF,
) -> DataFrame:
    """Update the totals for each changed order's previous and new customer, then rescore all customers.

    Scores are rank-based, so a change to one customer can affect another's score. The result matches a full rebuild.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    totals_table = warehouse.table(RFM_TOTALS)
    ledger = warehouse.table(f"{RFM_TOTALS}_applied")
    _, order_changes = run_concurrently(
        spark,
        lambda: totals_table.create_if_absent(
            lambda: aggregate_purchase_totals(shop.orders)
        ),
        lambda: PendingChanges(ledger, shop.raw("raw_order_changes"), "order_id"),
    )
    with _track_stale_customers(
        warehouse.table(f"{RFM_TOTALS}_stale"),
        order_changes.touched(shop.raw("raw_orders")),
    ) as stale_ids:
        updates = aggregate_purchase_totals(
            _get_updated_staged_rows(order_changes, shop, ORDERS, stale_ids)
        )
        run_concurrently(
            spark,
            lambda: totals_table.upsert(updates, "customer_id", cleared=stale_ids),
            order_changes.mark_applied,
        )
    return publish_rfm_mart(warehouse, totals_table.read(), as_of)


def churn_features_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_REFRESH_AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Update the stored churn features from the order and customer change feeds. The result matches a full rebuild.

    The table stores dates rather than day counts, so unchanged customers' features reflect ``as_of`` at read time.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    profiles_table = warehouse.table(CHURN_PROFILES)
    order_ledger = warehouse.table(f"{CHURN_PROFILES}_applied_orders")
    customer_ledger = warehouse.table(f"{CHURN_PROFILES}_applied_customers")
    _, order_changes, customer_changes = run_concurrently(
        spark,
        lambda: profiles_table.create_if_absent(
            lambda: build_profiles(shop.customers, shop.orders, shop.items)
        ),
        lambda: PendingChanges(order_ledger, shop.raw("raw_order_changes"), "order_id"),
        lambda: PendingChanges(
            customer_ledger, shop.raw("raw_customer_changes"), "customer_id"
        ),
    )
    affected_orders = order_changes.touched(shop.raw("raw_orders"))
    affected_ids = affected_orders.select("customer_id").union(
        customer_changes.changes.select("customer_id")
    )
    with _track_stale_customers(
        warehouse.table(f"{CHURN_PROFILES}_stale"), affected_ids
    ) as stale_ids:
        # Materialize the orders so their size is known; if it is small, the join avoids shuffling the items.
        orders = materialized(
            _get_updated_staged_rows(order_changes, shop, ORDERS, stale_ids).drop(
                "order_month", "is_completed"
            )
        )
        updates = build_profiles(
            _get_updated_staged_rows(customer_changes, shop, CUSTOMERS, stale_ids),
            orders,
            shop.items,
        )
        run_concurrently(
            spark,
            lambda: profiles_table.upsert(updates, "customer_id", cleared=stale_ids),
            order_changes.mark_applied,
            customer_changes.mark_applied,
        )
    return build_features_as_of(profiles_table.read(), as_of, churn_days)


@contextmanager
def _track_stale_customers(notice: Table, touched: DataFrame) -> Iterator[DataFrame]:
    """Yield the customer IDs to recompute, persisting them in ``notice`` for failure recovery until the block succeeds."""
    customer_ids = touched.select("customer_id").where("customer_id IS NOT NULL")
    if notice.exists():
        customer_ids = customer_ids.union(notice.read())
    yield notice.replace(customer_ids.distinct())
    notice.drop()


def _get_updated_staged_rows(
    changes: PendingChanges, shop: Shop, model: StagingModel, customer_ids: DataFrame
) -> DataFrame:
    """Return the staged rows for the given customers with all changes applied."""
    updated_df = changes.outcome(
        shop.raw(model.source),
        lambda df: lookup_join(df, customer_ids, "customer_id", "left_semi"),
    )
    return model.stage(updated_df)
