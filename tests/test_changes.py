"""Tests that tables maintained from a CDC feed match a full rebuild, regardless of how events are delivered."""

from datetime import date, datetime

import pytest

from tests.compare import assert_results_equal, run_sql, get_job_sql
from tests.measure import work_done
from tests.shops import (
    change,
    customer,
    days_ago,
    deletion,
    append_raw_file,
    money,
    generate_edge_case_tables,
    order,
)
from tillwise.plans.changes.history import customer_history
from tillwise.plans.changes.ledger import PendingChanges
from tillwise.plans.changes.marts import (
    churn_features_incremental,
    rfm_incremental_refresh,
)
from tillwise.plans.changes.orders import (
    MONTHLY_ORDERS,
    orders_month_refresh,
    orders_upsert,
)
from tillwise.plans.rfm.history import rfm_monthly_snapshots
from tillwise.plans.staging.models import Shop
from tillwise.sources.warehouse import Warehouse

pytestmark = pytest.mark.slow

CDC_TABLES = ("raw_order_changes", "raw_customer_changes")


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (orders_upsert, "orders_current"),
        (rfm_incremental_refresh, "rfm_totals_applied"),
        (churn_features_incremental, "churn_profiles_applied_orders"),
    ],
)
def test_out_of_order_batches_match_full_rebuild_after_interrupted_run(
    spark, make_shop, warehouse_dir, stop_before, job, stopped_table
):
    tables = generate_edge_case_tables(customers=60)
    first_dir, second_dir = (
        make_shop(**tables | {feed: tables[feed][batch::2] for feed in CDC_TABLES})
        for batch in (0, 1)
    )
    job(spark, first_dir, warehouse_dir=warehouse_dir)
    with stop_before(stopped_table):
        job(spark, second_dir, warehouse_dir=warehouse_dir)
    assert_results_equal(
        job(spark, second_dir, warehouse_dir=warehouse_dir),
        run_sql(get_job_sql(job), make_shop(**tables)),
    )


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (rfm_incremental_refresh, "rfm_totals_applied"),
        (churn_features_incremental, "churn_profiles_applied_orders"),
    ],
)
def test_change_superseded_after_interrupted_run_leaves_no_stale_state(
    spark, make_shop, warehouse_dir, stop_before, job, stopped_table
):
    data_dir = make_shop(
        raw_customers=[customer(1), customer(2), customer(3)],
        raw_orders=[order(1, 1)],
        raw_order_changes=[change(1, days_ago(-1), order(1, 2))],
    )
    with stop_before(stopped_table):
        job(spark, data_dir, warehouse_dir=warehouse_dir)
    append_raw_file(
        data_dir, "raw_order_changes", [change(2, days_ago(-2), order(1, 3))]
    )
    assert_results_equal(
        job(spark, data_dir, warehouse_dir=warehouse_dir),
        run_sql(get_job_sql(job), data_dir),
    )


def test_ledger_join_shuffles_only_orders_of_affected_customers(
    spread_spark, make_shop, warehouse_dir
):
    def make_pending_changes(*changes: tuple) -> PendingChanges:
        changes_df = Shop(spread_spark, make_shop(raw_order_changes=changes)).raw(
            "raw_order_changes"
        )
        return PendingChanges(ledger, changes_df, "order_id")

    ledger = Warehouse(spread_spark, warehouse_dir).table("applied")
    make_pending_changes(
        change(1, days_ago(2), order(10, 2)), change(2, days_ago(2), order(20, 1))
    ).mark_applied()
    orders_df = Shop(
        spread_spark, make_shop(raw_orders=[order(n, n // 10) for n in range(20_000)])
    ).raw("raw_orders")
    pending = make_pending_changes(deletion(3, days_ago(1), order(11, 1)))
    with work_done(spread_spark) as metrics:
        customer_orders = pending.outcome(
            orders_df, lambda df: df.where("customer_id = 1")
        ).collect()
    assert sorted(row.order_id for row in customer_orders) == list(range(12, 21))
    assert metrics.rows_shuffled < 1000


def test_late_arriving_change_does_not_restore_deleted_order(
    spark, make_shop, warehouse_dir
):
    orders = [order(1, 1), order(1, 1), order(2, 1)]
    for event in (
        deletion(1, days_ago(-5), orders[0]),
        change(2, days_ago(-4), orders[0]),
    ):
        data_dir = make_shop(raw_orders=orders, raw_order_changes=[event])
        assert orders_upsert(
            spark, data_dir, warehouse_dir=warehouse_dir
        ).collect() == [(*orders[2], None)]


def test_only_affected_month_partitions_are_rewritten(spark, make_shop, warehouse_dir):
    may, june, july = (datetime(2025, month, 9) for month in (5, 6, 7))
    data_dir = make_shop(
        raw_orders=[order(1, 1, may), order(2, 1, june), order(None, 1, None)],
        raw_order_changes=[change(1, days_ago(-1), order(2, 1, july, total=7))],
    )
    assert sorted(
        orders_month_refresh(spark, data_dir, warehouse_dir=warehouse_dir).collect()
    ) == [
        ("2025-05", 1, 1, money(10), False),
        ("2025-06", 1, 0, money(0), True),
        ("2025-07", 0, 1, money(7), True),
        ("unknown", 1, 1, money(10), False),
    ]
    table = Warehouse(spark, warehouse_dir).table(MONTHLY_ORDERS)
    files_before = set(table.read().inputFiles())
    append_raw_file(
        data_dir, "raw_order_changes", [change(2, days_ago(-1), order(3, 1, may))]
    )
    orders_month_refresh(spark, data_dir, warehouse_dir=warehouse_dir)
    assert {
        file.split("/")[-2] for file in files_before ^ set(table.read().inputFiles())
    } == {"order_month=2025-05"}


def test_history_skips_noop_updates_and_opens_new_version_on_reinsert(spark, make_shop):
    original = customer(1, state="SP")
    updated = customer(1, state="RJ")
    events = [
        change(1, days_ago(9), original),
        change(3, days_ago(8), updated),
        change(2, days_ago(8), customer(1, state="BA")),
        deletion(4, days_ago(7), original),
        deletion(5, days_ago(6), original),
        change(6, days_ago(5), updated),
    ]
    history_df = customer_history(
        spark, make_shop(raw_customers=[original], raw_customer_changes=events * 2)
    )
    assert sorted(
        history_df.select(
            "version", "estado", "valid_from", "valid_to", "is_current"
        ).collect()
    ) == [
        (1, "SP", None, days_ago(8), False),
        (2, "RJ", days_ago(8), days_ago(7), False),
        (3, "RJ", days_ago(5), None, True),
    ]


def test_backfill_adds_missing_snapshots_and_rebuilds_only_on_request(
    spark, make_shop, warehouse_dir
):
    def backfill_and_count_customers(**options):
        snapshots_df = rfm_monthly_snapshots(
            spark, data_dir, warehouse_dir=warehouse_dir, **options
        )
        return dict(snapshots_df.groupBy("snapshot_date").count().collect())

    december = date(2025, 12, 1)
    january = date(2026, 1, 1)
    data_dir = make_shop(raw_orders=[order(1, 1, days_ago(100))])
    assert backfill_and_count_customers(months=1) == {january: 1}
    append_raw_file(data_dir, "raw_orders", [order(2, 2, days_ago(100))])
    assert backfill_and_count_customers(months=2) == {december: 2, january: 1}
    append_raw_file(data_dir, "raw_orders", [order(3, 3, days_ago(100))])
    assert backfill_and_count_customers(months=1, rebuild=True) == {
        december: 2,
        january: 3,
    }
