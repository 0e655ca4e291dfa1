"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.compare import assert_results_equal, run_sql, get_job_sql
from tests.measure import work_done
from tests.shops import (
    days_ago,
    item,
    append_raw_file,
    money,
    generate_edge_case_tables,
    order,
)
from tillwise.plans.churn.sql import CHURN_FEATURES
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.customers import stream_customers_upsert
from tillwise.streaming.features import stream_customer_items
from tillwise.streaming.orders import (
    LIVE_ORDERS,
    stream_daily_revenue,
    stream_rfm_base,
    stream_stg_orders,
)
from tillwise.streaming.runner import STATE_SETTINGS
from tillwise.streaming.spells import stream_churn_episodes

pytestmark = pytest.mark.slow

STREAMING_TABLES = ("raw_orders", "raw_order_items", "raw_customer_changes")


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (stream_stg_orders, "live_orders"),
        (stream_rfm_base, "live_rfm_totals"),
        (stream_daily_revenue, "live_daily_revenue"),
        (stream_churn_episodes, "live_activity_spells"),
        (stream_customers_upsert, "live_customers"),
        (stream_customer_items, "live_customer_items"),
        (stream_customer_items, "live_customer_items_items"),
    ],
)
def test_stream_resumes_after_interruption(
    spark, make_shop, warehouse_dir, stop_before, job, stopped_table
):
    tables = generate_edge_case_tables(customers=60)
    shop = make_shop(**tables | {name: tables[name][::3] for name in STREAMING_TABLES})
    job(spark, shop, warehouse_dir=warehouse_dir)
    for name in STREAMING_TABLES:
        append_raw_file(shop, name, tables[name][1::3])
        append_raw_file(shop, name, tables[name][2::3])
    with stop_before(stopped_table):
        job(spark, shop, warehouse_dir=warehouse_dir, files_per_batch=1)
    assert_results_equal(
        job(spark, shop, warehouse_dir=warehouse_dir, files_per_batch=1),
        run_sql(get_job_sql(job), shop),
    )


def test_replaying_already_written_batch_is_idempotent(
    spark, make_shop, warehouse_dir, stop_after
):
    shop = make_shop(raw_orders=[order(1, 1)])
    with stop_after("live_rfm_totals"):
        stream_rfm_base(spark, shop, warehouse_dir=warehouse_dir)
    append_raw_file(shop, "raw_orders", [order(2, 1)])
    assert [
        row.frequency
        for row in stream_rfm_base(spark, shop, warehouse_dir=warehouse_dir).collect()
    ] == [2]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, make_shop, warehouse_dir
):
    shop = make_shop(raw_orders=[order(1, 1)])
    orders_table = Warehouse(spark, warehouse_dir).table(LIVE_ORDERS)

    def wait_for_rows(min_rows: int) -> None:
        deadline = time.monotonic() + 120
        while not orders_table.exists() or orders_table.read().count() < min_rows:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_stg_orders,
            spark,
            shop,
            warehouse_dir=warehouse_dir,
            every="1 second",
        )
        try:
            wait_for_rows(1)
            append_raw_file(shop, "raw_orders", [order(1, 1), order(2, 1)])
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.order_id for row in future.result().collect()) == [1, 2]


def test_job_queries_run_concurrently_and_stop_together(
    spark, make_shop, warehouse_dir
):
    shop = make_shop(raw_orders=[order(1, 7)])
    totals_table = Warehouse(spark, warehouse_dir).table("live_customer_items")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_customer_items,
            spark,
            shop,
            warehouse_dir=warehouse_dir,
            every="1 second",
        )
        try:
            for line_count in (1, 2):
                append_raw_file(shop, "raw_order_items", [item(line_count, 1)])
                deadline = time.monotonic() + 120
                while not totals_table.exists() or totals_table.read().collect() != [
                    (7, line_count, line_count, 1)
                ]:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert future.result().collect() == [(7, 2, 2, 1)]
    assert not spark.streams.active


def test_rows_read_per_batch_do_not_grow_with_history(spark, make_shop, warehouse_dir):
    shop, rows_read = make_shop(), []

    def append_batch(batch_id: int) -> None:
        order_ids = range(512 * batch_id, 512 * (batch_id + 1))
        # One item has a very large order ID with no matching order. One order arrives two batches after its item.
        append_raw_file(
            shop,
            "raw_order_items",
            [item(i, i, i % 50) for i in [*order_ids, 10**9 + 7919 * batch_id]],
        )
        append_raw_file(
            shop,
            "raw_orders",
            [order(i, i // 3) for i in [*order_ids[1:], order_ids[0] - 1024]],
        )

    for batch_ids in (range(4), range(4, 5), range(5, 36), range(36, 37)):
        for batch_id in batch_ids:
            append_batch(batch_id)
        with work_done(spark) as metrics:
            totals_df = stream_customer_items(
                spark, shop, warehouse_dir=warehouse_dir, files_per_batch=1
            )
        rows_read.append(metrics.rows_read)
    assert 0 < rows_read[3] <= 1.1 * rows_read[1]
    assert list(Path(warehouse_dir).rglob("*.changelog")), "The state is not in RocksDB"
    append_raw_file(shop, "raw_order_items", [item(-1, 5, 99)])
    totals_df = stream_customer_items(spark, shop, warehouse_dir=warehouse_dir)
    assert_results_equal(totals_df, run_sql(get_job_sql(stream_customer_items), shop))


def test_churn_episodes_batch_reads_only_affected_customers(
    spark, make_shop, warehouse_dir
):
    shop = make_shop(raw_orders=[order(i, i) for i in range(1000)])
    stream_churn_episodes(spark, shop, warehouse_dir=warehouse_dir)
    append_raw_file(shop, "raw_orders", [order(1000, 1)])
    with work_done(spark) as metrics:
        stream_churn_episodes(spark, shop, warehouse_dir=warehouse_dir)
    assert 0 < metrics.rows_read < 10
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "job",
    [
        stream_stg_orders,
        stream_rfm_base,
        stream_daily_revenue,
        stream_churn_episodes,
        stream_customer_items,
    ],
)
def test_output_is_empty_before_any_file_arrives(spark, tmp_path, empty_shop, job):
    assert_results_equal(
        job(spark, str(tmp_path)), run_sql(get_job_sql(job), empty_shop)
    )


def test_late_order_merges_two_episodes(spark, make_shop, warehouse_dir):
    shop = make_shop(raw_orders=[order(1, 1, days_ago(61)), order(2, 1, days_ago(30))])
    assert sorted(
        stream_churn_episodes(spark, shop, warehouse_dir=warehouse_dir).collect()
    ) == [
        (1, days_ago(61), days_ago(61), 1, money(10), days_ago(30)),
        (1, days_ago(30), days_ago(30), 1, money(10), None),
    ]
    append_raw_file(shop, "raw_orders", [order(3, 1, days_ago(45))])
    merged_df = stream_churn_episodes(spark, shop, warehouse_dir=warehouse_dir)
    assert merged_df.collect() == [(1, days_ago(61), days_ago(30), 3, money(30), None)]


def test_episodes_are_merged_without_python_workers(spark, make_shop):
    shop = make_shop(raw_orders=[order(i, i % 5, days_ago(i)) for i in range(100)])
    with work_done(spark) as metrics:
        assert stream_churn_episodes(spark, shop).count() == 5
    assert not any(
        re.search("InPandas|InArrow|EvalPython", plan) for plan in metrics.plans
    )
    assert any("StateStoreSave" in plan for plan in metrics.plans)


def test_episodes_stay_exact_with_edge_case_orders_across_batches(spark, make_shop):
    microsecond = timedelta(microseconds=1)
    max_total = "9999999999999999.99"
    shop = make_shop(
        raw_orders=[
            order(days, 1, days_ago(days), total=max_total)
            for days in (200, 180, 160, 140)
        ]
    )
    invalid_orders = [
        order(None, 1),
        order(1, None),
        order(2, 1, at=None),
        order(3, 2, at=None),
    ]
    # A late, duplicated order within an episode must not move the episode's end time earlier.
    append_raw_file(
        shop,
        "raw_orders",
        [*[order(4, 1, days_ago(190), total=None)] * 2, *invalid_orders],
    )
    append_raw_file(shop, "raw_orders", [])
    append_raw_file(
        shop, "raw_orders", [order(5, 1, days_ago(78) - microsecond, total=None)]
    )
    append_raw_file(
        shop, "raw_orders", [order(5, 1, days_ago(109) - microsecond, total="-0.01")]
    )
    assert sorted(stream_churn_episodes(spark, shop, files_per_batch=1).collect()) == [
        (
            1,
            days_ago(200),
            days_ago(109) - microsecond,
            7,
            money("39999999999999999.95"),
            days_ago(78) - microsecond,
        ),
        (
            1,
            days_ago(78) - microsecond,
            days_ago(78) - microsecond,
            1,
            money(0),
            days_ago(47) - microsecond,
        ),
    ]


def test_state_has_one_entry_per_customer_regardless_of_product_count(
    spark, make_shop, warehouse_dir
):
    items = [item(i, 1 + i % 2, i // 4) for i in range(200)]
    shop = make_shop(raw_orders=[order(1, 7), order(2, 8)], raw_order_items=items)
    stream_customer_items(spark, shop, warehouse_dir=warehouse_dir)
    append_raw_file(
        shop, "raw_order_items", [item(200, 1, 0), item(201, 1, None), item(202, 2, 50)]
    )
    totals_df = stream_customer_items(spark, shop, warehouse_dir=warehouse_dir)
    assert sorted(totals_df.collect()) == [(7, 102, 102, 50), (8, 101, 101, 51)]
    checkpoint = Warehouse(spark, warehouse_dir).stream_checkpoint(
        "live_customer_items"
    )
    assert spark.read.load(checkpoint, "state-metadata").count() == 1
    session = spark.newSession()
    for setting in STATE_SETTINGS.items():
        session.conf.set(*setting)
    assert session.read.load(checkpoint, "statestore").count() == 2


def test_joined_lines_are_not_rescanned(spark, make_shop):
    orders = [order(i, i % 10) for i in range(200)]
    items = [item(i, i % 200, i % 97) for i in range(3000)]
    shop = make_shop(raw_orders=orders, raw_order_items=items)
    with work_done(spark) as metrics:
        totals_df = stream_customer_items(spark, shop)
    assert 0 < metrics.rows_read < 1.1 * (len(orders) + len(items))
    assert_results_equal(totals_df, run_sql(get_job_sql(stream_customer_items), shop))


def test_join_limits_task_size_for_large_single_customer_batch(
    spread_spark, make_shop, monkeypatch
):
    items = [item(i, i % 500, i % 7) for i in range(6000)]
    shop = make_shop(
        raw_orders=[order(i, 7) for i in range(500)], raw_order_items=items
    )
    append_raw_file(shop, "raw_order_items", items)
    monkeypatch.setattr("tillwise.streaming.features.ROWS_PER_JOIN_TASK", 1000)
    with work_done(spread_spark) as metrics:
        totals_df = stream_customer_items(spread_spark, shop, files_per_batch=1)
    assert 0 < metrics.rows_per_task <= 1000
    assert totals_df.collect() == [(7, 12_000, 12_000, 7)]


def test_item_totals_include_duplicates_and_lines_with_null_product_or_quantity(
    spark, make_shop
):
    shop = make_shop(
        raw_orders=[
            order(1, 7),
            order(1, 7),
            order(2, 8),
            order(3, None),
            order(None, 9),
            order(4, 10),
        ],
        raw_order_items=[
            item(1, 1, 1, 2),
            item(1, 1, 1, 2),
            item(2, 1, 2, -1),
            item(3, 2, None, None),
        ],
    )
    append_raw_file(
        shop,
        "raw_order_items",
        [item(4, 1, None, 5), item(5, 3), item(None, 4), item(6, None)],
    )
    append_raw_file(shop, "raw_orders", [])
    append_raw_file(shop, "raw_orders", [order(1, 11)])
    totals_df = stream_customer_items(spark, shop, files_per_batch=1)
    assert sorted(totals_df.collect()) == [(7, 8, 16, 2), (8, 1, 0, 0), (11, 4, 8, 2)]
