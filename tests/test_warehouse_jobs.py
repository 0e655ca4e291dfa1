"""Tests for the warehouse ingestion, data quality and quarantine jobs."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import index_by_key
from tests.shops import EXPORT_HEADER, customer, append_raw_file, money, order
from tillwise.plans.admin.order_files import (
    INGESTED_ORDERS,
    REJECTED_LINES,
    order_export_ingest,
)
from tillwise.plans.quality.checks import EmptyCatalogError, raw_quality_suite
from tillwise.plans.quality.orders import CLEAN_ORDERS, orders_quarantine
from tillwise.sources.warehouse import Warehouse


def test_quality_suite_raises_on_empty_catalog(spark, make_shop):
    with pytest.raises(EmptyCatalogError):
        raw_quality_suite(spark, make_shop(raw_customers=[customer(1)]))


def test_quarantine_splits_input_into_clean_and_rejected_orders(
    spark, make_shop, warehouse_dir
):
    orders = [order(1, 1), order(2, 1), order(2, 9, None, "lost", 0), order(None, 1)]
    shop = make_shop(raw_customers=[customer(1, email=None)], raw_orders=orders)
    orders_quarantine(spark, shop, warehouse_dir=warehouse_dir)
    rejected_df = orders_quarantine(spark, shop, warehouse_dir=warehouse_dir)
    assert Warehouse(spark, warehouse_dir).read(CLEAN_ORDERS).collect() == orders[:1]
    assert {row[:-1]: row.reasons for row in rejected_df.collect()} == {
        orders[1]: "repeated_order_id",
        orders[2]: "repeated_order_id,unknown_customer,bad_status,bad_total,bad_date",
        orders[3]: "missing_id",
    }


def test_ingest_loads_files_once_and_preserves_rejected_line_text(
    spark, make_shop, warehouse_dir
):
    # The malformed line is synthetic test data.
    lines = [
        EXPORT_HEADER,
        "1,,entregue,9.5,2025-01-31 23:59:59",
        "2,7,entregue,9.555,2025-02-30 00:00:00",
    ]
    shop = make_shop(
        raw_order_export=[
            (line_id, "a.csv", line) for line_id, line in enumerate(lines)
        ]
    )
    order_export_ingest(spark, shop, warehouse_dir=warehouse_dir)
    append_raw_file(shop, "raw_order_export", [(3, "b.csv", lines[1])])
    assert order_export_ingest(spark, shop, warehouse_dir=warehouse_dir).count() == 3
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_lines = index_by_key(warehouse.read(INGESTED_ORDERS), "line_id")
    assert {line_id: row["total"] for line_id, row in loaded_lines.items()} == {
        1: money("9.50"),
        3: money("9.50"),
    }
    assert warehouse.read(REJECTED_LINES).collect() == [(2, "a.csv", lines[2], "total")]
