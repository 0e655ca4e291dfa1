"""Erase deleted customers' data from a warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT_AS_OF
from tillwise.operators.changes import SEQUENCE_COLUMNS, get_latest_changes
from tillwise.operators.joins import lookup_join
from tillwise.plans.rfm.mart import MART_RFM, mart_rfm
from tillwise.session import map_concurrently, create_small_dataframe
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ERASED_CUSTOMERS = "erased_customers"


def erase_deleted_customers(
    spark: SparkSession, *, warehouse_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Erase customers whose latest change is a delete from every table, and return a per-table report.

    Their orders are kept with a null ``customer_id``, their other rows are deleted, and the RFM mart is rebuilt.
    The IDs are first recorded in an ID-only table, so an interrupted run is safe to retry.

    Previous table versions are purged only if this application wrote them. The library never deletes older ones:
    their paths are logged in a warning, and they must be removed with storage tooling, as must streaming checkpoints.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    erased_customers = _record_erased_customers(warehouse).withColumn(
        "is_erased", F.lit(True)
    )
    candidate_names = [
        name for name in warehouse.table_names() if name != ERASED_CUSTOMERS
    ]
    table_names = [
        name
        for name in candidate_names
        if "customer_id" in warehouse.table(name).read().columns
    ]

    def read_with_erased_flag(name: str) -> DataFrame:
        return lookup_join(
            warehouse.table(name).read(), erased_customers, "customer_id"
        )

    def erase_from_table(name: str) -> tuple[int, int]:
        table = warehouse.table(name)
        df = read_with_erased_flag(name)
        rows_before, rows_affected = df.agg(F.count("*"), F.count("is_erased")).first()
        if rows_affected:
            unlinked_df = df.withColumn(
                "customer_id", F.when(F.isnull("is_erased"), F.col("customer_id"))
            )
            retained_df = (
                unlinked_df
                if "order_id" in df.columns
                else df.where("is_erased IS NULL")
            )
            table.rewrite(retained_df.select(*table.read().columns))
        return rows_before, rows_affected

    def collect_table_stats(name: str) -> tuple[int, ...]:
        metrics = [
            F.count("is_erased"),
            F.count_distinct("customer_id"),
            F.count_if(F.isnull("customer_id")),
        ]
        return tuple(read_with_erased_flag(name).agg(F.count("*"), *metrics).first())

    stats_before = map_concurrently(spark, erase_from_table, table_names)
    if MART_RFM in table_names and "raw_orders" in table_names:
        mart_rfm(spark, warehouse.path, warehouse_dir=warehouse.path, as_of=as_of)
    if unpurged_paths := [
        path for name in table_names for path in warehouse.table(name).purge()
    ]:
        log.warning(
            "Erased rows may remain in folders of earlier runs; remove them: %s",
            ", ".join(unpurged_paths),
        )
    stats_after = map_concurrently(spark, collect_table_stats, table_names)
    return create_small_dataframe(
        spark,
        [
            (name, rows_before, rows_after, rows_affected, *rest)
            for name, (rows_before, rows_affected), (rows_after, *rest) in zip(
                table_names, stats_before, stats_after
            )
        ],
        "table_name string, rows_before bigint, rows_after bigint, rows_affected bigint, rows_left bigint, "
        "customers_after bigint, unlinked_rows bigint",
    )


def _record_erased_customers(warehouse: Warehouse) -> DataFrame:
    changes = (
        warehouse.table("raw_customer_changes")
        .read()
        .select("customer_id", "is_deleted", *SEQUENCE_COLUMNS)
    )
    deleted_ids = (
        get_latest_changes(changes, "customer_id")
        .where("is_deleted")
        .select("customer_id")
    )
    erased_table = warehouse.table(ERASED_CUSTOMERS)
    return erased_table.replace(
        erased_table.read_or_empty(deleted_ids.schema).union(deleted_ids).distinct()
    )
