"""Ingest order files from stores: unquoted comma-separated lines matching the raw orders schema.

Spark's CSV reader is too permissive for this: it accepts a third decimal place, plus signs and other date
formats. Each field is therefore validated against a strict pattern before it is cast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import map_concurrently
from tillwise.sources.raw import read_raw
from tillwise.sources.schemas import get_raw_schema
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialized

INGESTED_ORDERS = "store_orders"
REJECTED_LINES = "store_orders_quarantine"

# Validation regex for each field that is not free text.
FIELD_PATTERNS = {
    "order_id": "[0-9]{1,18}",
    "customer_id": "[0-9]{1,18}",
    "total": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "created_at": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Skip header lines and add the parsed order columns and ``reject_reason``. Empty fields become null.

    The reason is ``field_count`` or the name of the first invalid field. Rejected lines have null order columns.
    """
    schema = get_raw_schema("raw_orders")
    reject_reason = F.when(F.size("_fields") != len(schema), "field_count")
    parsed_cols = {}
    for position, field in enumerate(schema):
        text = F.get("_fields", position)
        is_well_formed = (
            text.rlike(rf"\A{FIELD_PATTERNS[field.name]}\z")
            if field.name in FIELD_PATTERNS
            else text != ""
        )
        parsed_cols[field.name] = F.when(is_well_formed, text.try_cast(field.dataType))
        reject_reason = reject_reason.when(
            (text != "") & F.col(field.name).isNull(), field.name
        )
    return (
        lines.where(F.col("line") != ",".join(schema.names))
        .withColumn("_fields", F.split("line", ","))
        .withColumns(parsed_cols)
        .withColumn("reject_reason", reject_reason)
        .withColumns(
            {
                name: F.when(F.col("reject_reason").isNull(), F.col(name))
                for name in parsed_cols
            }
        )
        .drop("_fields")
    )


def order_export_ingest(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid lines, quarantine invalid ones with their raw text, and return every line ingested so far.

    Lines whose ``line_id`` is already loaded are skipped, so reloading a file is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_valid = F.col("reject_reason").isNull()
    lines = parse_order_lines(read_raw(spark, data_dir, "raw_order_export"))
    # Materialize so each line is parsed once, rather than once per output and filter predicate.
    parsed = materialized(lines.withColumn("line", F.when(~is_valid, F.col("line"))))
    outputs = [
        (
            warehouse.table(INGESTED_ORDERS),
            parsed.where(is_valid).drop("line", "reject_reason"),
        ),
        (
            warehouse.table(REJECTED_LINES),
            parsed.where(~is_valid).drop(*get_raw_schema("raw_orders").names),
        ),
    ]
    orders, rejected = map_concurrently(
        spark, lambda output: _append_new_lines(*output), outputs
    )
    return orders.unionByName(rejected.drop("line"), allowMissingColumns=True)


def _append_new_lines(table: Table, lines: DataFrame) -> DataFrame:
    table.append(
        lines.join(table.read(), "line_id", "left_anti") if table.exists() else lines
    )
    return table.read()
