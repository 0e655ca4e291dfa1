"""Declared schemas of the raw tables. Schemas are never inferred, and all columns are nullable."""

import operator
from collections.abc import Callable

from pyspark.sql.types import DataType, StructType

_PROFILE_DDL = "nome string, email string, cidade string, estado string, signup_date timestamp_ntz, is_active boolean"
_ORDER_DDL = "order_id bigint, customer_id bigint, status string, total decimal(18,2), created_at timestamp_ntz"
_CHANGE_DDL = "change_id bigint, changed_at timestamp_ntz, is_deleted boolean"

RAW_SCHEMAS = {
    "raw_customers": f"customer_id bigint, {_PROFILE_DDL}",
    "raw_products": "product_id bigint, nome string, categoria string, preco decimal(18,2)",
    "raw_orders": _ORDER_DDL,
    "raw_order_items": (
        "item_id bigint, order_id bigint, product_id bigint, quantidade bigint, "
        "preco_unit decimal(18,2), subtotal decimal(18,2)"
    ),
    "raw_order_changes": f"{_CHANGE_DDL}, {_ORDER_DDL}",
    "raw_customer_changes": f"{_CHANGE_DDL}, customer_id bigint, {_PROFILE_DDL}",
    "raw_order_export": "line_id bigint, file_name string, line string",
}

# The tables in a full load of the shop, mapped to their ID columns.
CORE_TABLES = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "raw_order_items": "item_id",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_raw_schema(table: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[table])


def validate_schema(
    table: str,
    actual: StructType,
    is_compatible: Callable[[DataType, DataType], bool] = operator.eq,
) -> None:
    """Raise a ``SchemaError`` listing every missing or mistyped column in ``actual``. Extra columns are allowed.

    ``is_compatible`` takes the actual and declared types and returns whether the actual type is acceptable.
    """
    actual_types = {field.name: field.dataType for field in actual}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in get_raw_schema(table)
        if field.name not in actual_types
        or not is_compatible(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
