"""DuckDB reference queries over the raw tables, used by tests to validate the staging jobs."""

STG_CUSTOMERS = """
SELECT * RENAME (nome AS customer_name, cidade AS city, estado AS state)
FROM raw_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL
"""

STG_ORDERS = """
SELECT * RENAME (total AS order_total, created_at AS order_date),
       make_timestamp(year(created_at), month(created_at), 1, 0, 0, 0) AS order_month,
       status IS NOT DISTINCT FROM 'entregue' AS is_completed
FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

STG_ORDER_ITEMS = """
SELECT * RENAME (quantidade AS quantity, preco_unit AS unit_price)
FROM raw_order_items WHERE item_id IS NOT NULL AND order_id IS NOT NULL
"""

# CTEs shared by the reference queries of the downstream jobs.
STAGING_CTES = f"""
accounts AS ({STG_CUSTOMERS}),
placed AS ({STG_ORDERS}),
items AS ({STG_ORDER_ITEMS}),
dated AS (SELECT * FROM placed WHERE order_date IS NOT NULL),
delivered AS (SELECT * FROM placed WHERE is_completed)
"""

AS_OF = "TIMESTAMP '2026-01-01'"

STAGING_LAYER_BUILD = " UNION ALL ".join(
    f"""
    SELECT 'stg_{entity}' AS view_name, count(*) AS rows_read,
           count(*) FILTER ({first_column} IS NOT NULL AND {second_column} IS NOT NULL) AS rows_staged,
           count(*) - count({first_column}) AS missing_first,
           count({first_column}) FILTER ({second_column} IS NULL) AS missing_second
    FROM raw_{entity}
    """
    for entity, first_column, second_column in [
        ("customers", "customer_id", "email"),
        ("orders", "order_id", "customer_id"),
        ("order_items", "item_id", "order_id"),
    ]
)


def whole_days_sql(start: str, end: str = AS_OF) -> str:
    """Return SQL for the number of whole 24-hour periods between two timestamps, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def money_total_sql(amount: str) -> str:
    """Return SQL for an exact decimal sum that defaults to 0 for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def state_code_sql(state: str) -> str:
    """Return SQL that trims and uppercases a state code, mapping null or blank values to ``unknown``."""
    normalized = f"translate(trim({state}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"coalesce(nullif({normalized}, ''), 'unknown')"
