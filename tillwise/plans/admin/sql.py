"""DuckDB reference queries over the raw tables, used by tests to verify the warehouse jobs."""

from tillwise.plans.customers.sql import INACTIVE_CUSTOMERS

RAW_LOAD_REPLACE = f"""
SELECT 'raw_orders' AS table_name, count(*) AS row_count, 5 AS column_count,
       (SELECT count(*) FROM ({INACTIVE_CUSTOMERS})) AS inactive_customers
FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*), 7, NULL FROM raw_customers
UNION ALL SELECT 'raw_products', count(*), 4, NULL FROM raw_products
UNION ALL SELECT 'raw_order_items', count(*), 6, NULL FROM raw_order_items
"""

WAREHOUSE_CHECK = """
SELECT count(*) FILTER (created_at < TIMESTAMP '2025-12-02') AS orders_over_30_days,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM raw_orders
"""

ORDER_EXPORT_INGEST = r"""
WITH split AS (
    SELECT *, string_split(line, ',') AS field FROM raw_order_export
    WHERE line <> 'order_id,customer_id,status,total,created_at'),
judged AS (
    SELECT *, CASE
        WHEN len(field) <> 5 THEN 'field_count'
        WHEN NOT regexp_full_match(field[1], '[0-9]{0,18}') THEN 'order_id'
        WHEN NOT regexp_full_match(field[2], '[0-9]{0,18}') THEN 'customer_id'
        WHEN NOT regexp_full_match(field[4], '(-?[0-9]{1,16}(\.[0-9][0-9]?)?)?') THEN 'total'
        WHEN field[5] = '' THEN NULL
        WHEN NOT regexp_full_match(field[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') OR field[5] < '0001'
             OR TRY_CAST(field[5] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM field[5] THEN 'created_at'
        END AS reject_reason
    FROM split),
kept AS (SELECT *, if(reject_reason IS NULL, field, NULL) AS valid FROM judged)
SELECT line_id, file_name, nullif(valid[1], '')::BIGINT AS order_id, nullif(valid[2], '')::BIGINT AS customer_id,
       nullif(valid[3], '') AS status, nullif(valid[4], '')::DECIMAL(18, 2) AS total,
       nullif(valid[5], '')::TIMESTAMP AS created_at, reject_reason
FROM kept
"""
