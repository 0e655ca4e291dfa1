"""DuckDB reference queries over the raw tables, used by tests to verify the data quality jobs."""

from tillwise.plans.staging.sql import AS_OF, STAGING_CTES, money_total_sql


def _is_orphan_sql(column: str, table: str) -> str:
    return f"NOT EXISTS (FROM {table} AS parent WHERE parent.{column} = child.{column})"


def _is_duplicate_sql(column: str, table: str) -> str:
    return f"{column} IN (SELECT {column} FROM {table} GROUP BY ALL HAVING count({column}) > 1)"


RAW_QUALITY_SUITE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (violates) AS violations,
           count(*) FILTER (violates) = 0 AS passed
    FROM (SELECT {violation_sql} AS violates FROM {table} AS child)
    """
    for name, table, violation_sql in [
        (
            "customer_id_unique",
            "raw_customers",
            f"customer_id IS NULL OR {_is_duplicate_sql('customer_id', 'raw_customers')}",
        ),
        ("product_price_positive", "raw_products", "coalesce(preco, 0) <= 0"),
        ("order_total_positive", "raw_orders", "coalesce(total, 0) <= 0"),
        (
            "order_has_customer",
            "raw_orders",
            _is_orphan_sql("customer_id", "raw_customers"),
        ),
        ("item_has_order", "raw_order_items", _is_orphan_sql("order_id", "raw_orders")),
    ]
)

DQ_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows, count(DISTINCT whole_row) > 1 AS is_conflict
    FROM {table} AS whole_row GROUP BY {key} HAVING count({key}) > 1
    """
    for table, key in [
        ("raw_customers", "customer_id"),
        ("raw_orders", "order_id"),
        ("raw_order_items", "item_id"),
    ]
)

DQ_ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation, {key} AS missing_id, count(*) AS row_count, {money_total_sql(amount)} AS amount
    FROM {child} AS child WHERE {key} IS NOT NULL AND {_is_orphan_sql(key, parent)} GROUP BY {key}
    """
    for name, child, key, parent, amount in [
        ("order_customer", "raw_orders", "customer_id", "raw_customers", "total"),
        ("item_order", "raw_order_items", "order_id", "raw_orders", "subtotal"),
        ("item_product", "raw_order_items", "product_id", "raw_products", "subtotal"),
    ]
)

DQ_NONPOSITIVE_AMOUNTS = """
SELECT *, coalesce(['negative', 'zero'][sign(amount) + 2], 'missing') AS problem
FROM (SELECT 'raw_products' AS table_name, product_id AS key_value, preco AS amount FROM raw_products
      UNION ALL SELECT 'raw_orders', order_id, total FROM raw_orders)
WHERE coalesce(amount, 0) <= 0
"""

ORDERS_QUARANTINE = f"""
FROM (
    SELECT *, concat_ws(',',
        if(order_id IS NULL OR customer_id IS NULL, 'missing_id', NULL),
        if({_is_duplicate_sql("order_id", "raw_orders")}, 'repeated_order_id', NULL),
        if(customer_id IS NOT NULL AND {_is_orphan_sql("customer_id", "raw_customers")}, 'unknown_customer', NULL),
        if(status IS NULL OR status NOT IN ('entregue', 'cancelado', 'processando', 'devolvido'), 'bad_status', NULL),
        if(total IS NULL OR total <= 0, 'bad_total', NULL),
        if(created_at IS NULL OR created_at > {AS_OF}, 'bad_date', NULL)) AS reasons
    FROM raw_orders AS child)
WHERE reasons <> ''
"""

DQ_ORDER_TOTAL_MISMATCH = f"""
WITH {STAGING_CTES},
sums AS (SELECT order_id, count(*) AS counted, sum(subtotal)::DECIMAL(28, 2) AS items_total FROM items GROUP BY ALL)
SELECT order_id, order_total, coalesce(counted, 0) AS item_rows, items_total,
       (order_total - items_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN counted IS NULL THEN 'no_items'
            WHEN order_total IS NULL OR items_total IS NULL THEN 'missing_amount'
            WHEN order_total <> items_total THEN 'differs' END AS problem
FROM placed LEFT JOIN sums USING (order_id)
WHERE problem IS NOT NULL
"""

DQ_SHARED_EMAILS = f"""
WITH {STAGING_CTES},
keyed AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key
    FROM accounts)
SELECT customer_id, email_key, count(*) OVER (PARTITION BY email_key) AS accounts,
       first_value(customer_id) OVER (PARTITION BY email_key ORDER BY signup_date NULLS LAST, customer_id)
           AS primary_customer_id
FROM keyed WHERE contains(email_key, '@')
QUALIFY accounts > 1
"""
