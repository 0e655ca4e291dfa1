"""DuckDB reference queries for testing the change feed jobs, written as full rebuilds."""

from tillwise.plans.churn.sql import features_sql
from tillwise.plans.rfm.sql import rfm_mart_sql
from tillwise.plans.staging.sql import (
    STAGING_CTES,
    STG_CUSTOMERS,
    STG_ORDERS,
    money_total_sql,
    state_code_sql,
)

_REFRESHED_AS_OF = "TIMESTAMP '2026-01-15'"
_PROFILE = "struct_pack(nome, email, cidade, estado, signup_date, is_active)"


def _apply_changes_sql(table: str, change_feed: str, key: str) -> str:
    return f"""
    SELECT * FROM {table} ANTI JOIN {change_feed} USING ({key})
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, is_deleted) FROM {change_feed}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
    """


ORDERS_UPSERT = _apply_changes_sql("raw_orders", "raw_order_changes", "order_id")

_STAGED_ORDERS_AFTER_CHANGES = STG_ORDERS.replace("raw_orders", f"({ORDERS_UPSERT})")
STAGED_CUSTOMERS_AFTER_CHANGES = STG_CUSTOMERS.replace(
    "raw_customers",
    f"({_apply_changes_sql('raw_customers', 'raw_customer_changes', 'customer_id')})",
)

ORDERS_MONTH_REFRESH = f"""
WITH both_sides AS (
    SELECT created_at, total, false AS is_after, order_id IN (SELECT order_id FROM raw_order_changes) AS is_touched
    FROM raw_orders
    UNION ALL SELECT created_at, total, true, change_id IS NOT NULL FROM ({ORDERS_UPSERT}))
SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS order_month,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       {money_total_sql("if(is_after, total, 0)")} AS total_after, count(*) FILTER (is_touched) > 0 AS rewritten
FROM both_sides GROUP BY order_month
"""

_PROFILE_EVENTS = f"""
SELECT customer_id, NULL::TIMESTAMP AS changed_at, {_PROFILE} AS profile
FROM raw_customers WHERE customer_id IS NOT NULL
UNION ALL
SELECT customer_id, changed_at, if(is_deleted, NULL, {_PROFILE}) FROM raw_customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
"""

CUSTOMER_HISTORY = f"""
WITH effective AS (
    FROM ({_PROFILE_EVENTS})
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST))
SELECT customer_id, (count(profile) OVER timeline)::INT AS version, profile.*, changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM effective
WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY profile IS NOT NULL
"""

REVENUE_BY_STATE_AT_ORDER_TIME = f"""
WITH {STAGING_CTES},
moves AS (SELECT customer_id, coalesce(changed_at, '-infinity') AS since, profile.estado FROM ({_PROFILE_EVENTS}))
SELECT order_month::DATE AS order_month, {state_code_sql("estado")} AS state, count(*) AS orders,
       count(DISTINCT sold.customer_id) AS customers, {money_total_sql("order_total")} AS revenue
FROM (FROM dated WHERE is_completed) AS sold
ASOF LEFT JOIN moves ON sold.customer_id = moves.customer_id AND order_date >= since
GROUP BY 1, 2
"""

RFM_INCREMENTAL_REFRESH = f"""
WITH delivered AS (FROM ({_STAGED_ORDERS_AFTER_CHANGES}) WHERE is_completed)
SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM ({rfm_mart_sql("delivered", _REFRESHED_AS_OF)})
"""

CHURN_FEATURES_INCREMENTAL = f"""
WITH {STAGING_CTES}, accounts_now AS ({STAGED_CUSTOMERS_AFTER_CHANGES}), placed_now AS ({_STAGED_ORDERS_AFTER_CHANGES})
{features_sql("accounts_now", "placed_now", _REFRESHED_AS_OF)}
"""
