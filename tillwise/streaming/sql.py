"""DuckDB reference queries for tests: the expected contents of each streaming table after all files are processed."""

from tillwise.plans.changes.sql import STAGED_CUSTOMERS_AFTER_CHANGES
from tillwise.plans.churn.sql import CUSTOMER_ITEMS
from tillwise.plans.rfm.sql import RFM_BASE
from tillwise.plans.sales.sql import COMPLETED_REVENUE, OUTCOME_COUNTS
from tillwise.plans.staging.sql import AS_OF, STAGING_CTES, STG_ORDERS, money_total_sql

STREAM_STG_ORDERS = f"SELECT DISTINCT * FROM ({STG_ORDERS})"
STREAM_RFM_BASE = RFM_BASE
STREAM_CUSTOMER_ITEMS = CUSTOMER_ITEMS
STREAM_CUSTOMERS_UPSERT = STAGED_CUSTOMERS_AFTER_CHANGES

STREAM_DAILY_REVENUE = f"""
WITH {STAGING_CTES}
SELECT order_date::DATE AS order_day, count(*) AS orders, {OUTCOME_COUNTS}, {COMPLETED_REVENUE} AS revenue
FROM dated GROUP BY order_day
"""

STREAM_CHURN_EPISODES = f"""
WITH {STAGING_CTES},
gaps AS (
    SELECT *, order_date >= lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) + INTERVAL 31 DAY
              AS after_gap
    FROM dated),
spells AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell FROM gaps)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end, count(*) AS orders,
       {money_total_sql("order_total")} AS spent,
       if(spell_end + INTERVAL 31 DAY <= {AS_OF}, spell_end + INTERVAL 31 DAY, NULL) AS churned_at
FROM spells GROUP BY customer_id, spell
"""
