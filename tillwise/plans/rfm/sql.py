"""DuckDB reference queries over the raw tables, used by tests to validate the RFM jobs."""

from tillwise.plans.staging.sql import (
    AS_OF,
    STAGING_CTES,
    money_total_sql,
    state_code_sql,
    whole_days_sql,
)

_SEGMENT = """
CASE WHEN f_score >= 3 THEN if(r_score <= 2, 'Em Risco', if(least(r_score, f_score) >= 4, 'Campiao', 'Cliente Fiel'))
     ELSE if(r_score <= 2, 'Perdido', if(r_score = 3, 'Potencial', 'Cliente Recente')) END AS segment
"""


def _quintiles_sql(partition_clause: str = "", **sort_exprs: str) -> str:
    return ", ".join(
        f"(ntile(5) OVER ({partition_clause} ORDER BY {sort_expr}, customer_id))::INT AS {prefix}_score"
        for prefix, sort_expr in sort_exprs.items()
    )


_RECENCY_AND_FREQUENCY = {"r": "recency_days NULLS LAST", "f": "frequency"}
_ALL_MEASURES = _RECENCY_AND_FREQUENCY | {"m": "monetary NULLS LAST"}


def rfm_measures_sql(orders_table: str, as_of: str = AS_OF) -> str:
    """Return SQL that computes per-customer RFM measures from a table of completed orders."""
    return f"""
    SELECT *, {whole_days_sql("last_order_date", as_of)} AS recency_days
    FROM (SELECT customer_id, max(order_date), count(*), sum(order_total) FROM {orders_table} GROUP BY ALL)
         AS totals(customer_id, last_order_date, frequency, monetary)
    """


def rfm_mart_sql(orders_table: str, as_of: str = AS_OF) -> str:
    """Return SQL that builds the RFM mart from completed orders, keeping ``monetary`` as an exact decimal."""
    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_total, {_SEGMENT}
    FROM (SELECT *, {_quintiles_sql(**_ALL_MEASURES)} FROM ({rfm_measures_sql(orders_table, as_of)}))
    """


def _snapshots(dates_sql: str) -> str:
    return f"""
    SELECT *, {_SEGMENT} FROM (
        SELECT *, {_quintiles_sql("PARTITION BY snapshot_date", **_RECENCY_AND_FREQUENCY)} FROM (
            SELECT taken::DATE AS snapshot_date, customer_id,
                   {whole_days_sql("max(order_date)", "taken")} AS recency_days, count(*) AS frequency
            FROM (SELECT unnest({dates_sql}) AS taken) JOIN delivered ON order_date < taken
            GROUP BY taken, customer_id))
    """


_WITH_MART = f"WITH {STAGING_CTES}, mart AS ({rfm_mart_sql('delivered')})"

RFM_BASE = f"WITH {STAGING_CTES} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM ({rfm_measures_sql('delivered')})"

MART_RFM = f"{_WITH_MART} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM mart"

RFM_SEGMENT_COUNTS = (
    f"{_WITH_MART} SELECT segment, count(*) AS customers FROM mart GROUP BY ALL"
)

RFM_RECENT_FIRST = f"""
WITH {STAGING_CTES}
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary, r_score, f_score, m_score, {_SEGMENT}
FROM (SELECT *, {_quintiles_sql(r="recency_days DESC NULLS FIRST", f="frequency", m="monetary NULLS FIRST")}
      FROM ({rfm_measures_sql("delivered")}))
"""

RFM_BY_STATE = f"""
WITH {STAGING_CTES}, located AS (SELECT customer_id, {state_code_sql("state")} AS state FROM accounts)
SELECT *, {_SEGMENT}
FROM (SELECT customer_id, state, {_quintiles_sql("PARTITION BY state", **_ALL_MEASURES)}
      FROM ({rfm_measures_sql("delivered")}) JOIN located USING (customer_id))
"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {STAGING_CTES} {_snapshots(f"generate_series(TIMESTAMP '2025-02-01', {AS_OF}, INTERVAL 1 MONTH)")}
"""

RFM_SEGMENT_MIGRATION = f"""
WITH {STAGING_CTES},
earlier AS ({_snapshots("[TIMESTAMP '2025-10-01']")}),
later AS ({_snapshots(f"[{AS_OF}]")}),
moves AS (
    SELECT coalesce(earlier.segment, 'none') AS from_segment, later.segment AS to_segment, count(*) AS customers
    FROM later LEFT JOIN earlier USING (customer_id) GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves
"""

RFM_SEGMENT_SUMMARY = f"""
{_WITH_MART},
segments AS (
    SELECT segment, count(*) AS customers, {money_total_sql("monetary")} AS revenue,
           avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency
    FROM mart GROUP BY ALL)
SELECT segment, customers, customers / sum(customers) OVER () AS customer_share,
       revenue, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share,
       avg_recency_days, avg_frequency, (row_number() OVER (ORDER BY customers DESC, segment))::INT AS size_rank
FROM segments
"""

RFM_SCORE_BOUNDARIES = f"""
{_WITH_MART},
readings(measure, score, reading) AS (
    SELECT 'recency', r_score, recency_days::DOUBLE FROM mart
    UNION ALL SELECT 'frequency', f_score, frequency::DOUBLE FROM mart
    UNION ALL SELECT 'monetary', m_score, monetary::DOUBLE FROM mart)
SELECT measure, score, count(*) AS customers, count(*) - count(reading) AS null_values,
       min(reading) AS min_value, max(reading) AS max_value
FROM readings GROUP BY ALL
"""

SEGMENT_TOP_PRODUCTS = f"""
{_WITH_MART},
sales AS (
    SELECT segment, product_id, {money_total_sql("subtotal")} AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM delivered JOIN items USING (order_id) JOIN mart USING (customer_id)
    WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_id))::INT AS product_rank,
       product_id, nome AS product_name, revenue, units
FROM sales LEFT JOIN raw_products USING (product_id)
QUALIFY product_rank <= 10
"""

SEGMENT_CHURN_RATES = f"""
{_WITH_MART},
labelled AS (
    SELECT customer_id,
           customer_id NOT IN (SELECT customer_id FROM placed WHERE order_date > TIMESTAMP '2025-12-01') AS churned
    FROM accounts)
SELECT coalesce(mart.segment, 'none') AS segment, count(*) AS customers, count(churned) AS staged_customers,
       count(*) FILTER (churned) AS churned_customers, avg(churned::INT) AS churn_rate
FROM mart FULL JOIN labelled USING (customer_id) GROUP BY ALL
"""
