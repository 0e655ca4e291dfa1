"""DuckDB reference queries over the raw tables, used by tests to verify the customer reports."""

from tillwise.plans.staging.sql import (
    AS_OF,
    STAGING_CTES,
    money_total_sql,
    whole_days_sql,
)

INACTIVE_CUSTOMERS = f"""
SELECT customer_id, max(created_at) AS last_order_at, {whole_days_sql("max(created_at)")} AS days_inactive,
       count(*) AS order_rows
FROM raw_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING last_order_at < TIMESTAMP '2025-10-03'
"""

CUSTOMER_LIFECYCLE_MONTHLY = f"""
WITH {STAGING_CTES},
buyers AS (SELECT list(DISTINCT order_month) AS months, min(order_month) AS arrival FROM dated GROUP BY customer_id),
calendar AS (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH)) AS start FROM dated),
standing AS (
    SELECT start, arrival, list_contains(months, start) AS is_active,
           list_contains(months, start - INTERVAL 1 MONTH) AS was_active
    FROM calendar JOIN buyers ON arrival <= start)
SELECT start::DATE AS order_month, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (arrival = start) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active AND arrival < start) AS reactivated_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM standing GROUP BY start
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH {STAGING_CTES},
visits AS (SELECT DISTINCT customer_id, order_date::DATE AS visit FROM dated),
calendar AS (SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS activity_date FROM visits)
SELECT activity_date, count(DISTINCT customer_id) FILTER (visit = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (visit > activity_date - 30) AS active_30d,
       count(DISTINCT customer_id) AS active_90d
FROM calendar LEFT JOIN visits ON visit BETWEEN activity_date - 89 AND activity_date
GROUP BY activity_date
"""

REPURCHASE_SURVIVAL_CURVE = f"""
WITH {STAGING_CTES},
purchases AS (SELECT DISTINCT customer_id, order_date::DATE AS bought FROM delivered WHERE order_date < {AS_OF}),
waits AS (SELECT bought, lead(bought) OVER (PARTITION BY customer_id ORDER BY bought) AS ended FROM purchases),
lengths AS (
    SELECT (coalesce(ended, DATE '2026-01-01') - bought)::INT AS wait_days, count(ended) AS repurchases,
           count(*) - count(ended) AS censored
    FROM waits GROUP BY ALL),
risks AS (SELECT *, (sum(repurchases + censored) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk FROM lengths)
SELECT wait_days, at_risk, repurchases, censored,
       product(1 - repurchases / at_risk) OVER (ORDER BY wait_days) AS survival
FROM risks
"""

COHORT_RETENTION = f"""
WITH {STAGING_CTES},
members AS (SELECT customer_id, min(order_month)::DATE AS cohort_month FROM dated GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM dated JOIN members USING (customer_id) GROUP BY ALL)
SELECT *, active_customers / cohort_size AS retention FROM cells JOIN cohorts USING (cohort_month)
"""

COHORT_REVENUE_CURVE = f"""
WITH {STAGING_CTES},
sales AS (
    SELECT *, (min(order_month) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM delivered WHERE order_date < {AS_OF}),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort_month::TIMESTAMP, TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS order_month
    FROM sales GROUP BY cohort_month),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
           {money_total_sql("order_total")} AS revenue
    FROM grid LEFT JOIN sales USING (cohort_month, order_month) GROUP BY ALL)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_size AS value_per_customer
FROM cells
"""

SIGNUP_CONVERSION = f"""
WITH {STAGING_CTES},
delays AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month,
           {whole_days_sql("signup_date", "min(order_date)")} AS delay, if(delay < 0, 0, delay) AS wait
    FROM accounts LEFT JOIN placed USING (customer_id)
    WHERE signup_date IS NOT NULL GROUP BY customer_id, signup_date)
SELECT signup_month, count(*) AS signups, count(wait) AS buyers, count(*) FILTER (wait <= 30) AS converted_30d,
       converted_30d / signups AS conversion_rate, median(wait)::DOUBLE AS median_wait_days
FROM delays GROUP BY signup_month
"""

REVENUE_CONCENTRATION = f"""
WITH {STAGING_CTES},
paying AS (SELECT customer_id, {money_total_sql("order_total")} AS monetary FROM delivered GROUP BY ALL HAVING monetary > 0)
SELECT *, row_number() OVER richest_first AS revenue_rank,
       (sum(monetary) OVER richest_first)::DECIMAL(28, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / (sum(monetary) OVER ())::DOUBLE AS cumulative_revenue_share,
       revenue_rank / count(*) OVER () AS cumulative_customer_share
FROM paying WINDOW richest_first AS (ORDER BY monetary DESC, customer_id)
"""

WINBACK_TARGETS = f"""
WITH {STAGING_CTES},
candidates AS (
    SELECT customer_id, email, coalesce({whole_days_sql("max(order_date)")}, 999) AS days_since_last_order,
           {money_total_sql("if(is_completed, order_total, 0)")} AS completed_spend
    FROM accounts JOIN placed USING (customer_id) WHERE is_active
    GROUP BY customer_id, email HAVING days_since_last_order > 30 AND completed_spend > 0),
favourites AS (
    SELECT customer_id, categoria AS top_category
    FROM delivered JOIN items USING (order_id) JOIN raw_products USING (product_id)
    WHERE categoria IS NOT NULL GROUP BY customer_id, categoria
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, categoria) = 1)
SELECT (row_number() OVER (ORDER BY completed_spend DESC, customer_id))::INT AS target_rank, *
FROM candidates LEFT JOIN favourites USING (customer_id)
QUALIFY target_rank <= 500
"""
