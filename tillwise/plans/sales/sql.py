"""DuckDB reference queries over the raw tables, used by tests to validate the sales jobs."""

from tillwise.plans.staging.sql import STAGING_CTES, money_total_sql

OUTCOME_COUNTS = """
count(*) FILTER (is_completed) AS completed_orders,
count(*) FILTER (status = 'cancelado') AS cancelled_orders,
count(*) FILTER (status = 'devolvido') AS returned_orders
"""
COMPLETED_REVENUE = money_total_sql("if(is_completed, order_total, 0)")

FACT_ORDER_LINES = f"""
WITH {STAGING_CTES}
SELECT items.*, customer_id, status, order_date, order_month::DATE AS order_month,
       nome AS product_name, categoria AS category, state
FROM items JOIN placed USING (order_id) LEFT JOIN raw_products USING (product_id) LEFT JOIN accounts USING (customer_id)
"""

MONTHLY_ORDER_SUMMARY = f"""
WITH {STAGING_CTES},
months AS (
    SELECT order_month::DATE AS order_month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
           {OUTCOME_COUNTS}, count(*) - completed_orders - cancelled_orders - returned_orders AS other_orders,
           {COMPLETED_REVENUE} AS revenue, avg(order_total) FILTER (is_completed) AS avg_order_value
    FROM dated GROUP BY 1)
SELECT months.*, (months.revenue - earlier.revenue)::DOUBLE / earlier.revenue::DOUBLE AS revenue_growth
FROM months LEFT JOIN months AS earlier
  ON earlier.order_month + INTERVAL 1 MONTH = months.order_month AND earlier.revenue > 0
"""

CATEGORY_REVENUE_ROLLUP = f"""
WITH {STAGING_CTES},
lines AS (
    SELECT *, coalesce(categoria, 'unknown') AS kind, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS period
    FROM delivered JOIN items USING (order_id) LEFT JOIN raw_products USING (product_id))
SELECT ['category_month', 'category', 'month', 'total'][grouping(kind, period) + 1] AS level,
       coalesce(kind, 'all') AS category, coalesce(period, 'all') AS order_month,
       coalesce(sum(quantity), 0)::BIGINT AS units, {money_total_sql("subtotal")} AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM lines GROUP BY CUBE (kind, period) HAVING count(*) > 0
"""

PRODUCT_PERFORMANCE = f"""
WITH {STAGING_CTES},
lines AS (FROM placed JOIN items USING (order_id)),
repeaters AS (
    SELECT product_id, customer_id FROM lines WHERE is_completed GROUP BY ALL HAVING count(DISTINCT order_id) > 1)
SELECT product_id, categoria AS category, count(order_id) AS line_count,
       count(*) FILTER (status = 'cancelado') / nullif(line_count, 0) AS cancelled_share,
       count(*) FILTER (status = 'devolvido') / nullif(line_count, 0) AS returned_share,
       coalesce(sum(quantity) FILTER (is_completed), 0)::BIGINT AS units,
       {money_total_sql("if(is_completed, subtotal, 0)")} AS revenue,
       count(DISTINCT lines.customer_id) FILTER (is_completed) AS buyers,
       count(DISTINCT repeaters.customer_id) AS repeat_buyers
FROM raw_products LEFT JOIN lines USING (product_id) LEFT JOIN repeaters USING (product_id, customer_id)
GROUP BY product_id, categoria
"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {STAGING_CTES},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM delivered JOIN items USING (order_id)
          WHERE product_id IS NOT NULL)),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING pair_baskets >= 5)
SELECT *, pair_baskets / baskets_a AS confidence_a_to_b, pair_baskets / baskets_b AS confidence_b_to_a,
       pair_baskets * (SELECT count(DISTINCT order_id) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
"""

# Scores for every eligible (buyer, product) pair, before top-k filtering.
SCORED_OFFERS = f"""
WITH {STAGING_CTES},
purchases AS (
    SELECT customer_id, product_id, coalesce(lower(trim(categoria)), '') AS category,
           min(order_date) < '2025-12-01' AS known
    FROM delivered JOIN items USING (order_id) JOIN accounts USING (customer_id) JOIN raw_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL),
known AS (FROM purchases WHERE known),
sold AS (SELECT product_id, category, count(*) AS sales FROM known GROUP BY ALL),
products AS (SELECT *, sum(sales) OVER (PARTITION BY category) AS in_category, sum(sales) OVER () AS in_all FROM sold)
SELECT customer_id, product_id, sales, known_products, known IS NOT NULL AS is_hit,
       sales * (coalesce(own, 0) / in_category + 10 / in_all) / (known_products + 10) AS score
FROM (SELECT customer_id, count(*) AS known_products FROM known GROUP BY ALL) CROSS JOIN products
LEFT JOIN (SELECT customer_id, category, count(*) AS own FROM known GROUP BY ALL) USING (customer_id, category)
LEFT JOIN (SELECT customer_id, product_id, known FROM purchases) USING (customer_id, product_id)
WHERE known IS NOT TRUE
"""

PRODUCT_RECOMMENDATIONS = f"""
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS product_rank,
       product_id, score, known_products, is_hit
FROM ({SCORED_OFFERS}) QUALIFY product_rank <= 10
"""
