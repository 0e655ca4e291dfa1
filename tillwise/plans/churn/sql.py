"""DuckDB reference queries over the raw tables, for testing the churn jobs that do not need a model."""

from tillwise.plans.churn.features import FEATURES
from tillwise.plans.sales.sql import OUTCOME_COUNTS
from tillwise.plans.staging.sql import (
    AS_OF,
    STAGING_CTES,
    money_total_sql,
    whole_days_sql,
)

_FEATURE_LIST = ", ".join(FEATURES)
_ITEM_AGGREGATES = "coalesce(sum(quantity), 0)::BIGINT AS total_items, count(DISTINCT product_id) AS unique_products"


def _order_aggregates_sql(as_of: str) -> str:
    return f"""
    count(order_id) AS total_orders, {money_total_sql("order_total")}::DOUBLE AS total_spent,
    coalesce(avg(order_total), 0) AS avg_order_value,
    coalesce({whole_days_sql("max(order_date)", as_of)}, 999) AS days_since_last_order, {OUTCOME_COUNTS}
    """


def _snapshots(cutoffs: str) -> str:
    """Return CTEs ending in ``snapshots``, which holds the features and label per cutoff and customer."""
    return f"""
    {STAGING_CTES},
    cutoffs AS (SELECT unnest({cutoffs}) AS cutoff),
    known AS (FROM cutoffs JOIN placed ON order_date < cutoff),
    came_back AS (
        SELECT DISTINCT cutoff, customer_id, 0 AS stayed
        FROM cutoffs JOIN placed ON order_date >= cutoff AND order_date < cutoff + INTERVAL 30 DAY),
    snapshots AS (
        SELECT *, coalesce({whole_days_sql("signup_date", "cutoff")}, 0) AS customer_age_days,
               coalesce(stayed, 1) AS will_churn
        FROM (SELECT cutoff, customer_id, {_order_aggregates_sql("cutoff")} FROM known GROUP BY cutoff, customer_id)
        JOIN (SELECT cutoff, customer_id, {_ITEM_AGGREGATES} FROM known LEFT JOIN items USING (order_id) GROUP BY ALL)
             USING (cutoff, customer_id)
        JOIN accounts USING (customer_id) LEFT JOIN came_back USING (cutoff, customer_id))
    """


def _auc_sql(table: str, score: str, label: str, by: str = "0") -> str:
    """Return SQL that computes the AUC from average ranks using the Mann-Whitney U statistic."""
    return f"""
    SELECT {by} AS ranked, (sum(mid_rank * {label}) - sum({label}) * (sum({label}) + 1) / 2)
           / nullif(sum({label}) * sum(1 - {label}), 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY {score})
                    + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS mid_rank FROM {table})
    GROUP BY ranked
    """


_DECEMBER_SCORES_CTES = f"""
{_snapshots("[TIMESTAMP '2025-12-01']")},
scored AS (SELECT customer_id, days_since_last_order AS score, will_churn FROM snapshots)
"""


def features_sql(accounts: str, orders: str, as_of: str = AS_OF) -> str:
    """Return SQL that builds the feature table from the given staged accounts and orders."""
    account_orders = f"{accounts} LEFT JOIN {orders} USING (customer_id)"
    return f"""
    SELECT customer_id, {_FEATURE_LIST}, (days_since_last_order > 30)::INT AS is_churned
    FROM (SELECT customer_id, {whole_days_sql("signup_date", as_of)} AS customer_age_days, {_order_aggregates_sql(as_of)}
          FROM {account_orders} GROUP BY customer_id, signup_date)
    JOIN (SELECT customer_id, {_ITEM_AGGREGATES} FROM {account_orders} LEFT JOIN items USING (order_id) GROUP BY customer_id)
         USING (customer_id)
    """


CHURN_FEATURES = f"WITH {STAGING_CTES} {features_sql('accounts', 'placed')}"

CUSTOMER_ORDERS = f"WITH {STAGING_CTES} SELECT customer_id, {_order_aggregates_sql(AS_OF)} FROM placed GROUP BY customer_id"

CUSTOMER_ITEMS = f"""
WITH {STAGING_CTES}
SELECT customer_id, count(*) AS line_count, {_ITEM_AGGREGATES} FROM placed JOIN items USING (order_id) GROUP BY ALL
"""

CHURN_TRAINING_SNAPSHOTS = f"""
WITH {_snapshots("generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)")}
SELECT cutoff::DATE AS cutoff_date, customer_id, {_FEATURE_LIST}, will_churn FROM snapshots
"""

CHURN_LABEL_BALANCE = f"""
WITH {STAGING_CTES},
absences AS (
    SELECT customer_id, {whole_days_sql("max(order_date)")} AS absence
    FROM accounts LEFT JOIN placed USING (customer_id) GROUP BY customer_id)
SELECT churn_days, count(customer_id) AS customers,
       count(customer_id) FILTER (coalesce(absence, 999) > churn_days) AS churned,
       100 * churned / nullif(customers, 0) AS churned_pct, customers - count(absence) AS without_dated_order
FROM (VALUES (30), (90)) AS thresholds(churn_days) LEFT JOIN absences ON true GROUP BY churn_days
"""

CHURN_BASELINE_ROC = f"""
WITH {_DECEMBER_SCORES_CTES},
flagged AS (
    SELECT DISTINCT score AS threshold_days, (sum(will_churn) OVER (ORDER BY score DESC))::BIGINT AS true_positives,
           (sum(1 - will_churn) OVER (ORDER BY score DESC))::BIGINT AS false_positives
    FROM scored)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
       (SELECT auc FROM ({_auc_sql("scored", "score", "will_churn")})) AS auc
FROM flagged
"""

CHURN_BASELINE_REPORT = f"""
WITH {_DECEMBER_SCORES_CTES},
judged AS (SELECT will_churn AS actual, (score > 30)::INT AS predicted FROM scored),
classes AS (
    SELECT class::VARCHAR AS label, count(*) FILTER (actual = class) AS support,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (VALUES (0), (1)) AS labels(class) LEFT JOIN judged ON true GROUP BY class),
report AS (
    FROM classes
    UNION ALL SELECT 'macro avg', sum(support), avg(p), avg(r), avg(f1) FROM classes
    UNION ALL SELECT 'weighted avg', sum(support), sum(p * support) / greatest(sum(support), 1),
                     sum(r * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1)
              FROM classes)
SELECT label, support::BIGINT AS support, p AS "precision", r AS recall, f1,
       (SELECT coalesce(avg((actual = predicted)::INT), 0) FROM judged) AS accuracy
FROM report
"""

CHURN_BASELINE_GAINS = f"""
WITH {_DECEMBER_SCORES_CTES},
deciles AS (
    SELECT decile, count(*) AS customers, sum(will_churn)::BIGINT AS churners, min(score) AS min_score,
           max(score) AS max_score, avg(will_churn) AS churn_rate
    FROM (SELECT *, (ntile(10) OVER (ORDER BY score DESC, customer_id))::INT AS decile FROM scored) GROUP BY decile)
SELECT *, churn_rate / (SELECT nullif(avg(will_churn), 0) FROM scored) AS lift,
       sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS cumulative_capture
FROM deciles
"""

CHURN_FEATURE_LEAKAGE = f"""
WITH readings AS (
    SELECT is_churned, unnest({list(FEATURES)}) AS feature, coalesce(unnest([{_FEATURE_LIST}]::DOUBLE[]), 0) AS reading
    FROM ({CHURN_FEATURES})),
areas AS ({_auc_sql("readings", "round(reading, 6)", "is_churned", by="feature")})
SELECT feature, avg(reading) FILTER (is_churned = 1) AS mean_churned,
       avg(reading) FILTER (is_churned = 0) AS mean_retained, auc,
       coalesce(auc >= 0.99 OR auc <= 0.01, false) AS is_leaky
FROM readings JOIN areas ON feature = ranked GROUP BY feature, auc
"""

CHURN_FEATURE_DRIFT = f"""
WITH {_snapshots(f"[TIMESTAMP '2025-07-01', {AS_OF}]")},
readings AS (
    SELECT cutoff < {AS_OF} AS is_base, unnest(['days_since_last_order', 'total_orders', 'total_spent']) AS feature,
           unnest([days_since_last_order, total_orders, total_spent]::DOUBLE[]) AS reading
    FROM snapshots),
edges AS (
    SELECT feature, [ranked[(k * len(ranked) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(reading ORDER BY reading) AS ranked FROM readings WHERE is_base GROUP BY feature)),
binned AS (
    SELECT feature, is_base, len([edge FOR edge IN edges IF edge < reading]) AS bin
    FROM readings JOIN edges USING (feature)),
bins AS (
    SELECT feature, bin::INT AS bin, count(*) FILTER (is_base) AS base_customers,
           count(*) FILTER (NOT is_base) AS current_customers
    FROM (SELECT feature, unnest(range(10)) AS bin FROM edges) LEFT JOIN binned USING (feature, bin) GROUP BY ALL),
shares AS (
    SELECT *, (base_customers + 0.5)::DOUBLE / (sum(base_customers) OVER (PARTITION BY feature) + 5) AS was,
           (current_customers + 0.5)::DOUBLE / (sum(current_customers) OVER (PARTITION BY feature) + 5) AS now
    FROM bins)
SELECT * EXCLUDE (was, now), sum((now - was) * ln(now / was)) OVER (PARTITION BY feature) AS psi FROM shares
"""
