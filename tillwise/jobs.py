"""Registry of all jobs exposed by the CLI, grouped by subject."""

from tillwise.plans.admin.database import check_database, reset_database
from tillwise.plans.admin.demo import load_demo_shop, synthetic_order_history
from tillwise.plans.admin.erasure import erase_deleted_customers
from tillwise.plans.admin.full_run import analytics_full_run, run_against_database
from tillwise.plans.admin.lifecycle import (
    list_unused_folders,
    query_warehouse,
    raw_load_replace,
    register_in_catalog,
    reset_warehouse,
    warehouse_check,
)
from tillwise.plans.admin.order_files import order_export_ingest
from tillwise.plans.approx.sketches import (
    approx_active_customers,
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_rfm_scores,
)
from tillwise.plans.changes.history import (
    customer_history,
    revenue_by_state_at_order_time,
)
from tillwise.plans.changes.marts import (
    churn_features_incremental,
    rfm_incremental_refresh,
)
from tillwise.plans.changes.orders import orders_month_refresh, orders_upsert
from tillwise.plans.churn.baselines import (
    churn_baseline_gains,
    churn_baseline_report,
    churn_baseline_roc,
    churn_logistic_baseline,
)
from tillwise.plans.churn.features import (
    churn_features,
    customer_items,
    customer_orders,
)
from tillwise.plans.churn.forecast import (
    churn_band_calibration,
    churn_forward_model,
    churn_model_tuning,
    churn_reason_codes,
    churn_revenue_at_risk,
)
from tillwise.plans.churn.mart import (
    churn_feature_importance,
    churn_model_train,
    churn_score,
    churn_score_saved_model,
    mart_churn,
)
from tillwise.plans.churn.preparation import (
    churn_feature_drift,
    churn_feature_leakage,
    churn_features_standardized,
    churn_label_balance,
    churn_stratified_split,
)
from tillwise.plans.churn.snapshots import churn_training_snapshots
from tillwise.plans.customers.activity import (
    customer_lifecycle_monthly,
    inactive_customers,
    repurchase_survival_curve,
    rolling_active_customers,
)
from tillwise.plans.customers.cohorts import (
    cohort_retention,
    cohort_revenue_curve,
    customer_cohort_sample,
    signup_conversion,
)
from tillwise.plans.customers.modelling import customer_lifetime_model, rfm_clusters
from tillwise.plans.customers.value import revenue_concentration, winback_targets
from tillwise.plans.quality.accounts import dq_shared_emails
from tillwise.plans.quality.checks import (
    dq_duplicate_keys,
    dq_nonpositive_amounts,
    dq_orphan_references,
    raw_quality_suite,
)
from tillwise.plans.quality.orders import dq_order_total_mismatch, orders_quarantine
from tillwise.plans.rfm.history import rfm_monthly_snapshots, rfm_segment_migration
from tillwise.plans.rfm.mart import (
    mart_rfm,
    rfm_base,
    rfm_by_state,
    rfm_recent_first,
    rfm_segment_counts,
)
from tillwise.plans.rfm.reports import (
    rfm_score_boundaries,
    rfm_segment_summary,
    segment_churn_rates,
    segment_top_products,
)
from tillwise.plans.sales.baskets import product_pair_affinity
from tillwise.plans.sales.orders import fact_order_lines, monthly_order_summary
from tillwise.plans.sales.products import category_revenue_rollup, product_performance
from tillwise.plans.sales.recommendations import product_recommendations
from tillwise.plans.staging.views import (
    staging_layer_build,
    stg_customers,
    stg_order_items,
    stg_orders,
)
from tillwise.streaming.customers import stream_customers_upsert
from tillwise.streaming.features import (
    stream_churn_scores,
    stream_churn_scoring,
    stream_customer_items,
)
from tillwise.streaming.orders import (
    stream_daily_revenue,
    stream_rfm_base,
    stream_stg_orders,
)
from tillwise.streaming.spells import stream_churn_episodes

JOBS_BY_SUBJECT = {
    "Warehouse": (
        load_demo_shop,
        synthetic_order_history,
        reset_warehouse,
        raw_load_replace,
        warehouse_check,
        order_export_ingest,
        analytics_full_run,
        run_against_database,
        check_database,
        reset_database,
        query_warehouse,
        register_in_catalog,
        erase_deleted_customers,
        list_unused_folders,
    ),
    "Staging": (
        stg_customers,
        stg_orders,
        stg_order_items,
        staging_layer_build,
    ),
    "Data quality": (
        raw_quality_suite,
        dq_duplicate_keys,
        dq_orphan_references,
        dq_nonpositive_amounts,
        orders_quarantine,
        dq_order_total_mismatch,
        dq_shared_emails,
    ),
    "Change feeds": (
        orders_upsert,
        orders_month_refresh,
        customer_history,
        revenue_by_state_at_order_time,
        rfm_incremental_refresh,
        churn_features_incremental,
    ),
    "RFM": (
        mart_rfm,
        rfm_base,
        rfm_segment_counts,
        rfm_recent_first,
        rfm_by_state,
        rfm_monthly_snapshots,
        rfm_segment_migration,
        rfm_segment_summary,
        rfm_score_boundaries,
        segment_top_products,
        segment_churn_rates,
    ),
    "Customers": (
        inactive_customers,
        customer_lifecycle_monthly,
        rolling_active_customers,
        repurchase_survival_curve,
        cohort_retention,
        cohort_revenue_curve,
        signup_conversion,
        customer_cohort_sample,
        revenue_concentration,
        winback_targets,
        rfm_clusters,
        customer_lifetime_model,
    ),
    "Sales": (
        fact_order_lines,
        monthly_order_summary,
        category_revenue_rollup,
        product_performance,
        product_pair_affinity,
        product_recommendations,
    ),
    "Churn": (
        churn_features,
        customer_orders,
        customer_items,
        churn_training_snapshots,
        churn_label_balance,
        churn_stratified_split,
        churn_features_standardized,
        churn_feature_leakage,
        churn_feature_drift,
        churn_model_train,
        mart_churn,
        churn_feature_importance,
        churn_score,
        churn_score_saved_model,
        churn_baseline_roc,
        churn_baseline_report,
        churn_baseline_gains,
        churn_logistic_baseline,
        churn_forward_model,
        churn_band_calibration,
        churn_model_tuning,
        churn_revenue_at_risk,
        churn_reason_codes,
    ),
    "Sketches": (
        approx_rfm_scores,
        approx_active_customers,
        approx_order_value_quantiles,
        approx_heavy_hitters,
    ),
    "Streams": (
        stream_stg_orders,
        stream_rfm_base,
        stream_daily_revenue,
        stream_churn_episodes,
        stream_customers_upsert,
        stream_customer_items,
        stream_churn_scores,
        stream_churn_scoring,
    ),
}

# Jobs that publish nothing and only use the warehouse to load saved models.
MODEL_CONSUMER_JOBS = (
    churn_feature_importance,
    churn_band_calibration,
    churn_revenue_at_risk,
    churn_reason_codes,
)

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
