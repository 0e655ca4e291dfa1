"""Business constants and default job parameters."""

from datetime import datetime

# Jobs use an explicit as-of time instead of the system clock, so reruns are reproducible.
# The CLI resolves `--as-of now` to a fixed timestamp.
DEFAULT_AS_OF = datetime(2026, 1, 1)
# Default as-of time for jobs that run after the change feeds have been applied.
DEFAULT_REFRESH_AS_OF = datetime(2026, 1, 15)

# Order status values from the source system.
COMPLETED = "entregue"
CANCELLED = "cancelado"
OPEN = "processando"
RETURNED = "devolvido"
STATUSES = (COMPLETED, CANCELLED, OPEN, RETURNED)
# Maps each order count column in features and reports to the status it counts.
STATUS_COUNTS = {
    "completed_orders": COMPLETED,
    "cancelled_orders": CANCELLED,
    "returned_orders": RETURNED,
}

# A customer is churned after more than CHURN_DAYS without an order, and inactive after more than INACTIVE_DAYS.
CHURN_DAYS = 30
INACTIVE_DAYS = 90
# Sentinel recency for customers without a dated order.
NEVER_ORDERED_DAYS = 999

SEED = 42
TEST_PERCENT = 20
