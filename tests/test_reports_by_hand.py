"""Tests that check reports against hand-computed results, covering nulls, ties, duplicates and boundary values.

All email addresses are fictitious. The as-of time is 2026-01-01.
"""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from math import log

import pytest

from tests.shops import change, customer, deletion, item, money, order, write_shop
from tillwise.config import CANCELLED, RETURNED
from tillwise.jobs import JOBS


def parse_2025_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(f"2025-{text}")


SEP, OCT, NOV, DEC = (date(2025, month, 1) for month in (9, 10, 11, 12))

# Customer       1    2    3    4     6
# recency       31   92  122    1  null
# frequency      3    1    1    1     1
# monetary      70   70 null    5    10
# scores r, f  2,5  3,1  4,2  1,3   5,4
SHOP = {
    "raw_customers": [
        customer(1, "ana@example.com"),
        customer(2, " Ana@Example.com ", " sp "),
        customer(3, "none", None, parse_2025_timestamp("06-01")),
        customer(4, None, "RJ"),
        customer(5, "none", signup=None),
        customer(6, "ANA@example.com", "RJ", None),
        customer(7, "bo@example.com", signup=parse_2025_timestamp("11-02")),
    ],
    "raw_customer_changes": [
        change(2, parse_2025_timestamp("12-01"), customer(1, state="mg")),
        change(1, parse_2025_timestamp("12-01"), customer(1, state="BA")),
        deletion(3, parse_2025_timestamp("12-30"), customer(4)),
    ],
    "raw_products": [
        (1, "Mug", "Casa", money(10)),
        (2, "Hat", "Moda", money(0)),
        (3, None, None, None),
        (4, "Unsold", "Casa", money(-1)),
    ],
    "raw_orders": [
        order(1, 1, parse_2025_timestamp("10-01"), total=30),
        *[order(2, 1, parse_2025_timestamp("12-01"), total=20)] * 2,
        order(3, 2, parse_2025_timestamp("09-30 12:00"), total=70),
        order(4, 2, parse_2025_timestamp("10-03"), CANCELLED, 0),
        order(5, 3, parse_2025_timestamp("09-01"), total=None),
        order(5, 3, parse_2025_timestamp("09-01"), RETURNED, None),
        order(6, 4, parse_2025_timestamp("12-31"), total=5),
        order(7, 6, None),
        order(8, 7, parse_2025_timestamp("12-02"), None, 6),
        order(None, 9, parse_2025_timestamp("10-02 23:59"), total=-4),
    ],
    "raw_order_items": [
        item(1, 1, 1, 2, 20),
        item(2, 1, 2, 1, 10),
        item(3, 2, 1, 1, "19.99"),
        item(4, 3, 2, None, 35),
        item(5, 3, 1, 1, 35),
        item(6, 5, 3, 1, None),
        item(7, 6, 8, 1, 5),
        item(None, 77, 8, 1, 3),
    ],
}

# Days since last order as of December 1: 31, 31, 30, 1 and 91. Customers 1 and 4 order within the next 30 days.
ORDER_DAYS = {
    1: ["10-31", "12-01"],
    2: ["10-31", "12-31"],
    3: ["11-01", None],
    4: ["11-30", "12-30"],
    5: ["09-01"],
}
BASELINES = {
    "churn_baseline_roc": [
        (91, 1, 0, 1 / 3, 0, 0.75),
        (31, 2, 1, 2 / 3, 0.5, 0.75),
        (30, 3, 1, 1, 0.5, 0.75),
        (1, 3, 2, 1, 1, 0.75),
    ],
    "churn_baseline_report": [
        ("1", 3, 2 / 3, 2 / 3, 2 / 3, 0.6),
        ("0", 2, 0.5, 0.5, 0.5, 0.6),
        ("macro avg", 5, 7 / 12, 7 / 12, 7 / 12, 0.6),
        ("weighted avg", 5, 0.6, 0.6, 0.6, 0.6),
    ],
    "churn_baseline_gains": [
        (1, 1, 1, 91, 91, 1, 5 / 3, 1 / 3),
        (2, 1, 0, 31, 31, 0, 0, 1 / 3),
        (3, 1, 1, 31, 31, 1, 5 / 3, 2 / 3),
        (4, 1, 1, 30, 30, 1, 5 / 3, 1),
        (5, 1, 0, 1, 1, 0, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("by_hand"), **SHOP)


def to_multiset(rows) -> Counter:
    def normalize(value):
        return round(float(value), 9) if isinstance(value, float | Decimal) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


@pytest.mark.parametrize("name", BASELINES)
def test_baseline_report_matches_expected_rows(spark, make_shop, name):
    order_days = ORDER_DAYS | {6: [None], 7: ["10-01"]}
    orders = [
        order(1, customer_id, day and parse_2025_timestamp(day))
        for customer_id in order_days
        for day in order_days[customer_id]
    ]
    customers = [*map(customer, range(1, 7)), customer(7, email=None)]
    report_df = JOBS[name](spark, make_shop(raw_customers=customers, raw_orders=orders))
    assert to_multiset(report_df.collect()) == to_multiset(BASELINES[name])


def test_feature_drift_handles_tied_bin_edges_null_total_and_order_at_base_cutoff(
    spark, make_shop
):
    orders = [
        order(1, 1, parse_2025_timestamp("06-30")),
        order(2, 2, parse_2025_timestamp("06-29"), total=None),
        order(3, 2, parse_2025_timestamp("07-01")),
    ]
    drift_df = JOBS["churn_feature_drift"](
        spark, make_shop(raw_customers=[customer(1), customer(2)], raw_orders=orders)
    )
    recency_psi = 2 * log(15) / 7
    other_psi = log(5) / 7
    assert drift_df.count() == 30
    assert to_multiset(
        drift_df.where("base_customers + current_customers > 0").collect()
    ) == to_multiset(
        [
            ("days_since_last_order", 0, 1, 0, recency_psi),
            ("days_since_last_order", 5, 1, 0, recency_psi),
            ("days_since_last_order", 9, 0, 2, recency_psi),
            ("total_orders", 0, 2, 1, other_psi),
            ("total_orders", 9, 0, 1, other_psi),
            ("total_spent", 0, 1, 0, other_psi),
            ("total_spent", 5, 1, 2, other_psi),
        ]
    )
