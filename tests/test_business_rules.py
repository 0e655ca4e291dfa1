"""Tests for staging, segmentation and churn business rules against hand-computed results."""

from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from tests.shops import customer, days_ago, item, order
from tillwise.config import CANCELLED, RETURNED
from tillwise.functions.dates import days_before, moment, latest_mature_cutoff
from tillwise.functions.labels import risk_band, segment
from tillwise.plans.churn.features import churn_features
from tillwise.plans.churn.snapshots import churn_training_snapshots
from tillwise.session import create_small_dataframe


def test_days_before_truncates_partial_days_toward_zero(spark):
    as_of = datetime(2025, 3, 10, 1)
    days_by_hours = {2: 0, 23.99: 0, 24: 1, 30 * 24 + 23: 30, -12: 0, -60: -2}
    df = create_small_dataframe(
        spark,
        [(as_of - timedelta(hours=hours),) for hours in days_by_hours],
        "at timestamp_ntz",
    )
    assert [days for (days,) in df.select(days_before("at", as_of)).collect()] == list(
        days_by_hours.values()
    )


def test_rejects_timezone_aware_as_of_time():
    with pytest.raises(ValueError, match="time zone"):
        moment(datetime(2026, 1, 1, tzinfo=timezone.utc))


def test_latest_mature_cutoff_skips_february_for_thirty_day_horizon():
    assert latest_mature_cutoff(datetime(2026, 1, 1), 30) == datetime(2025, 12, 1)
    assert latest_mature_cutoff(datetime(2026, 3, 1), 30) == datetime(2026, 1, 1)


def test_every_score_pair_maps_to_expected_segment(spark):
    scores_by_segment = {
        "Campiao": "44 45 54 55",
        "Cliente Fiel": "33 34 35 43 53",
        "Cliente Recente": "41 42 51 52",
        "Em Risco": "13 14 15 23 24 25",
        "Perdido": "11 12 21 22",
        "Potencial": "31 32",
    }
    scores_df = create_small_dataframe(
        spark, product(range(1, 6), repeat=2), "r int, f int"
    )
    actual = {
        f"{r}{f}": name
        for r, f, name in scores_df.select("*", segment("r", "f")).collect()
    }
    assert actual == {
        pair: name
        for name, pairs in scores_by_segment.items()
        for pair in pairs.split()
    }


def test_risk_band_upper_bounds_are_inclusive(spark):
    low = "Baixo Risco"
    medium = "Medio Risco"
    high = "Alto Risco"
    bands = {
        0.0: None,
        1e-9: low,
        0.3: low,
        0.31: medium,
        0.6: medium,
        0.61: high,
        1.0: high,
    }
    df = create_small_dataframe(
        spark, [(probability,) for probability in bands], "p double"
    )
    assert dict(df.select("p", risk_band("p")).collect()) == bands


@pytest.fixture
def four_buyers(make_shop):
    return make_shop(
        raw_orders=[
            order(1, 1, days_ago(50), total=5),
            order(1, 1, days_ago(50), total=5),
            order(2, 2, days_ago(2.9), total=10),
            order(3, 3, None, total=None),
            order(4, 4, days_ago(2.1), total=-1),
            order(5, 4, days_ago(1), CANCELLED),
            order(6, 5, days_ago(1), RETURNED),
        ]
    )


def test_churn_features_count_all_statuses_and_fill_missing_values(spark, make_shop):
    data_dir = make_shop(
        raw_customers=[
            customer(1),
            customer(2),
            customer(3, signup=None),
            customer(4),
            customer(5, email=None),
        ],
        raw_orders=[
            order(1, 1, days_ago(30.99), CANCELLED, total=30),
            order(1, 1, days_ago(40), RETURNED, total=None),
            order(2, 2, days_ago(31)),
            order(3, 4, None),
            order(4, 5),
        ],
        raw_order_items=[
            item(1, 1, 7, quantity=2),
            item(2, 1, 7, quantity=None),
            item(3, 1, None, quantity=1),
        ],
    )
    assert sorted(churn_features(spark, data_dir).collect()) == [
        (1, 365, 2, 30.0, 30.0, 30, 1, 1, 0, 6, 1, 0),
        (2, 365, 1, 10.0, 10.0, 31, 0, 0, 1, 0, 0, 1),
        (3, None, 0, 0.0, 0.0, 999, 0, 0, 0, 0, 0, 1),
        (4, 365, 1, 10.0, 10.0, 999, 0, 0, 1, 0, 0, 1),
    ]
    assert (
        churn_features(spark, data_dir, churn_days=90).where("is_churned = 1").count()
        == 2
    )


def test_snapshot_uses_pre_cutoff_features_and_thirty_day_label_window(
    spark, make_shop
):
    cutoff = datetime(2025, 12, 1)
    data_dir = make_shop(
        raw_customers=[customer(1), customer(2), customer(3)],
        raw_orders=[
            order(1, 1, cutoff - timedelta(days=3)),
            order(2, 1, cutoff),
            order(3, 2, cutoff - timedelta(microseconds=1)),
            order(4, 2, cutoff + timedelta(days=30)),
            order(5, 3, cutoff),
        ],
        raw_order_items=[item(1, 1, 7), item(2, 2, 8)],
    )
    columns = [
        "cutoff_date",
        "customer_id",
        "total_orders",
        "days_since_last_order",
        "unique_products",
        "will_churn",
    ]
    assert sorted(
        churn_training_snapshots(spark, data_dir, months=1).select(*columns).collect()
    ) == [
        (date(2025, 12, 1), 1, 1, 3, 1, 0),
        (date(2025, 12, 1), 2, 1, 0, 0, 1),
    ]
