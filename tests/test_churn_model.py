"""Tests for the churn classifier's train/test split and feature scaling."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests.compare import run_sql
from tillwise.plans.churn.features import FEATURES
from tillwise.plans.churn.preparation import (
    FEATURE_SCALES,
    churn_features_standardized,
    churn_stratified_split,
)
from tillwise.plans.churn.sql import CHURN_FEATURES
from tillwise.plans.rfm.sql import SEGMENT_CHURN_RATES
from tillwise.sources.warehouse import Warehouse

pytestmark = pytest.mark.slow
LABELS_SQL = f"SELECT customer_id, is_churned FROM ({CHURN_FEATURES})"


def test_scaler_is_fit_on_training_split_only(spark, medium_shop, warehouse_dir):
    scaled = churn_features_standardized(
        spark, medium_shop, warehouse_dir=warehouse_dir
    ).toArrow()
    scaled = scaled.sort_by("customer_id").to_pandas()
    raw = (
        run_sql(CHURN_FEATURES, medium_shop)
        .sort_by("customer_id")
        .to_pandas()[list(FEATURES)]
        .fillna(0)
    )
    training = raw[scaled.is_train]
    assert np.allclose(
        scaled[list(FEATURES)], (raw - training.mean()) / training.std(ddof=0)
    )

    saved_means_df = (
        Warehouse(spark, warehouse_dir).read(FEATURE_SCALES).select("feature", "mean")
    )
    assert dict(saved_means_df.collect()) == pytest.approx(training.mean().to_dict())
    split = (
        churn_stratified_split(spark, medium_shop)
        .toArrow()
        .sort_by("customer_id")
        .to_pandas()
    )
    assert ((split.split == "train") == scaled.is_train).all()
