"""Churn jobs: the feature table, the classifier and its mart, forecasts and model diagnostics."""
