"""Retail customer analytics on Spark: staging, RFM segmentation, churn prediction and reporting."""

__version__ = "0.1.0"
