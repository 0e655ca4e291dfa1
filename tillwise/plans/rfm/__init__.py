"""Customer segmentation by recency, frequency and monetary value (RFM), and the reports built on it."""
