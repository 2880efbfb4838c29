"""Models trained on Spark: classification, forecasting, imputation, clustering and attribution."""
