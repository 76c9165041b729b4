"""Models fitted on the stored history: forecasting, clustering, anomalies and imputation."""
