"""Rating, forecasting and anomaly detection models trained on the match table."""
