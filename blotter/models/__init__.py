"""Models trained on historical reports: label prediction, forecasting, zone clustering and anomaly scoring."""
