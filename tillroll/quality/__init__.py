"""Data quality: column tests, business rules, anomaly detection, freshness checks and the mart quality gate."""
