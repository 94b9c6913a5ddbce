"""Anomaly detection models, fitted and applied by Spark jobs that use numpy within tasks."""
