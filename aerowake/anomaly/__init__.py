"""Anomaly detection: distributed training and scoring with scalers and isolation forests."""
