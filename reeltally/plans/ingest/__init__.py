"""Ingestion of raw sheet responses into cleaned orders and targets."""
