"""Predictive models for forecasting, risk scoring, effect estimation and segmentation."""
