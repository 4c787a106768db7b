"""Staging models and the four standard reports."""
