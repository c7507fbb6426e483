"""Estimates with error bounds for metrics that are expensive or impossible to compute exactly."""
