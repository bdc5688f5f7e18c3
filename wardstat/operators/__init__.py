"""Reusable table operators: aggregates, splits, scaling, windows, mining, metrics."""
