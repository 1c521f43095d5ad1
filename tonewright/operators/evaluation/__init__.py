"""Evaluation metrics for a single classifier or a log of runs."""
