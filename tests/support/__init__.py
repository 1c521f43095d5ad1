"""Synthetic test data, Python reference implementations and result comparison helpers."""
