"""Experiments that compare classifiers by quality and compute cost."""
