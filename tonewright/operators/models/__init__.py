"""Classifier training, scoring, persistence and updates."""
