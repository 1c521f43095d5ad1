"""Corpus filters: quality scoring, language identification, secret detection and URL filtering."""
