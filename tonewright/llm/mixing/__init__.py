"""Weighted source mixing using only built-in DataFrame functions."""
