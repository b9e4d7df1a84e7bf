"""Fit decision trees with MLlib, store them as node tables, and use them for prediction."""
