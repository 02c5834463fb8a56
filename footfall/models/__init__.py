"""Prediction and clustering models.

Each predictive job trains on data up to a cutoff date and returns its predictions alongside the
actual outcomes, so every run can be evaluated.
"""
