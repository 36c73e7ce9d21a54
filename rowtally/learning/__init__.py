"""Thresholds, weights, classifiers and rules learned from pairs of rows."""
