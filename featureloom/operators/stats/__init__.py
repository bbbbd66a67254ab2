"""Moments, ranks, correlations and tests of independence."""
