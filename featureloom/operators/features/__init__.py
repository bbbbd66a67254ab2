"""Encoders, scalers and vector transforms for tabular data."""
