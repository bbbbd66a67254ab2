"""Skew-resistant building blocks for distributed query plans."""
