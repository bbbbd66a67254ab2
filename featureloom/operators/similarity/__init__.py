"""Similarity joins and nearest-neighbour search over points and sets.

A join takes two tables with the same ``key`` and value column; the key must be unique in each. It
returns ``id_a``, ``id_b`` and the exact ``distance``. A nearest-neighbour search between two tables
also returns a 1-based ``neighbor_rank``, ordered by ascending distance and then by ``id_a``.
"""
