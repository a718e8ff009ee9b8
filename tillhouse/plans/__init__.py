"""Shared execution patterns for skew handling and fault tolerance on large datasets."""
