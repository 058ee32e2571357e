"""Test data builders, a brute-force reference model of the warehouse, and comparison helpers."""
