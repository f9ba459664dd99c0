"""Test data builders, brute-force reference implementations and comparison helpers."""
