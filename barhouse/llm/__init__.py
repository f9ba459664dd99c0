"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns and read no others unless documented, so extra columns
never cause name collisions. Null text is treated as an empty string, and empty input produces an empty result.
"""
