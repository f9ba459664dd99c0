"""Column expressions for symbols, numbers, times and bars.

Each function takes a column name (or any SQL expression) and returns a ``Column`` that uses only built-in
functions. Invalid input yields null instead of raising, and results do not depend on the session time zone.
"""
