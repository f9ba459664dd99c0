"""Analytical queries on current bars and ticks, which are unique by ``symbol`` and ``time``.

NaN and infinite values are treated as missing throughout. Windows over daily bars are partitioned by symbol
alone, since the calendar bounds the rows per symbol. Windows over minute bars are partitioned by symbol and
``trade_date``, a column included in bars from ``get_current_series`` or from the lake.
"""
