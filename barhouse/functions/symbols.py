"""Expressions for stock symbols such as ``600000.SH``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.functions.text import WHITE_SPACE, quoted, quoted_list, trim_sql

# Three-digit A-share code prefixes for the Shanghai, Shenzhen and Beijing exchanges.
A_SHARE_PREFIXES = {
    "SH": ("600", "601", "603", "605", "688", "689"),
    "SZ": ("000", "001", "002", "003", "300", "301"),
    "BJ": ("430", "440", *map(str, range(830, 840)), *map(str, range(870, 889)), "920"),
}

# The ISO 10383 code of each exchange, which some vendors use as the suffix.
MARKET_CODES = {"SH": "XSHG", "SZ": "XSHE", "BJ": "BJSE"}

_BEFORE_EXCHANGE_PATTERN = r"(?U)^[^.]*+\.\s*+"
_CODE_PATTERN = "[0-9]{6,}"


def _has_standard_suffix_sql(symbol: str) -> str:
    # Fast path: nearly all symbols pass this check, which is several times cheaper than a regex.
    return f"substr({symbol}, instr({symbol}, '.')) IN ({quoted_list(f'.{exchange}' for exchange in MARKET_CODES)})"


def has_exchange(symbol: str) -> Column:
    """Check whether ``exchange_of`` finds an exchange. Returns null for a null symbol."""
    return F.expr(
        f"{_has_standard_suffix_sql(symbol)} OR {symbol} RLIKE {quoted(_BEFORE_EXCHANGE_PATTERN + '[^.]')}"
    )


def exchange_of(symbol: str) -> Column:
    """Extract the exchange (second dot-separated segment), trimmed with case preserved; null if missing or empty."""
    pattern = quoted(_BEFORE_EXCHANGE_PATTERN + r"([^.]*[^.\s])")
    extract_sql = f"nullif(regexp_extract({symbol}, {pattern}), '')"
    return F.expr(
        f"IF({_has_standard_suffix_sql(symbol)}, right({symbol}, 2), {extract_sql})"
    )


def get_symbol_exchanges(symbols: list[str]) -> set[str]:
    """Return the distinct exchanges of the given symbols, using the same rule as ``exchange_of``."""
    return {
        symbol.split(".")[1].strip(WHITE_SPACE) for symbol in symbols if "." in symbol
    } - {""}


def _infer_exchange_sql(digits: str) -> str:
    when_clauses = " ".join(
        f"WHEN left({digits}, 3) IN ({quoted_list(prefixes)}) THEN '{exchange}'"
        for exchange, prefixes in A_SHARE_PREFIXES.items()
    )
    return f"CASE {when_clauses} END"


def is_a_share(code: str) -> Column:
    """Check whether a code has six or more digits, an A-share prefix and no conflicting exchange suffix."""
    strip_pattern = quoted(r"\.[^.]*+\z|[^0-9]")
    digits = f"regexp_replace({code}, {strip_pattern}, '')"
    suffix = trim_sql(f"substring_index({code}, '.', -1)")
    exchange = _infer_exchange_sql(digits)
    return F.expr(
        f"""(length({digits}) >= 6
             AND IF(contains({code}, '.'), lower({suffix}) = lower({exchange}), {exchange} IS NOT NULL)) IS TRUE"""
    )


def standard_symbol(symbol: str) -> Column:
    """Normalize ``sh600000``, ``600000.XSHG``, ``600000`` and similar to ``600000.SH``; null if unrecognized."""
    text = trim_sql(symbol)
    patterns_by_suffix = {
        f"'{exchange}'": rf"(?i)^(?:{_CODE_PATTERN}\.(?:{exchange}|{market_code})|{exchange}{_CODE_PATTERN})\z"
        for exchange, market_code in MARKET_CODES.items()
    }
    patterns_by_suffix[_infer_exchange_sql(text)] = rf"^{_CODE_PATTERN}\.?\z"
    when_clauses = " ".join(
        f"WHEN {text} RLIKE {quoted(pattern)} THEN {suffix}"
        for suffix, pattern in patterns_by_suffix.items()
    )
    return F.expr(
        f"concat(regexp_extract({symbol}, {quoted(_CODE_PATTERN)}, 0), '.', CASE {when_clauses} END)"
    )
