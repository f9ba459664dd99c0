"""String expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(text: str) -> str:
    """Escape and quote arbitrary ``text`` as a SQL string literal."""
    escaped = re.sub(
        r"[^A-Za-z0-9 ,./:=_-]", lambda match: f"\\U{ord(match[0]):08X}", text
    )
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(map(quoted, values))


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Check whether the column equals one of ``values``. Faster to build than ``isin`` for long lists."""
    literals = quoted_list(values)
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def trim_sql(column: str) -> str:
    """Return ``trimmed`` as a SQL fragment for use in larger expressions."""
    return f"btrim({column}, {quoted(WHITE_SPACE)})"


def trimmed(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and U+3000."""
    return F.expr(trim_sql(column))


def source_id(path: str) -> Column:
    """Sanitize a path to ASCII letters, digits, dots, dashes and single inner underscores.

    Paths that differ only in other characters map to the same ID.
    """
    return F.expr(f"btrim(regexp_replace({path}, '[^A-Za-z0-9.-]+', '_'), '_')")


def unique_source_id(path: str) -> Column:
    """Build an ID short enough for a folder name from a readable ``source_id`` suffix and a hash of the full path."""
    return F.concat(
        F.right(source_id(path), F.lit(120)),
        F.expr(f"'-' || left(sha2({path}, 256), 16)"),
    )
