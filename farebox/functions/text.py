"""Text helpers: French sort order, full names and character lengths.

Comparisons between values are exact everywhere (case, accents and spaces
count); only *sorting* of report output uses French collation, where accents
are secondary to letters and case is tertiary (``Alma, avron, École,
Etoile, Zola``), with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRENCH = "fr"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def french(c: str | Column) -> Column:
    """Ascending French-collation sort key, NULLs last."""
    return F.collate(col_of(c), FRENCH).asc_nulls_last()


def byte_order(c: str | Column) -> Column:
    """Ascending code-point (UTF-8 byte) order, NULLs last."""
    return col_of(c).asc_nulls_last()


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last`` where a NULL part reads as empty text."""
    return F.concat(F.coalesce(col_of(first), F.lit("")), F.lit(" "), F.coalesce(col_of(last), F.lit("")))


def longer_than(c: str | Column, n: int) -> Column:
    """True when the text has more than ``n`` characters (not bytes); NULL stays NULL."""
    return F.char_length(col_of(c)) > F.lit(n)
