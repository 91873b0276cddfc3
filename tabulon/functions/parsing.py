"""Text-to-value column expressions.

They are built only from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional decimal point
# ("2646." and ".5" included). No exponent, no NaN or Infinity words. ``\\z`` is
# the very end of the text; ``$`` would also match before a last line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_trailing_cr(c: str | Column) -> Column:
    """Drops one carriage return at the end of a line written with CRLF."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def decimal_number(c: str | Column) -> Column:
    """Reads text as a decimal number, allowing surrounding spaces.

    Gives NULL for NULL, empty or non-numeric text instead of failing, so that
    the result can be filtered or averaged under ANSI mode.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Splits on every occurrence of ``sep``, keeping empty trailing fields."""
    return F.split(_col(c), re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """The zero-based field ``index`` of a split line, NULL when it is missing."""
    return F.get(parts, index)
