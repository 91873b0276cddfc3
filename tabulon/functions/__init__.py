"""Column expressions shared by the operators; all run inside the JVM."""

from tabulon.functions.parsing import (
    DECIMAL_PATTERN,
    decimal_number,
    field,
    split_fields,
    without_trailing_cr,
)
from tabulon.functions.fence import computed_once
from tabulon.functions.hashing import unit_interval_hash

__all__ = [
    "DECIMAL_PATTERN",
    "computed_once",
    "decimal_number",
    "field",
    "split_fields",
    "without_trailing_cr",
    "unit_interval_hash",
]
