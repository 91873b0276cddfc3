"""Sources: landed line tables, raw files, JSON text and declared schemas."""

from tabulon.sources.files import scan_csv_header, scan_json_lines, scan_text_lines
from tabulon.sources.json_records import Parsed, parse_json_objects, parse_json_strings
from tabulon.sources.landed import (
    LINE_KEY,
    LINE_SCHEMA,
    clean_lines,
    distinct_lines,
    drop_file_headers,
    drop_header_lines,
    drop_lines_containing,
    read_table,
)
from tabulon.sources.schema import apply_schema

__all__ = [
    "LINE_KEY",
    "LINE_SCHEMA",
    "Parsed",
    "apply_schema",
    "clean_lines",
    "distinct_lines",
    "drop_file_headers",
    "drop_header_lines",
    "drop_lines_containing",
    "parse_json_objects",
    "parse_json_strings",
    "read_table",
    "scan_csv_header",
    "scan_json_lines",
    "scan_text_lines",
]
