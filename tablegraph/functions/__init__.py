"""Column expressions shared by every operator."""

from tablegraph.functions.expressions import (
    csv_fields,
    join_fields,
    map_put,
    parse_id,
    parse_number,
    quote_count,
    release_month,
    text_cell,
    unquote,
)

__all__ = [
    "csv_fields",
    "join_fields",
    "map_put",
    "parse_id",
    "parse_number",
    "quote_count",
    "release_month",
    "text_cell",
    "unquote",
]
