"""Column expressions: count parsing, basis points, station keys and CSV records."""

from tally.functions.counts import basis_points, exact_ratio, parse_count, percent_text, trim_space
from tally.functions.keys import key_concat, key_split
from tally.functions.records import (
    decode_columns,
    decode_record,
    encode_field,
    encode_record,
    field_count,
    header_text,
)

__all__ = [
    "basis_points", "exact_ratio", "parse_count", "percent_text", "trim_space",
    "key_concat", "key_split",
    "decode_columns", "decode_record", "encode_field", "encode_record", "field_count", "header_text",
]
