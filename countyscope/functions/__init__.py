"""Column expressions: key trimming, number parsing and field splitting."""

from countyscope.functions.fields import (
    compose_key,
    csv_field_count,
    csv_raw_fields,
    field_at,
    key_part,
    parse_csv_line,
    split_keep_empty,
    split_trimmed_trailing,
    unquote,
)
from countyscope.functions.text import (
    decimal_as_double,
    decimal_as_float,
    is_decimal,
    strict_int,
    strict_long,
    trim_control,
    trim_spaces,
)

__all__ = [
    "compose_key",
    "csv_field_count",
    "csv_raw_fields",
    "decimal_as_double",
    "decimal_as_float",
    "field_at",
    "is_decimal",
    "key_part",
    "parse_csv_line",
    "split_keep_empty",
    "split_trimmed_trailing",
    "strict_int",
    "strict_long",
    "trim_control",
    "trim_spaces",
    "unquote",
]
