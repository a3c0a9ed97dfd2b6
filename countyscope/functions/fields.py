"""Column expressions that split delimited lines into fields and build keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyscope.functions.columns import as_col

# One CSV field: a double-quoted part with whatever follows its closing quote up
# to the next comma, a quoted part left open to the end of a truncated line, or
# plain text up to the next comma. The look-behind makes each field start at
# the line start or right after a separator, so leading empty fields count. The
# possessive quantifiers (++, *+) never go back, so a field of any length takes
# a loop instead of one nested call per character.
_CSV_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'


def split_trimmed_trailing(line, sep: str = ",") -> Column:
    """Split at every separator, quotes ignored, trailing empty fields dropped.

    This is how a line-oriented mapper splits text: ``'a,b,,'`` gives two
    fields, so a blank last value makes a five-column line a short one.
    """
    return F.split(F.rtrim(as_col(line), F.lit(sep)), sep)


def split_keep_empty(line, sep: str = ",") -> Column:
    """Split at every separator, quotes ignored, every empty field kept."""
    return F.split(as_col(line), sep, -1)


# Reader options for one CSV record per string: double-quote quoting with a
# doubled quote standing for one, padding kept, short records padded with NULL
# and extra fields dropped.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "unescapedQuoteHandling": "STOP_AT_DELIMITER",
}


def parse_csv_line(line, schema: str) -> Column:
    """Parse a CSV line into a struct with the given DDL schema, using Spark's CSV parser.

    An empty field is NULL; no type is inferred beyond the schema given.
    """
    return F.from_csv(as_col(line), schema, CSV_LINE_OPTIONS)


def csv_raw_fields(line) -> Column:
    """Split a CSV line at commas outside double quotes; quotes are kept."""
    return F.regexp_extract_all(as_col(line), F.lit(_CSV_FIELD), 1)


def csv_field_count(line) -> Column:
    """Number of fields of a CSV line, counting only commas outside quotes.

    A line without a double quote has one field more than it has commas; only
    lines holding a quote go through the quote-aware split.
    """
    line = as_col(line)
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return F.when(F.instr(line, '"') > 0, F.size(csv_raw_fields(line))).otherwise(commas + 1)


def unquote(raw) -> Column:
    """Remove a field's enclosing quotes and turn doubled quotes into one; '' is NULL."""
    raw = as_col(raw)
    inner = F.replace(F.regexp_replace(raw, r'^"|"$', ""), F.lit('""'), F.lit('"'))
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(value != "", value)


def field_at(fields, i: int) -> Column:
    """Zero-based element of a field array; NULL past the end."""
    return F.get(as_col(fields), i)


def compose_key(*parts, sep: str = ":") -> Column:
    """Join key parts with a separator, e.g. ``State:Variable_Code``."""
    return F.concat_ws(sep, *[as_col(p) for p in parts])


def key_part(key, sep: str, n: int) -> Column:
    """The n-th (1-based) part of a key split at its *first* separator (n is 1 or 2)."""
    key = as_col(key)
    pos = F.instr(key, sep)
    if n == 1:
        return F.when(pos > 0, F.substring(key, F.lit(1), pos - 1))
    return F.when(pos > 0, F.substring(key, pos + len(sep), F.length(key)))
