"""Column expressions for cleaning keys and reading numbers written as text.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so it runs inside whole-stage code generation on the executors.
None of them raises on dirty input: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyscope.functions.columns import as_col

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Special words such as NaN or Infinity,
# Java type suffixes ("1d") and thousands separators are not numbers here.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A strictly written integer: optional sign and digits, no padding.
INTEGER_PATTERN = r"[+-]?[0-9]+"

# The pattern over a whole text. "\z" is the very end; "$" would let a final line break through.
_WHOLE_INTEGER = "^" + INTEGER_PATTERN + r"\z"

# Every character from U+0000 to U+0020, the set a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and case stay."""
    return F.trim(as_col(c))


def trim_control(c) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, ...)."""
    return F.trim(as_col(c), F.lit(CONTROL_AND_SPACE))


# White space that may surround a number (the characters of a regex ``\s``).
WHITESPACE = " \t\n\x0b\f\r"

# The only characters a decimal number is written with.
NUMBER_CHARS = "0123456789+-.eE"


def _bare(c) -> Column:
    return F.trim(as_col(c), F.lit(WHITESPACE))


def is_decimal(c) -> Column:
    """True when the text, once surrounding white space is removed, is a decimal number.

    Equivalent to matching ``DECIMAL_PATTERN`` but without a regex: the text
    may hold only digits, signs, points and exponent letters, and the cast
    must accept it (which rejects misplaced signs, points or exponents).
    ``NaN``, ``Infinity``, ``1d`` or hex numbers hold other letters.
    """
    bare = _bare(c)
    only_number_chars = F.translate(bare, NUMBER_CHARS, "") == F.lit("")
    test = (F.length(bare) > 0) & only_number_chars & bare.try_cast("double").isNotNull()
    return F.when(as_col(c).isNotNull(), test)


def decimal_as_double(c) -> Column:
    """The text read as a double when it is a decimal number, else NULL."""
    return F.when(is_decimal(c), _bare(c).try_cast("double"))


def decimal_as_float(c) -> Column:
    """The text read as a float32 when it is a decimal number, else NULL.

    The string is parsed straight to float32, so the value is the float
    nearest to the written decimal, not a rounded double.
    """
    return F.when(is_decimal(c), _bare(c).try_cast("float"))


def strict_int(c) -> Column:
    """A signed 32-bit integer written with digits only, no padding; else NULL.

    ``' 7'``, ``'12.0'``, ``'1,234'`` and values outside the 32-bit range
    are all NULL.
    """
    c = as_col(c)
    return F.when(c.rlike(_WHOLE_INTEGER), c.try_cast("int"))


def strict_long(c) -> Column:
    """A signed 64-bit integer written with digits only, no padding; else NULL."""
    c = as_col(c)
    return F.when(c.rlike(_WHOLE_INTEGER), c.try_cast("bigint"))
