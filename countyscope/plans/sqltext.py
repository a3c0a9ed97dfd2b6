"""DuckDB SQL fragments used by the reference SQL that tests compare queries with.

They restate the column rules of ``countyscope.functions`` in DuckDB's
dialect, so each query's reference SQL reads like the rule it checks.
"""

from countyscope.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN


def decimal_sql(col: str, sql_type: str = "DOUBLE") -> str:
    """``col`` read as ``sql_type`` when it is a decimal number once surrounding white space is removed."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*{DECIMAL_PATTERN}\\s*') "
        f"THEN CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS {sql_type}) END"
    )


def strict_int_sql(col: str, sql_type: str = "INTEGER") -> str:
    """``col`` as an integer of ``sql_type`` when written as sign and digits only and inside its range."""
    return f"CASE WHEN regexp_full_match({col}, '{INTEGER_PATTERN}') THEN TRY_CAST({col} AS {sql_type}) END"


def trim_control_sql(col: str) -> str:
    """``col`` without leading and trailing characters up to U+0020."""
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def trim_spaces_sql(col: str) -> str:
    """``col`` without leading and trailing U+0020 spaces."""
    return f"trim({col}, ' ')"
