"""Schemas of the indicator data and loading of its stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# The five columns of an indicator CSV file, all read as text so that codes
# such as FIPS keep their leading zeros and no value is guessed at.
INDICATOR_COLUMNS = ["FIPS", "State", "County", "Variable_Code", "Value"]
INDICATOR_SCHEMA = StructType([StructField(name, StringType(), True) for name in INDICATOR_COLUMNS])
INDICATOR_DDL = ", ".join(f"{name} STRING" for name in INDICATOR_COLUMNS)

# The header line every indicator or supplemental CSV file starts with.
HEADER_LINE = ",".join(INDICATOR_COLUMNS)

# Raw lines of delivered files: where each line came from and when its file landed.
LINES_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

# Lines of result folders written by earlier steps.
RESULT_LINES_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

COUNTY_VALUES = "county_values"
SUPPLEMENT_VALUES = "supplement_values"
COUNTY_VALUE_LINES = "county_value_lines"
SUPPLEMENT_LINES = "supplement_lines"
RESULT_LINES = "result_lines"

TABLE_NAMES = [COUNTY_VALUES, SUPPLEMENT_VALUES, COUNTY_VALUE_LINES, SUPPLEMENT_LINES, RESULT_LINES]


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names=TABLE_NAMES) -> None:
    """Expose stored tables as session views under their own names, for SQL."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a table as a session view and query it with Spark SQL.

    Column names holding spaces are written in back quotes, e.g.
    ``SELECT `Grocery Stores per 1000 people in 2011` FROM grocery_stores``.
    The view is only a name: Catalyst inlines it, so filters and column
    pruning still reach the underlying scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
