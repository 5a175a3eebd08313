"""Read semicolon-delimited CSV files with a known schema: the registry download and this package's exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from balancete.functions.dates import parse_date
from balancete.functions.evaluation import require_parsed
from balancete.functions.text import header_key_from_str
from balancete.schemas import RAW_REGISTRY_COLUMNS, TEXT
from balancete.sinks.csv_files import DIALECT


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**DIALECT, multiLine=True, mode="FAILFAST")


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == TEXT:
        return raw_value
    parsed_value = (
        parse_date(raw_value)
        if field.dataType == DateType()
        else raw_value.try_cast(field.dataType)
    )
    return require_parsed(parsed_value, raw_value, field.name).alias(field.name)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str | None = None
) -> DataFrame:
    """Read CSV columns by position, skipping the header. A malformed record or value fails the job.

    Fields are read as strings and cast afterwards, because Spark's decimal parser reads `1,5` as 15.
    Line endings are auto-detected unless `line_sep` is given, which preserves those inside quoted fields.
    """
    string_schema = StructType([StructField(name, TEXT) for name in schema.names])
    raw_df = _csv_reader(spark).csv(path, string_schema, lineSep=line_sep)
    return raw_df.select(*map(_cast_field, schema))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry download's 20 string columns, matched by normalized header name in any order."""
    return select_by_header(
        _csv_reader(spark).csv(path, enforceSchema=False), RAW_REGISTRY_COLUMNS
    )


def select_by_header(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select only the named columns, ignoring case, underscores and surrounding spaces in the header."""
    header_keys = [header_key_from_str(column) for column in df.columns]
    missing_or_ambiguous = [
        name
        for name in column_names
        if header_keys.count(header_key_from_str(name)) != 1
    ]
    if missing_or_ambiguous:
        raise ValueError(
            f"The header must name each of these columns exactly once: {', '.join(missing_or_ambiguous)}"
        )
    return df.toDF(*header_keys).select(
        *(F.col(header_key_from_str(name)).alias(name) for name in column_names)
    )
