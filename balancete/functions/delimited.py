"""Parsing of semicolon- or tab-delimited text into records and fields.

Spark's CSV reader assumes one header for all files, replaces invalid UTF-8 bytes and cannot
split a file with multiline fields. Deliveries vary in all three respects, so they
are parsed with these expressions instead. Text without quotes uses a plain split, and no
pattern backtracks, so all run in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"((?:[^"]+|"")*+)"'
# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal character.
_QUOTE_TOKEN_PATTERN = rf'(?<![^;\n]){_QUOTED_FIELD_PATTERN}|(?<=[^;\n])"'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|{_QUOTE_TOKEN_PATTERN}|\r(?!\n))*+'
_LINE_END_PATTERN = r"\r?\n"


def _pattern_for_delimiter(pattern: str, is_tsv: Column) -> Column:
    return F.when(is_tsv, pattern.replace(";", "\t")).otherwise(pattern)


def ends_inside_quotes(text: Column, is_tsv: Column) -> Column:
    """Return whether the text ends in an unterminated quoted field. `is_tsv` selects the delimiter."""
    closed_quotes_pattern = _pattern_for_delimiter(
        rf'\A(?:[^"]+|{_QUOTE_TOKEN_PATTERN})*+\z', is_tsv
    )
    return text.contains('"') & ~F.regexp_like(text, closed_quotes_pattern)


def first_line_length(text: Column, is_tsv: Column) -> Column:
    """Return the length up to and including the first unquoted line break, or null if there is none."""
    return F.length(
        F.regexp_substr(
            text,
            _pattern_for_delimiter(rf"\A{_RECORD_PATTERN}{_LINE_END_PATTERN}", is_tsv),
        )
    )


def extract_first_record(text: Column, is_tsv: Column) -> Column:
    """Return the first record, skipping leading empty lines, or null if there is none."""
    prefix = F.regexp_substr(
        text,
        _pattern_for_delimiter(
            rf"\A(?:{_LINE_END_PATTERN})*+{_RECORD_PATTERN}", is_tsv
        ),
    )
    return F.get(split_records(prefix, is_tsv), 0)


def split_records(text: Column, is_tsv: Column) -> Column:
    """Split text into raw records, dropping empty lines."""
    quote_aware_records = F.regexp_extract_all(
        text,
        _pattern_for_delimiter(
            rf"\G({_RECORD_PATTERN})(?:{_LINE_END_PATTERN}|\z)", is_tsv
        ),
    )
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_remove(
        F.when(text.contains('"'), quote_aware_records).otherwise(lines), ""
    )


def split_fields(record: Column, is_tsv: Column) -> Column:
    """Split a record into unquoted field values."""
    delimiter = _pattern_for_delimiter(";", is_tsv)
    raw_fields = F.regexp_extract_all(
        F.concat(delimiter, record),
        _pattern_for_delimiter(f";((?:{_QUOTED_FIELD_PATTERN})?+[^;]*)", is_tsv),
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, delimiter)
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Any text after the closing quote is kept."""
    stripped = F.when(
        field.endswith('"'), F.substring(field, 2, F.length(field) - 2)
    ).otherwise(F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"))
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)
