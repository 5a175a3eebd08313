"""Matching and normalisation of descriptions, names and headers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches the phrase that identifies a claims account. Case-insensitive, and accepts any Unicode whitespace.
CLAIMS_PATTERN = r"(?iU)Despesas\s+com\s+Eventos\s*/\s*Sinistros"


def mentions_claims(description: Column, pattern: str = CLAIMS_PATTERN) -> Column:
    """Check whether a description contains the claims phrase. Never returns null."""
    return F.coalesce(description.rlike(pattern), F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def header_key(name: Column) -> Column:
    """Trim a header name, lowercase it and remove underscores: ` Reg_Ans ` becomes `regans`."""
    return F.replace(
        F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")), F.lit("_")
    )


def header_key_from_str(name: str) -> str:
    """Apply the `header_key` normalisation to a Python string."""
    return name.strip().lower().replace("_", "")


def unicode_normalize(text: Column, form: str) -> Column:
    """Convert text to a Unicode normal form. Spark has no built-in for this, so apply this UDF to distinct values."""

    @F.pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return normalize(text)


def fold(text: Column) -> Column:
    """Normalise text to unaccented, lowercase alphanumeric tokens separated by single spaces."""
    unaccented = F.regexp_replace(unicode_normalize(text, "NFD"), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), "[^a-z0-9]+", " "))


def trigrams(folded: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three characters."""
    return F.array_distinct(F.regexp_extract_all(folded, F.lit("(?=(...))")))
