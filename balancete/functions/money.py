"""Parsing of Brazilian currency strings and exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.schemas import MONEY, TOTAL

# Convert Brazilian notation to a plain decimal: strip the currency symbol (with one optional space)
# and the thousands separators, then replace the decimal comma.
_AMOUNT_REPLACEMENTS = [("R$ ", "R$"), ("R$", ""), (".", ""), (",", ".")]
_PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a string such as `-R$ 1.234,5` to the nearest cent, rounding half away from zero.

    Null and empty strings parse as 0. Every dot is a thousands separator, so `1234.5` parses as 12345.
    Malformed strings and absolute values of 10^13 or more return null.
    """
    normalized = text
    for old, new in _AMOUNT_REPLACEMENTS:
        normalized = F.replace(normalized, F.lit(old), F.lit(new))
    number = F.regexp_extract(F.trim(normalized), _PLAIN_NUMBER_PATTERN, 0)
    return F.when(text != "", number).otherwise("0").try_cast(MONEY)


def total(
    amount: Column | str = "valor_despesas", where: Column | None = None
) -> Column:
    """Return the exact sum of `amount` over the rows matching `where`, or null if no rows match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount if where is None else F.when(where, amount)).cast(TOTAL)


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def growth_percent(first: Column, last: Column) -> Column:
    """Return the percentage change from `first` to `last`, or null unless `first` is positive.

    The division uses whole cents so that equal ratios produce identical results and tie in rankings.
    """
    return share((last - first) * 100, first * 100) * 100
