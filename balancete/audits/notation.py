"""Checks for values that are misparsed because a spreadsheet reformatted them upstream."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import tax_ids
from balancete.functions.money import parse_amount
from balancete.schemas import FILING_KEY, LINE_KEY, MONEY

_BALANCE_COLUMNS = ["vl_saldo_inicial", "vl_saldo_final"]

# Matches a single dot followed by one or two digits, with no comma. Such a dot cannot be a thousands separator.
_DECIMAL_POINT_PATTERN = r"\A([^.,]*[0-9])\.([0-9]{1,2} *)\z"


def find_decimal_point_lines(lines: DataFrame) -> DataFrame:
    """Find raw lines with a balance such as `1234.5`, with both the booked and the likely intended expense.

    Every dot is parsed as a thousands separator, so such a balance is inflated 10 or 100 times in the ledger.
    """
    opening, closing = map(F.col, _BALANCE_COLUMNS)
    corrected_opening, corrected_closing = (
        parse_amount(F.regexp_replace(name, _DECIMAL_POINT_PATTERN, "$1,$2"))
        for name in _BALANCE_COLUMNS
    )
    return (
        lines.where(
            opening.rlike(_DECIMAL_POINT_PATTERN)
            | closing.rlike(_DECIMAL_POINT_PATTERN)
        )
        .select(
            *LINE_KEY,
            *FILING_KEY,
            *_BALANCE_COLUMNS,
            (parse_amount(opening) - parse_amount(closing))
            .try_cast(MONEY)
            .alias("booked_expense"),
            (corrected_opening - corrected_closing)
            .try_cast(MONEY)
            .alias("likely_expense"),
        )
        .where(F.col("booked_expense").isNotNull())
    )


def find_truncated_tax_ids(registry: DataFrame) -> DataFrame:
    """Find entries whose tax id is missing its first digit or leading zeros, as confirmed by the check digits.

    Returns one row per valid candidate, with the registration number of any entry that already has that tax id.
    """
    n_missing_digits = tax_ids.CNPJ_LENGTH - F.length("cnpj")
    first_digit_candidates = F.array(
        *(F.concat(F.lit(digit), "cnpj") for digit in string.digits)
    )
    candidates = F.when(n_missing_digits == 1, first_digit_candidates).when(
        n_missing_digits > 1, F.array(F.lpad("cnpj", tax_ids.CNPJ_LENGTH, "0"))
    )
    existing_tax_ids = registry.select(
        F.col("cnpj").alias("restored_cnpj"), F.col("reg_op").alias("also_held_by")
    )
    return (
        registry.withColumn("restored_cnpj", F.explode(candidates))
        .where(tax_ids.is_valid_tax_id(F.col("restored_cnpj")))
        .join(existing_tax_ids, "restored_cnpj", "left")
        .select("reg_op", "razao_social", "cnpj", "restored_cnpj", "also_held_by")
    )
