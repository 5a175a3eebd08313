"""Validation of the CNPJ, Brazil's company tax ID: an 8-digit root, a 4-digit branch and 2 check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CNPJ_LENGTH = 14
CNPJ_ROOT_LENGTH = 8

# Official weights for the first and second check digits.
FIRST_CHECK_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def extract_digits(text: Column) -> Column:
    """Strip all characters except 0-9, preserving leading zeros. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]+", "")


def _check_digit_matches(digits: list[Column], weights: tuple[int, ...]) -> Column:
    """Check whether the digit after the weighted digits is their modulo 11 check digit.

    The check digit brings the weighted sum up to a multiple of 11, with 10 mapped to 0.
    """
    weighted_sum = sum(digit * weight for digit, weight in zip(digits, weights))
    return digits[len(weights)] == F.pmod(-weighted_sum, 11) % 10


def tax_id_verdict(cnpj: Column) -> Column:
    """Validate a digits-only tax ID, returning `valid` or the first rule it fails. Never returns null."""
    digits = [
        cnpj.substr(position, 1).try_cast("int")
        for position in range(1, CNPJ_LENGTH + 1)
    ]
    return (
        F.when(cnpj.isNull() | (cnpj == ""), "empty")
        .when(F.length(cnpj) != CNPJ_LENGTH, "wrong_length")
        .when(cnpj.rlike(r"\A(.)\1*\z"), "repeated_digit")
        .when(
            _check_digit_matches(digits, FIRST_CHECK_DIGIT_WEIGHTS)
            & _check_digit_matches(digits, SECOND_CHECK_DIGIT_WEIGHTS),
            "valid",
        )
        .otherwise("wrong_check_digits")
    )


def is_valid_tax_id(cnpj: Column) -> Column:
    return tax_id_verdict(cnpj) == "valid"


def extract_company_root(cnpj: Column) -> Column:
    """Return the CNPJ root shared by all branches of a company, or null if the tax ID is invalid."""
    return F.when(is_valid_tax_id(cnpj), cnpj.substr(1, CNPJ_ROOT_LENGTH))
