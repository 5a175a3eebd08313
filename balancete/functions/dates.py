"""Parsing of the two date formats used by ledgers and the registry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"


def parse_date(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd` or `dd/MM/yyyy`, ignoring surrounding spaces. Return null for anything else.

    The format is validated by regex, so the result does not depend on the session's time parser policy.
    """
    text = F.trim(text)
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
        )
        .try_cast("date")
    )
