"""Build the typed ledger from raw lines: filter source files, parse values and compute expenses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join
from balancete.functions.dates import parse_date
from balancete.functions.evaluation import (
    cached_expression,
    pushdown_barrier,
    require_parsed,
)
from balancete.functions.money import parse_amount
from balancete.functions.periods import parse_period_from_path, is_in_quarter_folder
from balancete.functions.text import mentions_claims, null_if_empty
from balancete.schemas import LINE_KEY, MONEY

QUARANTINE_COLUMN = "set_aside"


@cached_expression
def _file_status_columns() -> tuple[Column, ...]:
    n_claims_lines = F.count_if(mentions_claims(F.col("descricao")))
    status = (
        F.when(~is_in_quarter_folder(), "stray")
        .when(n_claims_lines == 0, "rejected")
        .otherwise("kept")
    )
    return (
        *(
            F.when(is_in_quarter_folder(), value).alias(name)
            for name, value in parse_period_from_path().items()
        ),
        F.count("*").alias("n_lines"),
        n_claims_lines.alias("n_claims_lines"),
        status.alias("verdict"),
    )


def classify_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its status: `kept` if it is in a quarter folder and any line mentions claims.

    Files outside a quarter folder are `stray` and have a null period; the rest are `rejected`.
    """
    return lines.groupBy("file_path").agg(*_file_status_columns())


def filter_excluded_files(file_statuses: DataFrame) -> DataFrame:
    """Return the `stray` and `rejected` files from the output of `classify_files`."""
    return file_statuses.where(F.col("verdict") != "kept")


def kept_lines(lines: DataFrame, file_statuses: DataFrame | None = None) -> DataFrame:
    """Return all lines of `kept` files, regardless of account, with the quarter parsed from the file path.

    Nearly all files are kept, so this anti-joins against the much shorter list of excluded files.
    """
    file_statuses = classify_files(lines) if file_statuses is None else file_statuses
    return exclude_files(
        lines, filter_excluded_files(file_statuses).select("file_path")
    )


def exclude_files(lines: DataFrame, excluded_files: DataFrame | Lookup) -> DataFrame:
    """Drop lines whose `file_path` is in `excluded_files`, and add the quarter parsed from the file path."""
    return lookup_join(
        lines, excluded_files, ["file_path"], "anti", spread_by=["line_no"]
    ).withColumns(parse_period_from_path())


def _expense(opening: Column, closing: Column) -> Column:
    return (opening - closing).try_cast(MONEY)


def _expense_columns(expense: Column) -> tuple[Column, Column]:
    return expense.alias("valor_despesas"), (expense < 0).alias("valor_suspeito")


def add_expense_columns(df: DataFrame) -> DataFrame:
    """Add the two ledger columns derived from the typed balances: the expense and its negative-value flag."""
    return df.select(
        "*",
        *_expense_columns(_expense(F.col("vl_saldo_inicial"), F.col("vl_saldo_final"))),
    )


@cached_expression
def _amount_columns() -> tuple[Column, Column, Column]:
    opening = F.col("opening")
    closing = F.col("closing")
    expense = _expense(opening, closing)
    error_reason = (
        F.when(opening.isNull(), "bad_opening")
        .when(closing.isNull(), "bad_closing")
        .when(expense.isNull(), "expense_too_large")
    )
    balances = pushdown_barrier(
        opening=parse_amount(F.col("vl_saldo_inicial")),
        closing=parse_amount(F.col("vl_saldo_final")),
    )
    return balances, expense.alias("expense"), error_reason.alias("problem")


def _add_amount_columns(lines: DataFrame) -> DataFrame:
    """Add `opening`, `closing`, `expense` and `problem` alongside the raw columns."""
    balances, expense, error_reason = _amount_columns()
    return lines.select("*", balances).select("*", expense, error_reason)


def parse_values(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line's date and balances, and add its expense and its error reason (`problem`), if any.

    Unparseable values become null. With `strict` they fail the job instead, regardless of column pruning.
    """
    parsed = _add_amount_columns(lines)
    parsed_date = parse_date(F.col("data"))
    if strict:
        raw_balances = F.concat_ws(" / ", "vl_saldo_inicial", "vl_saldo_final")
        has_expense = require_parsed(
            F.col("expense"), raw_balances, "amount"
        ).isNotNull()
        is_date_valid = (
            require_parsed(parsed_date, F.trim("data"), "date").isNotNull()
            | null_if_empty(F.trim("data")).isNull()
        )
        parsed = parsed.where(has_expense & is_date_valid)
    typed_columns = {
        "data": parsed_date,
        "vl_saldo_inicial": F.col("opening"),
        "vl_saldo_final": F.col("closing"),
        "valor_despesas": F.col("expense"),
    }
    return parsed.withColumns(typed_columns).select(
        *lines.columns, "valor_despesas", "problem"
    )


@cached_expression
def _ledger_columns() -> tuple[Column, ...]:
    return (
        parse_date(F.col("data")).alias("data"),
        null_if_empty("reg_ans").alias("reg_ans"),
        null_if_empty("cd_conta_contabil").alias("cd_conta_contabil"),
        F.lower(null_if_empty("descricao")).alias("descricao_gastos"),
        F.col("opening").alias("vl_saldo_inicial"),
        F.col("closing").alias("vl_saldo_final"),
        *_expense_columns(F.col("expense")),
        F.col("ano"),
        F.col("trimestre"),
    )


def to_ledger(lines: DataFrame, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Convert valid lines, already tagged with a quarter, to the `keep` columns followed by the ten ledger columns.

    The expense is the opening minus the closing balance. Negative expenses are flagged, not dropped.
    """
    return (
        _add_amount_columns(lines)
        .where(F.col("expense").isNotNull())
        .select(*keep, *_ledger_columns())
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `to_ledger` drops, with their raw columns and error reason (`problem`)."""
    return (
        _add_amount_columns(lines)
        .where(F.col("problem").isNotNull())
        .select(*lines.columns, "problem")
    )


def convert_lines(
    lines: DataFrame, keep: Sequence[str] = LINE_KEY, fault: str | None = None
) -> DataFrame:
    """Combine `to_ledger` and `get_invalid_lines` in one pass, returning every line with a `set_aside` struct.

    The struct holds the raw row and `problem` of an invalid line, and is null for a valid one. Lines with a
    non-null value in the column named by `fault` are also quarantined.
    """
    is_invalid = F.coalesce("problem", *filter(None, [fault])).isNotNull()
    quarantine_struct = F.when(is_invalid, F.struct(*lines.columns, "problem")).alias(
        QUARANTINE_COLUMN
    )
    return _add_amount_columns(lines).select(
        *keep, *_ledger_columns(), quarantine_struct
    )


def get_quarantined_lines(converted: DataFrame) -> DataFrame:
    """Return the raw lines quarantined by `convert_lines`, with their error reason (`problem`)."""
    return converted.where(F.col(QUARANTINE_COLUMN).isNotNull()).select(
        f"{QUARANTINE_COLUMN}.*"
    )


def consolidate(lines: DataFrame) -> DataFrame:
    """Build the typed ledger from all `kept` files."""
    return to_ledger(kept_lines(lines))
