"""Constraints on the published tables. Parquet does not enforce them, so each row is validated at load time."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.distributed.joins import lookup_join
from balancete.functions.dates import parse_date
from balancete.functions.money import zero_if_null
from balancete.functions.text import null_if_empty
from balancete.schemas import (
    FACT,
    FACT_MAX_LENGTHS,
    MONEY,
    RAW_REGISTRY_COLUMNS,
    REGISTRY_COLUMNS,
    REGISTRY_MAX_LENGTHS,
    SUMMARY_MAX_LENGTHS,
)

VIOLATED_RULE = "broken_rule"

# Column defaults for the published tables: a placeholder company name and the two data quality flags.
DEFAULT_NAME = "SEM NOME"
FLAG_DEFAULTS = {"valor_suspeito": False, "cnpj_invalido": False}

REGISTRY_REQUIRED = ["reg_op", "cnpj", "razao_social"]
REGISTRY_UNIQUE = ["reg_op", "cnpj"]


class Rule(NamedTuple):
    """A row-level validation rule on a single column. `broken` is true for rows that violate it."""

    name: str
    column: str
    broken: Column


def required_rules(columns: Sequence[str]) -> list[Rule]:
    """Build rules requiring each column to be non-null and non-empty."""
    return [Rule("required", name, null_if_empty(name).isNull()) for name in columns]


def max_length_rules(max_lengths: Mapping[str, int]) -> list[Rule]:
    """Build rules limiting each column's length in code points, including spaces."""
    return [
        Rule("length", name, F.length(name) > max_length)
        for name, max_length in max_lengths.items()
    ]


def money_range_rules(columns: Sequence[str]) -> list[Rule]:
    """Build rules requiring each amount to fit the `MONEY` decimal type."""
    bound = 10 ** (MONEY.precision - MONEY.scale)
    return [Rule("range", name, F.abs(name) >= bound) for name in columns]


def validate_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `broken_rule`: the first rule each row violates, formatted as `rule:column`, or null if it is valid."""
    labels = (F.when(rule.broken, f"{rule.name}:{rule.column}") for rule in rules)
    return df.withColumn(VIOLATED_RULE, F.coalesce(*labels))


def validate_unique(validated_df: DataFrame, column: str) -> DataFrame:
    """Flag all otherwise valid rows that share a value in `column` as uniqueness violations."""
    valid_df = validated_df.where(F.col(VIOLATED_RULE).isNull())
    duplicate_keys = (
        valid_df.groupBy(column)
        .agg(F.count("*").alias("n_holders"))
        .where(F.col("n_holders") > 1)
    )
    joined = lookup_join(
        validated_df, duplicate_keys, [column], "left", spread_by=validated_df.columns
    )
    label = F.coalesce(
        VIOLATED_RULE, F.when(F.col("n_holders").isNotNull(), f"unique:{column}")
    )
    return joined.withColumn(VIOLATED_RULE, label).select(*validated_df.columns)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform `df` to `schema` by column name. Defaults fill missing columns only; nulls are preserved."""
    default_columns = {
        name: F.lit(value) for name, value in defaults.items() if name not in df.columns
    }
    missing = [
        name
        for name in schema.names
        if name not in df.columns and name not in default_columns
    ]
    if missing:
        raise ValueError(f"Columns without a default are missing: {', '.join(missing)}")
    return df.withColumns(default_columns).to(schema)


def add_surrogate_ids(df: DataFrame, after: int = 0) -> DataFrame:
    """Prepend a unique `id` column with values greater than `after`. Ids are not consecutive, which avoids a shuffle.

    Apply this as the last step before a write, so that a retried task replaces all the ids it generated.
    """
    return df.select((F.monotonically_increasing_id() + after + 1).alias("id"), "*")


def validate_registry(registry: DataFrame) -> DataFrame:
    """Validate a cleaned registry, already deduplicated by tax id. Null names are filled with the default first."""
    filled = registry.fillna({"razao_social": DEFAULT_NAME})
    return validate_unique(
        validate_rows(
            filled,
            required_rules(REGISTRY_REQUIRED) + max_length_rules(REGISTRY_MAX_LENGTHS),
        ),
        "reg_op",
    )


def validate_facts(facts: DataFrame) -> DataFrame:
    """Validate fact rows. The empty tax id of an unmatched row is published as null."""
    conformed = conform_to_schema(facts, FACT, FLAG_DEFAULTS).withColumn(
        "cnpj", null_if_empty("cnpj")
    )
    return validate_rows(conformed, max_length_rules(FACT_MAX_LENGTHS))


def validate_summary(summary: DataFrame) -> DataFrame:
    """Validate summary rows, whose totals may overflow the published decimal type."""
    amount_columns = ["total_despesas", "media_trimestral", "desvio_padrao"]
    return validate_rows(
        summary,
        required_rules(["razao_social"])
        + max_length_rules(SUMMARY_MAX_LENGTHS)
        + money_range_rules(amount_columns),
    )


def count_registry_violations(raw_registry: DataFrame) -> DataFrame:
    """Count the raw rows and distinct values that violate each registry constraint, in a single scan."""
    renamed = raw_registry.select(
        *(
            null_if_empty(old).alias(new)
            for old, new in zip(RAW_REGISTRY_COLUMNS, REGISTRY_COLUMNS)
        )
    )
    registration_date = F.col("data_registro_ans")
    rules = [
        *required_rules(REGISTRY_REQUIRED),
        # Treat every non-null value as a potential duplicate; values that occur only once are filtered out below.
        *(Rule("unique", name, F.col(name).isNotNull()) for name in REGISTRY_UNIQUE),
        *max_length_rules(REGISTRY_MAX_LENGTHS),
        Rule(
            "date",
            "data_registro_ans",
            registration_date.isNotNull() & parse_date(registration_date).isNull(),
        ),
    ]
    rule_results = F.array(
        *(
            F.struct(rule.broken.alias("broken"), F.col(rule.column).alias("value"))
            for rule in rules
        )
    )
    value_counts = (
        renamed.select(F.posexplode(rule_results).alias("rule_no", "finding"))
        .where("finding.broken")
        .groupBy("rule_no", "finding.value")
        .count()
    )
    rule_names = F.lit([rule.name for rule in rules])
    rule_columns = F.lit([rule.column for rule in rules])
    violation_counts = (
        value_counts.where(
            (rule_names[F.col("rule_no")] != "unique") | (F.col("count") > 1)
        )
        .groupBy("rule_no")
        .agg(F.sum("count").alias("n_rows"), F.count("value").alias("n_values"))
    )
    all_rules = raw_registry.sparkSession.range(len(rules), numPartitions=1).select(
        F.col("id").cast("int").alias("rule_no")
    )
    return all_rules.join(violation_counts, "rule_no", "left").select(
        rule_names[F.col("rule_no")].alias("rule"),
        rule_columns[F.col("rule_no")].alias("column_name"),
        zero_if_null("n_rows").alias("n_rows"),
        zero_if_null("n_values").alias("n_values"),
    )
