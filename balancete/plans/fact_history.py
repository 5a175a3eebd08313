"""Load, refresh and query the fact history table, which is partitioned by quarter.

In addition to the 30 exported columns, each row has its source file and line and a unique surrogate `id`.
"""

from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.distributed.joins import Lookup, lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize, scratch_scope
from balancete.distributed.sizing import (
    scan_parallelism,
    shuffle_parallelism,
    estimate_task_count,
)
from balancete.functions.money import zero_if_null, total
from balancete.functions.periods import (
    Quarter,
    collect_quarters,
    is_under_quarter_folders,
)
from balancete.operators import constraints, enrichment, ledger
from balancete.schemas import (
    FACT,
    FILING_KEY,
    LEDGER_COLUMNS,
    LEDGER_LINES,
    LINE_KEY,
    QUARTER_KEY,
)
from balancete.sinks.layout import LOOKUP_OPTIMIZED
from balancete.sinks.store import Publication, Store

FACTS = "facts"
CHANGES = "fact_changes"
LOAD_MODES = ("overwrite", "append", "skip")

_STORED_SCHEMA = StructType([*(LEDGER_LINES[name] for name in LINE_KEY), *FACT])
_REPORTED_COLUMNS = [("razao_social", "name"), ("uf", "uf")]

# The filter columns for each lookup type.
LOOKUP_KEYS = {
    "data": ["data"],
    "reg_ans": ["reg_ans"],
    "cnpj": ["cnpj"],
    "razao_social": ["razao_social"],
    "uf": ["uf"],
    "period": QUARTER_KEY,
    "period_insurer": [*QUARTER_KEY, "reg_ans"],
}


def _write(publication: Publication, facts: DataFrame, append: bool) -> None:
    """Write facts with surrogate ids above the high-water mark, so ids of replaced rows are never reused."""
    last_id = publication.notes.get("last_id", 0)
    rows = constraints.add_surrogate_ids(
        constraints.conform_to_schema(facts, _STORED_SCHEMA, constraints.FLAG_DEFAULTS),
        after=last_id,
    )
    if append:
        publication.append(FACTS, rows, LOOKUP_OPTIMIZED)
    else:
        publication.replace_parts(FACTS, rows, layout=LOOKUP_OPTIMIZED)
    _record_last_id(publication)


def _record_last_id(publication: Publication) -> None:
    max_id = publication.read_added(FACTS).agg(F.max("id")).first()[0] or 0
    publication.notes["last_id"] = max(max_id, publication.notes.get("last_id", 0))


def load(
    store: Store,
    facts: DataFrame,
    mode: Literal["overwrite", "append", "skip"] = "overwrite",
) -> DataFrame:
    """Load fact rows, matching columns by name, and return the table. Missing flags default to false.

    `overwrite` replaces only the quarter partitions that have incoming rows,
    `append` adds all rows, and `skip` loads only if the table does not exist yet.
    """
    if mode not in LOAD_MODES:
        raise ValueError(
            f"The mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}."
        )
    if mode != "skip" or FACTS not in store.latest().tables:
        with store.publication() as publication:
            _write(publication, facts, append=mode == "append")
    return store.read(FACTS)


def backfill(store: Store, lines: DataFrame, registry: DataFrame) -> list[Quarter]:
    """Load the quarters not yet marked as finished, oldest first, and return them.

    A quarter's rows and its completion marker are committed atomically, so the job can resume after
    an interruption at any point. Each batch reads only its own quarter's input.
    """
    snapshot = store.latest()
    finished_quarters = [
        Quarter(*period) for period in snapshot.notes.get("finished_quarters", [])
    ]
    classified_files = materialize(
        ledger.classify_files(lines.where(~is_under_quarter_folders(finished_quarters)))
    )
    pending_quarters = collect_quarters(
        classified_files.where(F.col("verdict") == "kept")
    )
    if not pending_quarters and FACTS in snapshot.tables:
        return []
    excluded_files = materialize_lookup(
        ledger.filter_excluded_files(classified_files).select("file_path")
    )
    insurers = materialize_lookup(enrichment.select_insurer_details(registry))
    # Spark sizes splits from the whole input, so by default a single quarter would run on only one or two cores.
    n_splits = (
        len({*finished_quarters, *pending_quarters})
        * store.spark.sparkContext.defaultParallelism
    )
    # If no quarter is pending, run one empty batch to create the table.
    for batch_quarters in [[quarter] for quarter in pending_quarters] or [[]]:
        with (
            scratch_scope(store.spark),
            scan_parallelism(store.spark, n_splits),
            shuffle_parallelism(store.spark),
            store.publication() as publication,
        ):
            batch_lines = lines.where(is_under_quarter_folders(batch_quarters))
            ledger_rows = ledger.to_ledger(
                ledger.exclude_files(batch_lines, excluded_files)
            )
            _write(
                publication,
                enrichment.enrich_for_write(ledger_rows, insurers, batch_lines),
                append=False,
            )
            finished_quarters += batch_quarters
            publication.notes["finished_quarters"] = finished_quarters
    return pending_quarters


def _join_registry_entries(
    stored: DataFrame, entries: Lookup, join_keys: list[str]
) -> DataFrame:
    """Join stored rows to `entries`. If only the keys can be broadcast, semi-join first to shuffle fewer rows."""
    if (
        not entries.fits_broadcast
        and (
            key_lookup := materialize_lookup(entries.rows.select(*join_keys))
        ).fits_broadcast
    ):
        stored = lookup_join(stored, key_lookup, join_keys, "semi", spread_by=LINE_KEY)
    return lookup_join(stored, entries, join_keys, spread_by=LINE_KEY)


def reenrich(store: Store, registry: DataFrame) -> DataFrame:
    """Re-enrich the stored facts from a new cleaned registry, then save and return the changed rows.

    Does not read the ledger. Changes are computed per registry entry and then joined to the fact rows.
    Retained rows keep their id, and unchanged quarter partitions are not rewritten.
    """
    # Facts are far smaller on disk than when sorted for the rewrite, so size tasks by row count.
    n_splits = estimate_task_count(store.spark, store.read(FACTS).count())
    with (
        scratch_scope(store.spark),
        scan_parallelism(store.spark, n_splits),
        store.publication() as publication,
    ):
        stored = publication.read(FACTS)
        join_keys = ["reg_ans", "cnpj"]
        registry_diff = materialize_lookup(
            enrichment.diff_insurer_details(
                stored, enrichment.select_insurer_details(registry)
            )
        )
        changed_rows = _join_registry_entries(stored, registry_diff, join_keys)
        change_log = changed_rows.select(
            *LINE_KEY,
            F.coalesce("new.cnpj", "cnpj").alias("cnpj"),
            "outcome",
            *FILING_KEY,
            "valor_despesas",
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{label}")
                for side in ("old", "new")
                for name, label in _REPORTED_COLUMNS
            ),
        )
        publication.replace(CHANGES, change_log)

        outcome = F.col("outcome")
        quarters = collect_quarters(publication.read(CHANGES))
        stale_keys = registry_diff.rows.where(outcome != "inserted").select(*join_keys)
        unchanged_rows = lookup_join(
            publication.read(FACTS, quarters),
            stale_keys,
            join_keys,
            "anti",
            spread_by=LINE_KEY,
        )
        upserted_rows = changed_rows.where(outcome != "deleted").select(
            F.when(outcome == "updated", F.col("id")).alias("id"),
            *LINE_KEY,
            *LEDGER_COLUMNS,
            "new.*",
        )
        last_id = publication.notes["last_id"]
        rows = constraints.add_surrogate_ids(
            unchanged_rows.unionByName(upserted_rows).withColumnRenamed("id", "own_id"),
            after=last_id,
        )
        rows = rows.withColumn("id", F.coalesce("own_id", "id")).drop("own_id")
        publication.replace_parts(FACTS, rows, quarters, LOOKUP_OPTIMIZED)
        _record_last_id(publication)
    return publication.read(CHANGES)


def compute_control_totals(stored: DataFrame) -> DataFrame:
    """Return the file, row and suspicious-row counts and the total expense per quarter."""
    return stored.groupBy(*QUARTER_KEY).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.count_if("valor_suspeito").alias("n_suspicious"),
        total().alias("total_despesas"),
    )


def compute_id_control_totals(stored: DataFrame) -> DataFrame:
    """Return the row, unique-id and flag counts and the total expense per quarter. Id uniqueness is table-wide."""
    duplicate_ids = stored.groupBy("id").count().where(F.col("count") > 1)
    return (
        lookup_join(stored, duplicate_ids, ["id"], "left", spread_by=LINE_KEY)
        .groupBy(*QUARTER_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("count").isNull()).alias("n_unique_ids"),
            F.count_if("valor_suspeito").alias("n_suspicious"),
            F.count_if("cnpj_invalido").alias("n_invalid"),
            total().alias("total_despesas"),
        )
    )


def lookup_facts(stored: DataFrame, **values: object) -> DataFrame:
    """Filter stored rows by column equality, allowing partition pruning and Parquet predicate pushdown."""
    return reduce(
        DataFrame.where,
        (F.col(name) == value for name, value in values.items()),
        stored,
    )


def lookup_by_largest_expense(stored: DataFrame) -> DataFrame:
    """Run one lookup of each type, using the values of the largest expense with a non-null date, name and state."""
    lookup_columns = sorted({name for names in LOOKUP_KEYS.values() for name in names})
    complete_rows = stored.dropna(subset=["data", "razao_social", "uf"])
    largest_expense = (
        complete_rows.orderBy(F.desc("valor_despesas"), *LINE_KEY, "cnpj")
        .select(*lookup_columns)
        .first()
    )

    def summarize_matches(lookup_type: str, matches: DataFrame) -> DataFrame:
        return matches.agg(
            F.lit(lookup_type).alias("lookup"),
            F.count("*").alias("n_rows"),
            zero_if_null(total()).alias("total_despesas"),
        )

    suspicious_totals = summarize_matches(
        "suspicious", lookup_facts(stored, valor_suspeito=True)
    )
    if largest_expense is None:
        return suspicious_totals.limit(0)
    filters = {
        lookup_type: {name: largest_expense[name] for name in names}
        for lookup_type, names in LOOKUP_KEYS.items()
    }
    results = (
        summarize_matches(lookup_type, lookup_facts(stored, **values))
        for lookup_type, values in filters.items()
    )
    return reduce(DataFrame.unionByName, results, suspicious_totals)
