"""The command line: one command for each step from a site's listings to the reports."""

import argparse
import csv
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.catalog import QUERIES
from balancete.plans import (
    delivery,
    exports,
    fact_history,
    intake,
    quarterly,
    warehouse,
)
from balancete.reports import growth, quarters, states
from balancete.session import build_session
from balancete.sinks.csv_files import write_csv
from balancete.sinks.store import NotPublished, Store
from balancete.sources.csv_files import read_registry_csv
from balancete.sources.folders import list_files
from balancete.sources.tables import Tables
from balancete.streaming import landing


def _print_preview(title: str, rows: DataFrame) -> None:
    """Print the first rows. Whatever can be longer is also stored in full."""
    print(title)
    rows.show(truncate=False)


def plan(spark: SparkSession, options: Namespace) -> None:
    """Choose each site's newest archives from the fetched listings of a data folder."""
    pages = Tables(spark, options.data).listing_pages()
    _print_preview(
        "Archives to download",
        intake.plan_downloads(pages, Store(spark, options.out), options.quarters),
    )


def unpack(spark: SparkSession, options: Namespace) -> None:
    """Unpack the archives of a landing folder under a target folder."""
    members = intake.unpack_archives(
        list_files(spark, options.landing), options.target, Store(spark, options.out)
    )
    _print_preview(
        "Damaged archives",
        members.where(F.col("damage").isNotNull()).select("archive_path", "damage"),
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Turn a landing folder into the expense and summary exports, with its own registry unless a CSV is named."""
    registry = read_registry_csv(spark, options.registry) if options.registry else None
    quarterly.run(spark, options.landing, registry, options.out, options.quarters)
    outputs = Store(spark, options.out).latest()
    _print_preview(
        "Files", outputs.read(intake.FILES).groupBy("status").count().orderBy("status")
    )
    for name in (exports.FACT_EXPORT, exports.SUMMARY_EXPORT):
        print(f"{name}: {outputs.export_path(name)}")


def deliver(spark: SparkSession, options: Namespace) -> None:
    """Run, publish and report in one go, from a landing folder that holds both ledgers and registry."""
    reports = delivery.run_end_to_end(
        spark, options.landing, options.out, options.quarters
    )
    _print_preview("Reports", reports.orderBy("report", "place"))


def publish(spark: SparkSession, options: Namespace) -> None:
    """Load a run's exports and a registry CSV into the three warehouse tables."""
    outputs = Store(spark, options.run).latest()
    paths = {
        warehouse.REGISTRY_TABLE: options.registry,
        warehouse.FACT_TABLE: outputs.export_path(exports.FACT_EXPORT),
        warehouse.SUMMARY_TABLE: outputs.export_path(exports.SUMMARY_EXPORT),
    }
    published = warehouse.publish_files(Store(spark, options.warehouse), paths)
    _print_preview("Control totals", published.read(warehouse.CONTROL_TOTALS))


def report(spark: SparkSession, options: Namespace) -> None:
    """Print the three headline reports from a warehouse."""
    facts = Store(spark, options.warehouse).read(warehouse.FACT_TABLE)
    totals = quarters.compare_to_quarter_mean(quarters.compute_quarterly_totals(facts))
    _print_preview("Fastest growth", growth.top_growth(totals))
    _print_preview("Largest states", states.top_states(facts))
    _print_preview(
        "Insurers above the mean in two quarters or more",
        quarters.count_above_mean(totals),
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement over the tables of any output folder, and print or write its whole result."""
    session = spark.newSession()
    Store(session, options.out).latest().register_views()
    result = session.sql(options.statement)
    if options.parquet:
        result.write.parquet(options.parquet)
    elif options.csv:
        write_csv(result, options.csv)
    else:
        printed = csv.writer(sys.stdout, delimiter=";", lineterminator="\n")
        printed.writerow(result.columns)
        printed.writerows(result.toLocalIterator())


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit or model on a data folder, and store the result as a table of that name."""
    _print_preview(
        options.name,
        Store(spark, options.out).save(
            options.name, QUERIES[options.name](spark, options.data)
        ),
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Load a data folder's whole ledger history quarter by quarter, carrying on where it stopped."""
    tables = Tables(spark, options.data)
    loaded = fact_history.backfill(
        Store(spark, options.out), tables.ledger_lines(), tables.registry()
    )
    print(
        "Loaded:",
        ", ".join(" ".join(quarter) for quarter in loaded)
        or "nothing, all quarters were finished",
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Convert the files that have landed since the last time, once or at an interval."""
    landing.ingest(
        options.landing, Store(spark, options.out), options.every
    ).awaitTermination()


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the subfolders of an output folder that its current tables and exports no longer use."""
    for folder in Store(spark, options.out).unused_folders():
        print(folder)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number above zero")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="balancete", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *arguments: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for argument in arguments:
            sub.add_argument(
                argument.strip("[]"), nargs="?" if argument.startswith("[") else None
            )
        return sub

    for sub in (
        add(plan, "data", "out"),
        add(run, "landing", "[registry]", "out"),
        add(deliver, "landing", "out"),
    ):
        sub.add_argument(
            "--quarters",
            type=_positive,
            default=3,
            help="how many of the newest to take (default 3)",
        )
    add(unpack, "landing", "target", "out")
    add(publish, "run", "registry", "warehouse")
    add(report, "warehouse")
    target = add(sql, "out", "statement").add_mutually_exclusive_group()
    for kind in ("csv", "parquet"):
        target.add_argument(
            f"--{kind}", metavar="folder", help="write the result to this new folder"
        )
    add(unused, "out")
    add(backfill, "data", "out")
    add(ingest, "landing", "out").add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )

    by_name = add(query, "data", "out")
    by_name.add_argument("name", choices=QUERIES, metavar="name")
    by_name.formatter_class = argparse.RawDescriptionHelpFormatter
    by_name.epilog = "\n".join(
        f"{name:32}{function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(build_session(), options)
    except (FileNotFoundError, NotPublished) as mistake:
        parser.exit(1, f"{parser.prog}: {mistake}\n")
