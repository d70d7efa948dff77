"""Command line for the jobs that a scheduler runs against a lake, and for the named queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ordermill.maintenance.compaction import TARGET_BYTES, compact_silver
from ordermill.maintenance.derived import DerivedTables
from ordermill.maintenance.erasure import NamesRemain, find_stale_copies, erase_names
from ordermill.maintenance.repair import StillDivergent, repair_divergent_batches
from ordermill.maintenance.replay import replay_quarantine
from ordermill.plans import audit, batch
from ordermill.plans.backfill import backfill
from ordermill.plans.deliveries import load_delivery
from ordermill.session import build_session
from ordermill.sources.catalog import Catalog
from ordermill.sources.inputs import (
    read_csv_records,
    read_delivery,
    read_inputs,
    read_resent_orders,
)
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Location
from ordermill.sources.tables import CUSTOMERS, PRODUCTS
from ordermill.streaming.layers import route_orders

QUERY_PACKAGES = (
    "plans",
    "quality",
    "maintenance",
    "analytics",
    "streaming",
    "sketches",
    "models",
)
_MAX_DISPLAY_ROWS = 100
# Errors caused by bad data or arguments, which are reported without a traceback.
_HANDLED_ERRORS = (
    batch.BatchFailed,
    batch.BatchRefused,
    batch.RevenueOverflow,
    StillDivergent,
    NamesRemain,
    FileNotFoundError,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"ordermill.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a batch fails or the lake is unreachable."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(build_session(), args)
    except _HANDLED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one batch into all layers, and fail unless it reconciles."""
    inputs = read_delivery(spark, args.extracts)
    print(batch.run_batch(Lake(spark, args.root), inputs, args.date).asDict())


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like run, for a batch whose Raw CSV files are already in the lake."""
    print(batch.run_batch(Lake(spark, args.root), None, args.date).asDict())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the batches of a range that no earlier backfill has completed."""
    inputs = read_inputs(spark, args.extracts)
    print("loaded:", *backfill(Lake(spark, args.root), inputs, args.first, args.last))


def _rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the batches whose orders were sent again."""
    resent_orders = read_resent_orders(spark, args.extracts)
    print("replaced:", *batch.rerun_resent(Lake(spark, args.root), resent_orders))


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the later layers from delivered CSV records, and fail unless they balance."""
    reconciliation = load_delivery(
        Lake(spark, args.root), read_csv_records(spark, args.extracts)
    )
    _show(reconciliation)
    unreconciled = reconciliation.withColumnRenamed("conciliacao", "status").filter(
        "status <> 'OK'"
    )
    if summary := unreconciled.orderBy("data").first():
        raise batch.BatchFailed(summary)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare the lake's tables in the catalog, and discover new batches."""
    catalog = Catalog(spark, args.namespace)
    catalog.register(Lake(spark, args.root))
    if not catalog.outlives_session:
        print(
            "This session's catalog ends with the command. The declarations are kept in the lake: "
            "query them with `ordermill sql`, or get them back with `Catalog.reopen`."
        )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement on the registered tables, under their bare names."""
    catalog = Catalog.reopen(Lake(spark, args.root))
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(f"`{catalog.namespace}`")
    try:
        _show(spark.sql(args.statement))
    finally:
        spark.catalog.setCurrentDatabase(previous_db)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the ten audit reports of one batch, read through the catalog."""
    catalog = Catalog(spark, args.namespace)
    catalog.register(Lake(spark, args.root))
    _show(audit.run_audit(catalog, args.date, Location(spark, args.results)))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the batches that do not reconcile, counting each repeated snapshot id once."""
    print("repaired:", *repair_divergent_batches(Lake(spark, args.root)))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers' names from Raw and Silver, and fail while earlier copies are left."""
    lake = Lake(spark, args.root)
    _show(erase_names(lake, spark.read.parquet(args.customers)))
    if stale_copies := find_stale_copies(lake):
        raise NamesRemain(
            "\n".join(["to complete the erasure, remove these copies:", *stale_copies])
        )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the rejects that later snapshots explain into Silver."""
    lake = Lake(spark, args.root)
    recovered = replay_quarantine(lake, lake.read(CUSTOMERS), lake.read(PRODUCTS))
    print("rows added to Silver:", recovered.count())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite fragmented Silver batches as few files."""
    _show(compact_silver(Lake(spark, args.root), args.target_bytes))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and changed batches into current sales, masters, history and running Gold."""
    DerivedTables(Lake(spark, args.root), args.folder).update()


def _route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new Raw order files into Silver and quarantine."""
    lake = Lake(spark, args.root)
    route_orders(lake, lake.raw_inputs, args.interval).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the extracts."""
    result = discover_queries()[args.name](spark, args.extracts)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--root": {
            "required": True,
            "help": "path or URI of the lake, which must exist",
        },
        "--extracts": {
            "required": True,
            "help": "folder of the delivered Parquet tables",
        },
        "--date": {"default": batch.today(), "help": "batch date (default: today)"},
        "--first": {"help": "first batch date (default: the earliest)"},
        "--last": {"help": "last batch date (default: the latest)"},
        "--namespace": {
            "default": "vendas",
            "help": "catalog namespace (default: vendas)",
        },
        "--results": {"required": True, "help": "new folder for the saved reports"},
        "--customers": {
            "required": True,
            "help": "Parquet table with a column cliente_id",
        },
        "--target-bytes": {
            "type": int,
            "default": TARGET_BYTES,
            "help": "file size to aim for",
        },
        "--folder": {
            "default": "derived",
            "help": "the tables' folder; a new one rebuilds them",
        },
        "statement": {"help": "a Spark SQL statement"},
        "--interval": {"help": "keep running and look this often, such as '1 minute'"},
        "--output": {
            "help": "new folder for the result as Parquet (default: show the first rows)"
        },
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }
    commands = {
        "run": (_run, "--root", "--extracts", "--date"),
        "refine": (_refine, "--root", "--date"),
        "backfill": (_backfill, "--root", "--extracts", "--first", "--last"),
        "rerun": (_rerun, "--root", "--extracts"),
        "load-csv": (_load_csv, "--root", "--extracts"),
        "register": (_register, "--root", "--namespace"),
        "sql": (_sql, "statement", "--root"),
        "audit": (_audit, "--root", "--namespace", "--date", "--results"),
        "replay": (_replay, "--root"),
        "compact": (_compact, "--root", "--target-bytes"),
        "repair": (_repair, "--root"),
        "erase": (_erase, "--root", "--customers"),
        "merge": (_merge, "--root", "--folder"),
        "route": (_route, "--root", "--interval"),
        "query": (_query, "name", "--extracts", "--output"),
    }
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, *flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **arg_specs[flag])
    return parser
