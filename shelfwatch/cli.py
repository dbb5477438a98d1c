"""Run shelf-life jobs from the command line, with ``python -m shelfwatch`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from shelfwatch.config import Run, business_today
from shelfwatch.plans.drift import verify
from shelfwatch.plans.incremental import update
from shelfwatch.plans.nightly import publication_report, rebuild
from shelfwatch.plans.outline import Outline
from shelfwatch.plans.status import status
from shelfwatch.plans.warehouse import OPERATIONS, STAGES, Names, Warehouse
from shelfwatch.session import build_session
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.deliveries import StockFileLoader, load_task_files
from shelfwatch.sources.scratch import scratch_scope
from shelfwatch.sources.tables import Table
from shelfwatch.streaming.jobs import LiveJob

MAX_DISPLAY_ROWS = 50

_JOB_PACKAGES = ("audits", "models", "plans", "reports", "streaming", "upkeep")


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for package in (
        importlib.import_module(f"shelfwatch.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            yield from (
                (name, member)
                for name, member in members.items()
                if not name.startswith("_")
            )


def discover_queries() -> dict[str, Callable]:
    """Return queries by name: public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_streaming_jobs() -> dict[str, type[LiveJob]]:
    """Return the concrete ``LiveJob`` subclasses by job name."""
    classes = (
        member for _, member in _iter_public_members() if inspect.isclass(member)
    )
    return {
        job.name: job
        for job in classes
        if issubclass(job, LiveJob) and not inspect.isabstract(job)
    }


def _nightly(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Rebuild and publish the stage tables."""
    warehouse = Warehouse(sources.spark, options.output)
    stages = [
        stage
        for stage in STAGES
        if options.stages is None or stage.name in options.stages
    ]
    print(
        "built:",
        ", ".join(rebuild(sources, warehouse, run, stages, options.resume))
        or "nothing",
    )
    if options.stages is None:
        _register(sources, run, options)
        Outline(warehouse).draw(sources, run)
        publication_report(sources, warehouse, run).orderBy("country_code").show(
            len(sources.served_countries)
        )


def _update(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Update the published tables to the run date with all ingested rows, rewriting only changed partitions."""
    target_stage = next(stage for stage in STAGES if stage.name == options.stage)
    for table, partition_count in update(
        sources, Warehouse(sources.spark, options.output), run, target_stage
    ).items():
        print(f"{table}: {partition_count} partitions restated")
    _register(sources, run, options)


def _status(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Report why each table is stale and what an update would do, and fail unless all are current."""
    causes_df = status(sources, Warehouse(sources.spark, options.output), run)
    if count := causes_df.count():
        causes_df.orderBy("country_code", "stage", "cause", "source").show(
            count, truncate=False
        )
        raise SystemExit(f"the tables are not current for {run.run_date}")
    print("all tables are current")


def _verify(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Compare the published tables with a rebuild, and fail if they differ and are not repaired."""
    drift_df = verify(
        sources, Warehouse(sources.spark, options.output), run, options.repair
    )
    if count := drift_df.count():
        drift_df.orderBy("stage", "country_code", "day").show(MAX_DISPLAY_ROWS)
    if count and not options.repair:
        raise SystemExit(f"{count} partitions differ from a rebuild")
    print(f"{count} partitions repaired" if count else "all tables equal a rebuild")


def _register(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Register the stage tables in the Spark catalog under their dashboard names; each publish refreshes them."""
    warehouse = Warehouse(sources.spark, options.output)
    overrides = {
        name: value
        for name in ("database", "data_source")
        if (value := getattr(options, name)) is not None
    }
    warehouse.register(replace(warehouse.names() or Names(), **overrides))


def _unused(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """List the folders that the stage tables no longer use, for a retention job."""
    warehouse = Warehouse(sources.spark, options.output)
    for stage in STAGES:
        for folder in warehouse.table(stage).unused_folders():
            print(folder)


def _query(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Run one query, and publish its result as the table results/NAME."""
    query = discover_queries()[options.name]
    query_kwargs = (
        {"out_dir": options.output}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    result_table = Table(sources.spark, f"{options.output}/results/{options.name}")
    result_table.replace(query(sources.spark, options.input, run, **query_kwargs))
    result_table.read().show(MAX_DISPLAY_ROWS)


def _live(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Run a streaming job that updates live tables from log files arriving in the inbox directory."""
    trigger = {"processingTime": options.every} if options.every else {}
    job = discover_streaming_jobs()[options.name](sources, run, options.output)
    job.start(
        options.inbox, options.files_per_batch, options.state_partitions, **trigger
    ).awaitTermination()


def _load(sources: Sources, run: Run, options: argparse.Namespace) -> None:
    """Load delivered task files (JSON lines) or stock files (CSV) into a typed table."""
    if options.kind == "tasks":
        load_task_files(
            sources.spark,
            options.inbox,
            sources.served_countries,
            run,
            f"{options.output}/task_versions",
        )
    else:
        loader = StockFileLoader(sources.spark, options.inbox, options.output)
        loader.load()
        loader.account().groupBy().sum("loaded_rows", "rejected_rows").show()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="the folder of the source tables"
    )
    common.add_argument("--output", required=True, help="the folder to publish in")
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=business_today(),
        help="default: today",
    )
    common.add_argument("--countries", nargs="+", metavar="CODE", help="default: all")
    common.add_argument("--history-months", type=int, default=Run.history_months)
    common.add_argument(
        "--checksums",
        action="store_true",
        help="also notice edited log rows, by reading the logs",
    )

    parser = argparse.ArgumentParser(
        prog="shelfwatch", description="Shelf-life operations analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the queries.").set_defaults(action=None)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=[common], help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        return command_parser

    nightly_parser = add_command("nightly", _nightly)
    nightly_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that this run has already finished",
    )
    nightly_parser.add_argument(
        "--stages",
        nargs="+",
        choices=[stage.name for stage in STAGES],
        help="default: all",
    )
    update_parser = add_command("update", _update)
    update_parser.add_argument(
        "--stage", choices=[stage.name for stage in STAGES], default=OPERATIONS.name
    )
    for subparser in (
        nightly_parser,
        update_parser,
        add_command("register", _register),
    ):
        subparser.add_argument(
            "--database",
            help=f"holds the table names; default: as before, or {Names.database}",
        )
        subparser.add_argument(
            "--data-source", help="the label that the dashboard shows"
        )
    add_command("status", _status)
    add_command("verify", _verify).add_argument(
        "--repair", action="store_true", help="replace the partitions that differ"
    )
    add_command("unused", _unused)
    add_command("query", _query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    live_parser = add_command("live", _live)
    live_parser.add_argument("name", choices=sorted(discover_streaming_jobs()))
    live_parser.add_argument(
        "--inbox", required=True, help="holds a folder of Parquet files per log"
    )
    live_parser.add_argument(
        "--every", help="such as '1 minute'; by default, take what is there and stop"
    )
    live_parser.add_argument("--files-per-batch", type=int)
    live_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first start; default: the shuffle partitions",
    )
    load_parser = add_command("load", _load)
    load_parser.add_argument("kind", choices=["tasks", "stock"])
    load_parser.add_argument(
        "--inbox", required=True, help="holds a folder per country"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    run = Run(
        options.run_date,
        options.countries and tuple(options.countries),
        options.history_months,
    )
    sources = Sources(
        spark or build_session(),
        options.input,
        run.countries,
        checksums=options.checksums,
    )
    with scratch_scope():
        options.action(sources, run, options)
