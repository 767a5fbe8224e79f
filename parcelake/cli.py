"""Command-line interface to refresh the warehouse, ingest CSV files, and run SQL or jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelake import catalog
from parcelake.lakehouse import SETTINGS_PREFIX, Lakehouse
from parcelake.plans import adhoc, intake, reconciliation, refresh, steps
from parcelake.session import build_session
from parcelake.sources import inbox
from parcelake.sources.deliveries import (
    DEFAULT_FILE_PATTERN,
    CsvDelivery,
    ParquetDelivery,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if arguments.command == "run":
        try:
            arguments.options = _parse_job_options(
                catalog.jobs()[arguments.job], dict(arguments.options)
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelake").setLevel(logging.INFO)
    spark = build_session(
        {SETTINGS_PREFIX + name: value for name, value in arguments.settings}
    )
    if "folder" in arguments:
        arguments.folder = arguments.folder or spark.conf.get(
            f"{SETTINGS_PREFIX}input", None
        )
        if not arguments.folder:
            parser.error("give a folder, or set 'input'")
    result = arguments.action(spark, arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.parquet:
        source = ParquetDelivery(spark, arguments.folder)
    else:
        source = CsvDelivery(spark, arguments.folder, arguments.pattern)
    results = refresh.refresh(Lakehouse(spark), source, arguments.resume_at)
    return refresh.table_sizes(spark, results)


def _intake(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lake = Lakehouse(spark)
    landed = steps.land_files(lake, inbox.read_lines(spark, arguments.folder))
    rejected, accepted = intake.quarantine_lines(lake, landed)
    if arguments.refresh:
        refresh.refresh(lake, accepted)
    return rejected


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return reconciliation.reconcile(
        Lakehouse(spark), ParquetDelivery(spark, arguments.folder)
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return adhoc.run_query(Lakehouse(spark), arguments.question)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return catalog.jobs()[arguments.job](spark, arguments.folder, **arguments.options)


def _parse_job_options(
    job: catalog.Job, raw_options: dict[str, str]
) -> dict[str, object]:
    """Convert each option to the type annotated in the job's signature."""
    types = {
        p.name: p.annotation
        for p in list(inspect.signature(job).parameters.values())[2:]
    }
    if unknown := sorted(raw_options.keys() - types.keys()):
        raise ValueError(
            f"{job.__name__} has no option {unknown[0]}; it has {list(types)}"
        )
    return {
        name: date.fromisoformat(value) if types[name] is date else types[name](value)
        for name, value in raw_options.items()
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--set", dest="settings", help="a setting, such as root=URI", **key_value_kwargs
    )
    shared.add_argument("--output", help="write the result to this new Parquet folder")
    shared.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many of its rows"
    )

    parser = argparse.ArgumentParser(prog="parcelake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    command = commands.add_parser(
        "refresh", parents=[shared], help="rebuild the star schema"
    )
    command.add_argument("folder", nargs="?", help="the folder with the six exports")
    command.add_argument(
        "--pattern", default=DEFAULT_FILE_PATTERN, help="default: %(default)s"
    )
    command.add_argument(
        "--parquet", action="store_true", help="the exports are Parquet tables"
    )
    command.add_argument(
        "--resume-at", choices=refresh.STEP_NAMES, default=refresh.LANDING
    )
    command.set_defaults(action=_refresh)

    command = commands.add_parser(
        "intake", parents=[shared], help="land and check CSV files"
    )
    command.add_argument("folder", nargs="?", help="the folder with the CSV files")
    command.add_argument(
        "--refresh", action="store_true", help="then refresh from the sound lines"
    )
    command.set_defaults(action=_intake)

    command = commands.add_parser(
        "reconcile", parents=[shared], help="find stale gold rows"
    )
    command.add_argument(
        "folder", nargs="?", help="the folder with the exports as Parquet tables"
    )
    command.set_defaults(action=_reconcile)

    command = commands.add_parser("sql", parents=[shared], help="query the star schema")
    command.add_argument("question", help="Spark SQL over the facts and dimensions")
    command.set_defaults(action=_sql)

    command = commands.add_parser("run", parents=[shared], help="run a job")
    command.add_argument(
        "job", choices=catalog.jobs(), metavar="job", help="see 'jobs'"
    )
    command.add_argument(
        "folder", nargs="?", help="the folder with the exports as Parquet tables"
    )
    command.add_argument(
        "--with", dest="options", help="an option of the job", **key_value_kwargs
    )
    command.set_defaults(action=_run)
    return parser
