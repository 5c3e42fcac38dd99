"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command exits with status 1 if a build fails its data quality checks, the sessions table is stale,
or the lake rejects the operation.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.cli import building, loading, reading, repairing, streams
from footfall.cli.commands import collect_commands, instant
from footfall.jobs.gold import FailedBuildError
from footfall.operators.merge import DuplicateKeyError, SchemaChangeError
from footfall.runtime import build_session, reclaiming
from footfall.sources.commits import ConcurrentWriteError
from footfall.sources.lake import Lake
from footfall.sources.storage import UnsafeLocationError
from footfall.sources.table import UnsafeRollbackError

log = logging.getLogger("footfall")

SHOWN_ROWS = 100

_EXPECTED_ERRORS = (
    ConcurrentWriteError,
    DuplicateKeyError,
    FailedBuildError,
    LookupError,
    UnsafeRollbackError,
    SchemaChangeError,
    UnsafeLocationError,
    building.StaleSourceError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, write or show its report if it has one, and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    handler = args.pop("run")
    now = args.pop("now")
    output_path = args.pop("output", None)
    locations = [
        args.pop(name) for name in ("lake", "silver_database", "gold_database")
    ]
    lake = Lake(spark or build_session(), *locations)
    with reclaiming(lake.spark):
        try:
            report_df = handler(lake.at(now) if now else lake, **args)
        except _EXPECTED_ERRORS as exc:
            log.error("%s", exc)
            return 1
        if output_path:
            report_df.write.parquet(output_path)
        elif report_df is not None:
            report_df.show(SHOWN_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument("--lake", required=True, help="the location of the lake")
    for layer in ("silver", "gold"):
        parser.add_argument(
            f"--{layer}-database", default=layer, help="a name or a full location"
        )
    parser.add_argument("--now", type=instant, help="run on behalf of this time")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in collect_commands(loading, building, reading, repairing, streams):
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(run=command.run)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser
