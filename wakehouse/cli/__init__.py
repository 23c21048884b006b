"""Load, monitor and analyse fleet telemetry with Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakehouse.cli import loading, reading, upkeep
from wakehouse.cli.arguments import add_command, get_public_functions
from wakehouse.plans import plan_modules
from wakehouse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each public command function and a `run` subcommand for each plan."""
    parser = argparse.ArgumentParser("wakehouse", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of a result to print (default: 50)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    parser.add_argument(
        "--order-by",
        metavar="COLUMNS",
        help="sort a result by columns, joined by commas",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in get_public_functions(loading, reading, upkeep):
        add_command(subparsers, command.__name__.replace("_", "-"), command)

    run_parser = subparsers.add_parser(
        "run", help="Run a ready-made report or job over a warehouse or an export."
    )
    plan_subparsers = run_parser.add_subparsers(required=True, metavar="PLAN")
    for plan in get_public_functions(*plan_modules()):
        add_command(plan_subparsers, plan.__name__, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    command, max_rows, output_path, order_by = (
        options.pop(name) for name in ("command", "show", "save", "order_by")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakehouse").setLevel(logging.INFO)

    result = command(build_session(), **options)
    if isinstance(result, DataFrame):
        output_df = result.orderBy(*order_by.split(",")) if order_by else result
        if output_path:
            output_df.write.parquet(output_path)
        else:
            output_df.show(max_rows, truncate=False)
    elif result is not None:
        print(result)
