"""Validate sales data, quarantine invalid rows and publish the rest."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from rowgate.commands import STREAMS, Commands
from rowgate.functions.grading import DEFAULT_THRESHOLDS
from rowgate.operators.checks import QualityError
from rowgate.queries import get_builtin_queries
from rowgate.sources.csv_headers import HeaderMode

logger = logging.getLogger("rowgate")


def _add_input_path_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sales-path", required=True, help="CSV file or folder of sales"
    )
    parser.add_argument(
        "--customers-path", required=True, help="CSV file or folder of customers"
    )


def _add_columns_arg(
    parser: ArgumentParser, choices: Collection[HeaderMode] = HeaderMode
) -> None:
    parser.add_argument(
        "--columns",
        type=HeaderMode,
        choices=choices,
        default=HeaderMode.STANDARD,
        help="how a file's columns are recognized (default: %(default)s)",
    )


def _lake(parser: ArgumentParser) -> None:
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--lake", help="folder of the layers and their logs")
    location_group.add_argument(
        "--logs-path", help="log folder that was given to refresh"
    )


def _add_data_dir_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")


def _rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--configured-rules", action="store_true", help="apply the rule table"
    )


def _limits(parser: ArgumentParser) -> None:
    for name, default in vars(DEFAULT_THRESHOLDS).items():
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=float, default=default, help="default: %(default)s"
        )


def _add_batch_bytes_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="input of one batch (default: 64 GiB)"
    )


def _rows(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to show (default: %(default)s)"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    _rows(parser)
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("rowgate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    refresh = add_command("refresh", _add_input_path_args, _add_columns_arg, _limits)
    for name in ("trusted", "quarantine", "logs"):
        refresh.add_argument(f"--{name}-path", required=True, help="output folder")
    refresh.add_argument(
        "--keep-last-good", action="store_true", help="publish no blocked run"
    )
    add_command("inspect", _add_input_path_args, _add_columns_arg, _rows)
    watch = add_command(
        "watch", _add_input_path_args, _lake, _add_batch_bytes_arg, _limits
    )
    _add_columns_arg(
        watch, [mode for mode in HeaderMode if mode != HeaderMode.INFERRED]
    )
    watch.add_argument(
        "--gated", action="store_true", help="hold failed and critical files back"
    )

    publish = add_command("publish", _add_data_dir_arg, _lake, _rules, _limits)
    publish.add_argument(
        "--quarantine-repeats", action="store_true", help="reject repeated ids"
    )
    load = add_command("load", _add_data_dir_arg, _lake, _rules)
    load.add_argument(
        "--until", type=datetime.fromisoformat, help="load only earlier arrivals"
    )
    backfill = add_command("backfill", _add_data_dir_arg, _lake, _rules)
    for name in ("first", "last"):
        backfill.add_argument(f"--{name}-month", required=True, metavar="yyyy-MM")
    correct = add_command("correct", _add_data_dir_arg, _lake, _rules)
    correct.add_argument(
        "--quarantine-only", action="store_true", help="change no trusted sale"
    )
    add_command("reenrich", _add_data_dir_arg, _lake)
    add_command("customers", _add_data_dir_arg, _lake)
    add_command(
        "stream", _add_data_dir_arg, _lake, _add_batch_bytes_arg, _limits
    ).add_argument("name", choices=STREAMS)

    add_command("report", _lake, _add_output_arg).add_argument(
        "by", nargs="+", help="columns to group by"
    )
    add_command("history", _lake, _add_output_arg)
    add_command("sql", _lake, _add_output_arg).add_argument("statement")
    add_command("register", _lake).add_argument("--database", required=True)
    add_command("compact", _lake)
    unused = add_command("unused", _lake)
    unused.add_argument(
        "--keep-runs", type=int, default=10, help="default: %(default)s"
    )

    query_name_kwargs = {"choices": get_builtin_queries(), "metavar": "name"}
    add_command("query", _add_data_dir_arg, _add_output_arg).add_argument(
        "name", **query_name_kwargs
    )
    add_command("queries").add_argument("name", nargs="?", **query_name_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a quality check fails or the rejection rate is too high."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        getattr(Commands(args), args.command)()
    except QualityError as error:
        logger.error("%s", error)
        return 1
    return 0
