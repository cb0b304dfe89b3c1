"""The options that each command takes."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import fields

from cupel.cli import commands
from cupel.config import FORMATS
from cupel.jobs.catalog import discover_jobs, get_job_summary
from cupel.plans.runner import ALL_STAGES, MODES
from cupel.settings import LOG_LEVELS
from cupel.shop.demo_data import DemoSpec
from cupel.storage.lakehouse import ZONES
from cupel.storage.run_log import MAX_RETRIES, STAGES


def build_parser() -> ArgumentParser:
    """A parser that puts the chosen function of :mod:`cupel.cli.commands` into ``command``."""
    parser = ArgumentParser(
        prog="cupel", description="Refine source files into Bronze, Silver and Gold."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., None], *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_group in (*option_groups, _common):
            add_group(options)
        return options

    options = add(commands.generate, _output)
    options.add_argument("--output-dir", help="folder for the source files")
    options.add_argument(
        "--replace", action="store_true", help="move earlier source files to _replaced"
    )
    for size in fields(DemoSpec):
        options.add_argument(
            f"--{size.name}",
            type=int,
            help=f"{size.default} unless the settings say otherwise",
        )

    options = add(commands.inspect, _output)
    options.add_argument("what", choices=commands.INSPECTIONS)
    _source(options)

    options = add(commands.configure, _source)
    options.add_argument("--name", help="the dataset's name, if not the file's")
    options.add_argument(
        "--key", nargs="*", help="the key columns, instead of the drafted ones"
    )
    options.add_argument(
        "--require", nargs="*", help="the required columns, instead of the drafted ones"
    )

    options = add(commands.run, _lake, _datasets)
    options.add_argument("--stage", choices=(*STAGES, ALL_STAGES), default=ALL_STAGES)
    options.add_argument(
        "--mode", choices=MODES, help="user mode needs a config and ends at Silver"
    )
    options.add_argument(
        "--generate",
        action="store_true",
        help="first generate the demo's sources afresh",
    )
    options.add_argument("--run-id", help="give an unfinished run's id to resume it")
    options.add_argument(
        "--retries", type=int, choices=range(MAX_RETRIES + 1), default=MAX_RETRIES
    )
    options.add_argument(
        "--retry-delay", type=float, default=120, help="seconds between attempts"
    )

    options = add(commands.stream, _lake, _datasets)
    options.add_argument("load", choices=commands.STREAMING_LOADS)
    options.add_argument(
        "--poll", help="keep running and look for files this often, as in '1 minute'"
    )
    options.add_argument("--run-id", help="the run that the stored rows name")

    options = add(commands.partition, _lake, _datasets)
    options.add_argument(
        "--month",
        action="append",
        help="replace only this month, as yyyy-MM; may be repeated",
    )

    options = add(commands.compact, _lake)
    options.add_argument("zone", choices=ZONES)
    options.add_argument("table")

    add(commands.sql, _lake, _output).add_argument(
        "query", help="a statement, or the path of a .sql file"
    )
    add(commands.audit, _lake, _output)
    add(commands.serve, _lake, _output)

    options = add(commands.job, _output)
    options.add_argument("name", choices=discover_jobs(), metavar="NAME")
    options.add_argument(
        "--data",
        required=True,
        help="root of a lakehouse, or a folder of Parquet extracts",
    )
    options.add_argument(
        "--store-in", help="folder for the tables or files that the job stores"
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {get_job_summary(job)}" for name, job in discover_jobs().items()
    )
    return parser


def _common(options: ArgumentParser) -> None:
    options.add_argument(
        "--settings", help="YAML file with zone paths and other defaults"
    )
    options.add_argument("--log-level", choices=LOG_LEVELS)


def _lake(options: ArgumentParser) -> None:
    options.add_argument(
        "--lake",
        help="root folder of the lakehouse; needed unless the settings place every zone",
    )


def _datasets(options: ArgumentParser) -> None:
    options.add_argument(
        "--config", help="YAML file with dataset configs, instead of the demo shop's"
    )
    options.add_argument(
        "--source-dir", help="folder against which relative source paths are resolved"
    )
    options.add_argument(
        "--dataset", action="append", help="take only this dataset; may be repeated"
    )


def _source(options: ArgumentParser) -> None:
    options.add_argument("path", help="a file, a folder or a glob pattern")
    options.add_argument(
        "--format", choices=FORMATS, help="needed unless the path's ending tells"
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    options.add_argument("--rows", type=int, default=50, help="how many rows to show")
