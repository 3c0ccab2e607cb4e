"""Command-line interface. Run with `python -m keyloom COMMAND ...` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark import SparkContext
from pyspark.sql import SparkSession

from keyloom import jobs
from keyloom.config import ConfigError, RunConfig, parse_config
from keyloom.functions.times import parse_day_start
from keyloom.plans.loads.catch_up import catch_up, catch_up_stores
from keyloom.session import build_context, build_session
from keyloom.sources import files
from keyloom.sources.outputs import Outputs
from keyloom.sources.table import Table
from keyloom.streaming.runner import Pace

log = logging.getLogger(__name__)

_USAGE_ERROR = 2
_PARSERS = {bool: lambda text: text.lower() == "true", int: int, float: float, str: str}

# These parameters have defaults that only suit the sample tables, so real runs must set them explicitly.
_SAMPLE_DEFAULTS = ("day", "load_time", "secret")

_CONFIG_HELP = "the configuration file, on any file system that Spark can read"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Nothing is written if the arguments or config are invalid; job errors propagate."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keyloom").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ConfigError as error:
        log.error("%s", error)
        return _USAGE_ERROR
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keyloom",
        description="Build and maintain the index and the profile table.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--source", required=True, help="a folder of tables, or catalog:DATABASE"
    )
    io_parser.add_argument(
        "--out", required=True, help="the folder to publish tables in"
    )
    io_parser.add_argument(
        "--hive",
        action="store_true",
        help="use the site's Hive metastore as the catalog",
    )

    daily_cmd = commands.add_parser("daily", help="load one day of the feeds")
    daily_cmd.add_argument("day", type=_day, help="yyyyMMdd")
    daily_cmd.add_argument("config", help=_CONFIG_HELP)
    daily_cmd.set_defaults(run=_daily)

    backfill_cmd = commands.add_parser("backfill", help="load the whole history")
    backfill_cmd.add_argument(
        "date", nargs="?", help="ignored; lets a scheduler call both runs alike"
    )
    backfill_cmd.add_argument("config", help=_CONFIG_HELP)
    backfill_cmd.set_defaults(run=_backfill)

    catch_up_cmd = commands.add_parser(
        "catch-up", parents=[io_parser], help="load all missed days into both stores"
    )
    catch_up_cmd.add_argument(
        "--devices-only",
        action="store_true",
        help="fill only the table device_profiles",
    )
    catch_up_cmd.add_argument("--max-days", type=int, help="stop after this many days")
    catch_up_cmd.set_defaults(run=_catch_up)

    job_cmd = commands.add_parser(
        "job", parents=[io_parser], help="run any job by name"
    )
    job_cmd.add_argument(
        "name",
        choices=jobs.__all__,
        metavar="name",
        help="one of those that `list` shows",
    )
    job_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, or NAME=@FILE",
    )
    job_cmd.add_argument(
        "--every",
        help="keep a stream running, with a batch at this interval, such as '5 minutes'",
    )
    job_cmd.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of a feed that a stream takes at a time",
    )
    job_cmd.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    job_cmd.set_defaults(run=_job)

    list_cmd = commands.add_parser("list", help="show all jobs, or describe one")
    list_cmd.add_argument("name", nargs="?", choices=jobs.__all__, metavar="name")
    list_cmd.set_defaults(run=_list)

    unused_cmd = commands.add_parser(
        "unused", help="show the data folders that a table no longer needs"
    )
    unused_cmd.add_argument("table", help="the folder of a published table")
    unused_cmd.set_defaults(run=_unused)
    return parser


def _day(text: str) -> str:
    try:
        parse_day_start(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _daily(arguments: argparse.Namespace) -> None:
    spark, config = _load_session_and_config(
        f"keyloom daily {arguments.day}", arguments.config
    )
    jobs.daily_run(
        spark,
        config.source,
        config.out,
        arguments.day,
        config.index,
        config.profile,
        config.sender,
    ).show()


def _backfill(arguments: argparse.Namespace) -> None:
    spark, config = _load_session_and_config("keyloom backfill", arguments.config)
    jobs.backfill_run(
        spark, config.source, config.out, config.index, config.profile, config.sender
    ).show()


def _catch_up(arguments: argparse.Namespace) -> None:
    spark = build_session("keyloom catch-up", hive=arguments.hive)
    catch_up_fn = catch_up if arguments.devices_only else catch_up_stores
    loaded_days = catch_up_fn(
        spark, arguments.source, arguments.out, arguments.max_days
    )
    log.info("loaded %d days: %s", len(loaded_days), ", ".join(loaded_days))


def _job(arguments: argparse.Namespace) -> None:
    """Run a job by name. Jobs that write their own output receive `--out`; other results are published there."""
    spark = build_session(f"keyloom {arguments.name}", hive=arguments.hive)
    job = getattr(jobs, arguments.name)
    job_params = inspect.signature(job).parameters
    job_kwargs = dict(
        _parse_parameter(spark, job, setting) for setting in arguments.set
    )
    for name in _SAMPLE_DEFAULTS:
        if (
            name in job_params
            and job_params[name].default is not None
            and name not in job_kwargs
        ):
            raise ConfigError(f"{arguments.name} needs --set {name}=...")
    if "pace" in job_params:
        job_kwargs["pace"] = Pace(arguments.files_per_batch, arguments.every)
    if "out" in job_params:
        result = job(spark, arguments.source, arguments.out, **job_kwargs)
    else:
        result = (
            Outputs(spark, arguments.out)
            .table(arguments.name)
            .replace(job(spark, arguments.source, **job_kwargs))
        )
    if arguments.show:
        result.show(arguments.show)


def _list(arguments: argparse.Namespace) -> None:
    if not arguments.name:
        for name in jobs.__all__:
            print(f"{name}\n    {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return
    job = getattr(jobs, arguments.name)
    print(inspect.getdoc(job), end="\n\n")
    for name in _get_parameter_parsers(job):
        print(
            f"--set {name}=... (default {inspect.signature(job).parameters[name].default})"
        )


def _unused(arguments: argparse.Namespace) -> None:
    for folder in Table(
        build_session("keyloom unused"), arguments.table
    ).unused_folders():
        print(folder)


def _load_session_and_config(
    app_name: str, path: str
) -> tuple[SparkSession, RunConfig]:
    config = parse_config(_read_file(build_context(app_name), path))
    return build_session(app_name, hive=config.hive), config


def _read_file(spark: SparkSession | SparkContext, path: str) -> str:
    if not files.exists(spark, path):
        raise ConfigError(f"there is no file {path}")
    return files.read_text(spark, path)


def _get_parameter_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    """Map each job parameter that can be set from the command line to its parser."""
    parsers = {}
    for name, parameter in inspect.signature(job).parameters.items():
        supported_types = [
            t
            for t in get_args(parameter.annotation) or [parameter.annotation]
            if t in _PARSERS
        ]
        if supported_types and name not in ("source", "out"):
            parsers[name] = _day if name == "day" else _PARSERS[supported_types[0]]
    return parsers


def _parse_parameter(
    spark: SparkSession, job: Callable, setting: str
) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    parse = _get_parameter_parsers(job).get(name)
    if parse is None:
        raise ConfigError(f"{job.__name__} has no parameter {name!r} that can be set")
    value = (
        _read_file(spark, raw_value[1:]).rstrip("\n")
        if raw_value.startswith("@")
        else raw_value
    )
    try:
        return name, parse(value)
    except (ValueError, argparse.ArgumentTypeError) as error:
        raise ConfigError(f"{name} cannot be {raw_value!r}") from error
