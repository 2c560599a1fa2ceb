"""Run a job from the command line: ``python -m pagetide <job> <source folder> --output <state folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pagetide.catalog import Job, all_jobs
from pagetide.session import build_session
from pagetide.settings import Settings
from pagetide.sources.live import LiveTransport

_OPTION_TYPES = {"int": int, "float": float, "str": str}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, once or at an interval, and show the first rows of its report."""
    options = vars(_build_parser().parse_args(argv))
    job, master, num_rows, interval = (
        options.pop(name) for name in ("job", "master", "show", "repeat")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    spark = build_session(f"pagetide {job.__name__}", master)
    while True:
        defaults = {"now": datetime.now(UTC)} if "now" in options else {}
        report = job(
            spark,
            **defaults
            | {name: value for name, value in options.items() if value is not None},
        )
        if num_rows:
            report.show(num_rows, truncate=80)
        if interval is None:
            return
        time.sleep(interval)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagetide", description="Load records from a paged, rate-limited web API."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in all_jobs().items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=inspect.getdoc(job)),
            job,
        )
    return parser


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _add_options(command: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    command.set_defaults(job=job)
    command.add_argument("source", help="the folder to read")
    if "output" in parameters:
        command.add_argument(
            "--output", required=True, help="the state folder that receives the changes"
        )
    if "now" in parameters:
        command.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="an ISO time; by default the current one",
        )
    if "settings" in parameters:
        command.add_argument(
            "--settings", type=_settings_file, help="a TOML file of settings"
        )
    if "transport" in parameters:
        live_kwargs = {
            "dest": "transport",
            "action": "store_const",
            "const": LiveTransport(),
        }
        command.add_argument("--live", **live_kwargs, help="call the real API")
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        type_name = parameter.annotation.removesuffix(" | None")
        if parameter.kind is parameter.KEYWORD_ONLY and type_name == "bool":
            command.add_argument(flag, action="store_true")
        elif parameter.kind is parameter.KEYWORD_ONLY and type_name in _OPTION_TYPES:
            command.add_argument(
                flag,
                type=_OPTION_TYPES[type_name],
                help=f"default: {parameter.default}",
            )
    command.add_argument("--master", help="a Spark master; by default the launcher's")
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the report to print",
    )
    command.add_argument(
        "--repeat",
        type=float,
        metavar="SECONDS",
        help="run again after each pause, without end",
    )
