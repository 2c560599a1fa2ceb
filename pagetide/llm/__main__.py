"""Run a corpus job from the command line: ``python -m pagetide.llm <job> <source folder> <output folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pagetide.llm import queries
from pagetide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its report as Parquet."""
    parser = argparse.ArgumentParser(
        prog="pagetide.llm", description="Prepare documents for training."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        parameters = list(inspect.signature(job).parameters)
        if parameters[:2] == ["spark", "source"]:
            command = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.set_defaults(job=job)
            command.add_argument("source", help="the folder that holds the tables")
            command.add_argument("output", help="a new folder for the report")
            for option in parameters[2:]:
                command.add_argument(f"--{option.replace('_', '-')}")

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(build_session(f"pagetide {job.__name__}"), **options).write.parquet(output)


if __name__ == "__main__":
    main()
