"""Job discovery for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pagetide import plans, streaming

Job = Callable[..., DataFrame | None]


def all_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
