"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_MODULES = (
    "cupel.plans.jobs",
    "cupel.quality.jobs",
    "cupel.incremental.jobs",
    "cupel.matching.jobs",
    "cupel.reports.jobs",
    "cupel.estimates.jobs",
    "cupel.learning.jobs",
    "cupel.exploration.rules",
    "cupel.exploration.rows",
    "cupel.exploration.links",
    "cupel.exploration.values",
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take a ``data_dir`` or ``source`` parameter, keyed by name."""
    return {
        name: member
        for module in map(import_module, _MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and (takes(member, "data_dir") or takes(member, "source"))
    }


def takes(job: Job, parameter: str) -> bool:
    """Check whether a job accepts ``parameter``. Jobs that accept ``source`` can also run on a loaded warehouse."""
    return parameter in inspect.signature(job).parameters
