"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``source``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from kennelworks import plans, streaming

Job = Callable[..., DataFrame]

# Execution context parameters, which are not exposed as job options.
_CONTEXT_PARAMS = ("spark", "source", "warehouse", "pace")


@cache
def jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                ):
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "source",
                    ]:
                        registry[name] = member
    return registry


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding execution context parameters."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in _CONTEXT_PARAMS
    }
