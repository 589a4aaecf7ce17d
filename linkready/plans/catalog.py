"""Catalog of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from linkready.plans import (
    cleaning,
    evaluation,
    files,
    linkage,
    nicknames,
    people,
    quality,
    streams,
    summaries,
    upkeep,
)
from linkready.streaming import StreamJob

_PLAN_MODULES = (
    cleaning,
    files,
    quality,
    nicknames,
    upkeep,
    linkage,
    people,
    evaluation,
    summaries,
)


def get_batch_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs, keyed by function name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in _get_public_functions(module).items()
    }


def get_streaming_plans() -> dict[str, Callable[..., StreamJob]]:
    """Return all streaming job factories, keyed by function name."""
    return _get_public_functions(streams)


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
