"""Job registry, used by the CLI and other callers to list and look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from doorgrid.plans import (
    canvass,
    cutting,
    grid,
    intake,
    learning,
    live,
    maintenance,
    outreach,
    repair,
    reporting,
)

JOB_MODULES = (
    intake,
    grid,
    cutting,
    repair,
    outreach,
    maintenance,
    reporting,
    canvass,
    live,
    learning,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a job module, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
