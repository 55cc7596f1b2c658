"""Registry for looking up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from namesift.plans import (
    captures,
    clients,
    detection,
    graphs,
    ingest,
    learning,
    name_tree,
    names,
    reports,
    streams,
    suffixes,
    summaries,
    timeline,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    captures,
    ingest,
    names,
    suffixes,
    name_tree,
    clients,
    timeline,
    detection,
    graphs,
    summaries,
    learning,
    streams,
)


def list_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name and ordered by module."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
