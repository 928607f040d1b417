"""Look up jobs by name and load the SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "streams",
    "topics",
    "tracker",
    "replay",
    "collection",
    "documents",
    "feed",
    "learning",
)


def get_jobs_in_area(area: str) -> dict[str, Job]:
    """Return the public functions defined in an area's ``jobs`` module, keyed by name."""
    module = import_module(f"tidemark.plans.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_jobs_in_area(area).items()}


def load_expected_sql(job: Job) -> str | None:
    """Read the job's ``<job>.sql`` file. Return None if it has none, as with jobs that have no exact result."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
