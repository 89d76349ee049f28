"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from lakesync import jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions under :mod:`lakesync.jobs` that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_candidate = (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(member).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs_by_name[name] = member
    return jobs_by_name


def load_reference_sql(job: Job) -> str | None:
    """Read the DuckDB query from ``<job>.sql`` next to the job's module, or return None if it is missing.

    The query defines the job's expected output over the input tables. Tests compare the two results.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
