"""Job discovery. A job is a public function whose first parameters are ``spark, data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "parcelake.plans",
    "parcelake.analytics",
    "parcelake.models",
    "parcelake.streaming",
)


def jobs() -> dict[str, Job]:
    jobs_by_name = {}
    for package in map(import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), _is_job
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the exports, or None if it has none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
