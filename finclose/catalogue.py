"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, input_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from finclose import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default options, or None if it has no exact equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == [
        "spark",
        "input_dir",
    ] and not function.__name__.startswith("_")
