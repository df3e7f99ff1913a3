"""Job registry. Each job is a function ``run_<name>(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from mealmart import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Discover all jobs and return them sorted by name."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if name.startswith("run_") and leading_params == ["spark", "data_dir"]:
                    jobs_by_name[name.removeprefix("run_")] = function
    return dict(sorted(jobs_by_name.items()))
