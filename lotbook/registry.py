"""Registry of jobs that run on a data directory. Each run_NAME(spark, data_dir) function is registered as NAME."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

_PACKAGES = ("lotbook.plans", "lotbook.jobs", "lotbook.streaming", "lotbook.models")
_ENTRY_POINT_PREFIX = "run_"


@cache
def named_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.startswith(_ENTRY_POINT_PREFIX):
                    jobs[name.removeprefix(_ENTRY_POINT_PREFIX)] = function
    return dict(sorted(jobs.items()))
