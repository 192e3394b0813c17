"""Registry of all jobs and reports, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallybarn import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that require only ``spark`` and ``source_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required_params = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and required_params == ["spark", "source_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
