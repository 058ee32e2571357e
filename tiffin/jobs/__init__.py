"""Built-in jobs. Each takes a session and a folder of source tables, and returns a DataFrame.

Jobs that write tables use a new warehouse inside ``spark.checkpoint.dir``, so they can be run on
any export without affecting an existing warehouse: to test a load, audit one, or replay
historical data.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs(package: str = __name__) -> dict[str, Job]:
    """Return the package's functions that require just ``spark`` and ``data_dir``, keyed by name."""
    modules = pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    )
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
