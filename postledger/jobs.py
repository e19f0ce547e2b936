"""Signature-based discovery of the jobs that run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from postledger import plans, streaming


def _is_folder_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    accepts_data_dir = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return accepts_data_dir and signature.return_annotation is DataFrame


@cache
def folder_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public ``(spark, data_dir)`` functions that return a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and _is_folder_job(function)
    }
