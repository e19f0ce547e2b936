"""Distribute Python task code to the executors."""

import sys

from pyspark import cloudpickle


def register_modules_by_value(*module_names: str) -> None:
    """Register modules for pickling by value, so executors do not need this package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
