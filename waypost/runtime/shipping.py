"""Serialization of the helper modules that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
