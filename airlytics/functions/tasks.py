"""Serialization support for Python functions that run on Spark executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def runs_in_tasks(function: Function) -> Function:
    """Register a function's module for pickling by value, so executors don't need this package.

    The function may use helpers from its own module, but not from other modules in the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
