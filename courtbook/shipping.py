"""Make task-side helper modules travel with the tasks that use them.

Functions that run inside Spark tasks (page extraction, per-group solvers) are
serialised by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the functions and classes of an imported module by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
