"""Complete jobs. Each takes a session and the folder of input tables, and returns its result.

A job that stores something does so in a new workspace and never changes its inputs. Where SQL can
state a job's result, `sql/<job>.sql` does so for DuckDB, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name: the public functions of this package's modules."""
    found = {}
    for info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{info.name}")
        for name, value in vars(module).items():
            if inspect.isfunction(value) and value.__module__ == module.__name__:
                found[name] = value
    return {name: job for name, job in found.items() if not name.startswith("_")}


def expected_sql() -> dict[str, str]:
    """For each job that has one, a DuckDB query over the input tables that gives its result."""
    folder = resources.files(__name__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }
