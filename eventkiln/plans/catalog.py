"""Every job of the library by name, for command-line runs and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventkiln.plans import access, behavior, changes, clicks, fulfilment, logins, messages, orders, profiles, readings, words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: fn
    for module in (access, clicks, behavior, orders, fulfilment, readings, logins, messages, changes, profiles, words)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_")
}

# Expected-result SQL of the jobs that have it: the ``<JOB>_SQL`` constant beside each job.
EXPECTED_SQL: dict[str, str] = {
    name: getattr(__import__(fn.__module__, fromlist=["_"]), f"{name.upper()}_SQL")
    for name, fn in JOBS.items()
    if hasattr(__import__(fn.__module__, fromlist=["_"]), f"{name.upper()}_SQL")
}
