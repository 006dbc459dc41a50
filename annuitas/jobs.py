"""Named jobs: every runnable job of :mod:`annuitas.plans` by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from annuitas.plans import actuarial, dashboard, experience, feed, files, generation, loads, monitoring, quality, streams

_MODULES = (dashboard, loads, feed, quality, actuarial, experience, files, monitoring, streams, generation)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan modules that take (spark, tables_folder) and return a DataFrame.

    Further parameters of a job all have defaults, see :func:`job_parameters`.
    """
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def job_parameters(job: Callable[..., DataFrame], given: dict[str, str]) -> dict[str, object]:
    """Parameters of ``job`` from text, typed like their defaults; lists are comma-separated."""
    defaults = {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}
    typed: dict[str, object] = {}
    for name, text in given.items():
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has {sorted(defaults) or 'none'}")
        if isinstance(defaults[name], list):
            typed[name] = text.split(",") if text else []
        else:
            typed[name] = type(defaults[name])(text)
    return typed
