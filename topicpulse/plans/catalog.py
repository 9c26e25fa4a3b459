"""Catalog of the jobs by name, for the command line and the tests.

A job is a public function of a plan module that needs no arguments but ``(spark, tables_dir)``.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame

from topicpulse.plans import audits, basic, discovery, live, logs, polls, publishing, sentiment, sink_log, streams, text, threads


def _jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    own = {n: f for n, f in vars(module).items() if isfunction(f) and f.__module__ == module.__name__ and n[0] != "_"}
    needed = lambda f: [n for n, p in signature(f).parameters.items() if p.default is p.empty]
    return {n: f for n, f in own.items() if needed(f) == ["spark", "tables_dir"]}


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (basic, sentiment, text, threads, discovery, logs, polls, sink_log, audits, publishing, streams, live)
    for name, job in _jobs(module).items()
}
