"""The library's jobs by name, for the tests."""

from __future__ import annotations

import importlib

JOB_MODULES = ["audit", "claims", "roster", "enrollment", "stays", "dashboard", "sketches", "clusters", "streams", "risk"]


def _collect() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        try:
            module = importlib.import_module(f"carelens.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(module):
            fn = getattr(module, attr)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not attr.startswith("_"):
                jobs.setdefault(attr, fn)
    return jobs


JOBS = _collect()
