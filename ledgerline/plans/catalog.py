"""All runnable jobs by name."""

from __future__ import annotations

import inspect

from ledgerline.plans import changes, ledger, pipelines, questions, reports, rules, streams, views


def _jobs(module) -> dict:
    """Jobs of a plans module: bank jobs made with ``bank_job`` and functions defined there."""
    found = {}
    for name, obj in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(obj):
            continue
        if getattr(obj, "is_bank_job", False) or obj.__module__ == module.__name__:
            found[name] = obj
    return found


JOBS: dict = {}
for _module in (changes, rules, ledger, views, questions, reports, pipelines, streams):
    JOBS.update(_jobs(_module))
