"""Business parameters of a run.

A parameter is taken, in order, from the keyword argument, from the Spark setting
``ledgerline.<name>`` (e.g. ``--conf ledgerline.as_of=2024-02-29 18:00:00``), or from
:data:`DEFAULTS`.  The defaults describe the standard month-end run: the business time ``as_of`` is
the end of the 31 January 2024 business day, the branch questions look at branch ``BR1``, and the
activity range is January 2024.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.changes import with_high_value
from ledgerline.sources.bank import load_bank

DEFAULTS: dict[str, str] = {
    "as_of": "2024-01-31 18:00:00",
    "brid": "BR1",
    "day": "2024-01-15",
    "start": "2024-01-01",
    "end": "2024-01-31",
}


def resolve(spark: SparkSession, name: str, value=None):
    if value is not None:
        return value
    setting = spark.conf.get(f"ledgerline.{name}", None)
    if setting:
        return setting
    return DEFAULTS[name]


def bank_job(operator: Callable[..., DataFrame], all_posted: bool = False) -> Callable[..., DataFrame]:
    """Turn ``operator(bank, ...)`` into ``job(spark, path, **params)``.

    ``all_posted`` is for operators on balances and charges, which need the high-value transactions that
    posting keeps apart from the ledger.

    Parameters without a default in the operator's signature are resolved with :func:`resolve`;
    the others keep the operator's defaults unless passed."""
    sig = inspect.signature(operator)
    needed = [
        n for n, p in list(sig.parameters.items())[1:]
        if p.default is inspect.Parameter.empty and n in DEFAULTS
    ]

    @functools.wraps(operator)
    def job(spark: SparkSession, path: str, **params) -> DataFrame:
        for name in needed:
            params[name] = resolve(spark, name, params.get(name))
        bank = load_bank(spark, path)
        return operator(with_high_value(bank) if all_posted else bank, **params)

    job.__doc__ = (operator.__doc__ or "") + "\n\nRuns over the bank snapshot at ``path``."
    job.is_bank_job = True
    return job
