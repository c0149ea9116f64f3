"""Dropping transactions that a stream has brought before, however long ago.

Transaction numbers rise almost without gaps, so the numbers seen so far are a few intervals.  Their state grows
with the gaps and not with the transactions, and never has to be forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Numbers are dealt to GROUPS groups in runs of RUN (powers of two); a group's runs follow each other without gaps.
#: Groups are many more than tasks, so that each task gets about as many transactions as any other.
GROUPS, RUN = 4096, 1024


def is_seen(seen: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number lies in an interval of ``seen``: rows of first and last number, in order and apart."""
    if not len(seen):
        return np.zeros(len(numbers), bool)
    at = np.searchsorted(seen[:, 0], numbers, "right") - 1
    return (at >= 0) & (numbers <= seen[np.maximum(at, 0), 1])


def with_numbers(seen: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``seen`` with ``numbers`` that it lacks, each given once; neighbours become one interval."""
    every = np.concatenate((seen, np.stack((numbers, numbers), axis=1)))
    every = every[np.argsort(every[:, 0], kind="stable")]
    ends = np.flatnonzero(every[1:, 0] > every[:-1, 1] + 1)
    return np.stack((every[np.concatenate(([0], ends + 1)), 0], every[np.append(ends, len(every) - 1), 1]), axis=1)


def _new_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if key[0] < 0:  # rows without a number
        yield from (frame.drop(columns=["_group", "_number"]) for frame in batches)
        return
    seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for frame in batches:
        numbers = frame["_number"].to_numpy(np.int64)
        new = ~is_seen(seen, numbers) & ~frame["_number"].duplicated().to_numpy()
        if new.any():
            seen = with_numbers(seen, numbers[new])
        yield frame[new].drop(columns=["_group", "_number"])
    state.update((seen.tobytes(),))


def first_arrivals(stream: DataFrame, key: str = "tno") -> DataFrame:
    """``stream`` without the rows whose ``key`` has arrived before; rows without one are all kept."""
    number = F.col(key)
    unnumbered = -1 - F.pmod(F.xxhash64(*stream.columns), F.lit(GROUPS))
    run = F.shiftright(number, RUN.bit_length() - 1)
    group = F.pmod(run, F.lit(GROUPS)).cast("long")
    within = F.shiftright(run, GROUPS.bit_length() - 1) * RUN + F.pmod(number, F.lit(RUN))
    # Values pass through Python as text, which keeps large numbers beside nulls exact.
    rows = stream.select(
        F.coalesce(group, unnumbered).alias("_group"), F.coalesce(within, F.lit(0)).cast("long").alias("_number"),
        *(F.col(c).cast("string").alias(c) for c in stream.columns),
    )
    new = rows.groupBy("_group").applyInPandasWithState(
        _new_rows, ", ".join(f"{c} string" for c in stream.columns), "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return new.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in stream.schema.fields))
