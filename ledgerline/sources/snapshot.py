"""Writing results as new, immutable snapshot directories.

Parquet tables cannot be updated in place, so every job that changes a table writes a complete new
version into a fresh directory and never overwrites a path it reads.  The root of those directories
is, in order: the ``ledgerline.output_dir`` setting, the cluster's ``spark.checkpoint.dir`` (a shared
file system on a cluster), or, in local mode only, the SQL warehouse directory.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    for key in ("ledgerline.output_dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set ledgerline.output_dir or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_snapshot_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A directory that no earlier run has used: ``<root>/<job>/<utc time>-<random>``."""
    if out:
        return out.rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/ledgerline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    distinct: bool = False,
    spread: bool = True,
) -> str:
    """Write ``df`` as Parquet at ``path`` (a new directory) and return the path.

    ``partition_by`` lays files out by those columns so later date-bounded reads prune whole
    directories; ``sort_within`` clusters each file for tighter min/max statistics.  ``distinct`` leaves out
    repeated rows, which the range partitioning has already brought together, so it needs no shuffle of its own.
    ``spread=False`` is for rows that come from files of such a layout: each task writes what it has read.
    """
    if partition_by and spread:
        # Range-partition on the directory columns plus the sort key: tasks stay balanced even
        # when one directory (say, one month) holds most rows, and each task writes into only a
        # few directories, so the file count stays close to the task count.
        df = df.repartitionByRange(*partition_by, *(sort_within or []))
    if distinct:
        df = df.distinct()
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
