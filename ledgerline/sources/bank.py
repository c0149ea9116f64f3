"""A bank snapshot: one Parquet table per entity, read with its declared schema.

Reading is lazy: a table is opened the first time a job touches it, so a job pays only for the tables
it uses, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DateType, StructField, StructType

from ledgerline.functions.codes import code
from ledgerline.schema import CODE_COLUMNS, KEPT_TABLES, TABLES

# Ledger-shaped tables may be stored in txn_month directories (first day of dot's month).
MONTH_PARTITIONED = frozenset({"txns", "txn_batch"})


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def _stored_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file its columns, read from the footer."""
    for batch in batches:
        files = batch.column("file").to_pylist()
        shapes = []
        for file in files:
            system, path = FileSystem.from_uri(file)
            stored = from_arrow_schema(pq.read_schema(path, filesystem=system), prefer_timestamp_ntz=True)
            shapes.append(json.dumps(_shape(stored)))
        yield pa.record_batch([pa.array(files, pa.string()), pa.array(shapes, pa.string())], ["file", "columns"])


def check_files(spark: SparkSession, folder: str, declared: StructType) -> None:
    """Refuse ``folder`` if the columns or types of any file in it differ from ``declared``.

    The footers are read by the executors.  On file systems that only Spark can open, its merged schema
    is compared instead, which doesn't show a column that just some files lack."""
    files = spark.read.schema(declared).parquet(folder).inputFiles()
    if len(files) < 2:
        return  # opening the table has compared it
    try:
        FileSystem.from_uri(files[0])
    except (pa.ArrowException, OSError):
        merged = spark.read.option("mergeSchema", "true").parquet(folder).schema
        wrong = None if set(_shape(declared)) >= set(_shape(merged)) - {("txn_month", "date")} else (folder, merged.simpleString())
    else:
        names = spark.createDataFrame([(f,) for f in files], "file string")
        stored = names.repartition(min(len(files), 1000)).mapInArrow(_stored_columns, "file string, columns string")
        wrong = stored.filter(F.col("columns") != json.dumps(_shape(declared))).first()
    if wrong:
        raise SchemaMismatch(f"{wrong[0]}: stored columns {wrong[1]} differ from the declared {declared.simpleString()}")


def normalise_codes(df: DataFrame) -> DataFrame:
    """Trim trailing blanks from and upper-case every code column present; other columns untouched."""
    return df.select(
        *[code(c).alias(c) if c in CODE_COLUMNS else F.col(c) for c in df.columns]
    )


class Bank:
    """Lazy accessor for the tables of one bank snapshot stored at ``path``.

    ``normalise=True`` returns every code column trimmed and upper-cased.  Operators compare codes
    through :func:`ledgerline.functions.code`, so they give the same answers either way; the flag
    only changes how codes are printed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        normalise: bool = False,
        locations: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.normalise = normalise
        self._locations = dict(locations or {})
        self._frames: dict[str, DataFrame] = {}
        self._frames_replaced: set[str] = set()

    def location(self, name: str) -> str:
        return self._locations.get(name, f"{self.path}/{name}.parquet")

    def parts(self, name: str) -> list[list]:
        """Folders that make up table ``name``, each with the months whose rows a later folder replaces.

        A run writes only what it changes, and records where the rest of each table lies."""
        listed = self.properties.get(f"parts.{name}")
        return json.loads(listed) if listed else [[self.location(name), []]]

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def checked(self, name: str) -> DataFrame:
        """Table ``name`` after comparing every one of its files with the declared schema."""
        table = self.table(name)
        for folder, _ in self.parts(name):
            check_files(self.spark, folder, TABLES[name])
        return table

    def has(self, name: str) -> bool:
        """Whether the snapshot holds table ``name``."""
        return self._if_stored(lambda: self.table(name)) is not None

    def _kept(self, name: str) -> DataFrame:
        """A table that only runs write; without rows in a bank that no run has written."""
        stored = self._if_stored(lambda: self.table(name))
        return self.spark.createDataFrame([], KEPT_TABLES[name]) if stored is None else stored

    #: Posted transactions kept apart from the ledger for their amount.
    high_value_txns = cached_property(lambda self: self._kept("high_value_txns"))
    #: Penalties debited so far, per account, rule and period; money paid back is negative.
    charges = cached_property(lambda self: self._kept("charges"))
    #: What the transactions of each account and month add up to, once months have been closed.
    month_nets = cached_property(lambda self: self._kept("month_nets"))

    @staticmethod
    def _if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return read()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def with_table(self, name: str, df: DataFrame, unique: bool = False) -> "Bank":
        """A copy of this bank in which ``name`` is replaced by ``df`` (e.g. a derived ledger);
        ``unique`` says that a derived ledger has one row per ``tno``."""
        other = Bank(self.spark, self.path, self.normalise, self._locations)
        other._frames = dict(self._frames)
        other._frames[name] = df
        other._frames_replaced = self._frames_replaced | ({name} if not unique else set())
        return other

    @cached_property
    def properties(self) -> dict[str, str]:
        """Facts a writer recorded about this snapshot (``_properties.parquet``: key, value), e.g.
        ``unique_tno`` when the ledger already holds one row per transaction."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/_properties.parquet").collect()
        except AnalysisException:
            return {}
        return {row["key"]: row["value"] for row in rows}  # a handful of rows

    @property
    def unique_tno(self) -> bool:
        """Whether ``txns`` is known to hold one row per ``tno`` (no de-duplication needed).  Only
        snapshots written by this library (ledger in ``txn_month`` directories) carry the fact."""
        if "txns" in self._frames_replaced or not self.month_partitioned:
            return False
        return self.properties.get("unique_tno") == "true"

    @property
    def month_partitioned(self) -> bool:
        """Whether the ledger is stored in ``txn_month`` directories."""
        return "txn_month" in self.txns.columns

    def _read(self, name: str) -> DataFrame:
        parts = self.parts(name)
        frames = [self._open(name, folder) for folder, _ in parts]
        if len(parts) > 1 and "dot" in frames[0].columns:
            month = F.trunc(F.col("dot").cast("date"), "month")
            frames = [df if "txn_month" in df.columns else df.withColumn("txn_month", month) for df in frames]
            frames = [
                df.filter(~F.coalesce(F.col("txn_month").cast("string"), F.lit("")).isin(replaced)) if replaced else df
                for df, (_, replaced) in zip(frames, parts)
            ]
        df = frames[0]
        for other in frames[1:]:
            df = df.unionByName(other)
        if name in KEPT_TABLES:
            df = df.select(*KEPT_TABLES[name].fieldNames())
        return normalise_codes(df) if self.normalise else df

    def _open(self, name: str, loc: str) -> DataFrame:
        if name in KEPT_TABLES:
            return self.spark.read.parquet(loc)
        declared = TABLES[name]
        try:
            stored = self.spark.read.parquet(loc).schema  # footer only; no data is read
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.createDataFrame([], declared)  # stored by month, without any row
        if name in MONTH_PARTITIONED and "txn_month" in stored.fieldNames():
            declared = StructType(declared.fields + [StructField("txn_month", DateType(), True)])
        if _shape(stored) != _shape(declared):
            raise SchemaMismatch(
                f"{loc}: stored columns {stored.simpleString()} differ from the declared "
                f"{declared.simpleString()}"
            )
        return self.spark.read.schema(declared).parquet(loc)

    regions = cached_property(lambda self: self.table("regions"))
    branches = cached_property(lambda self: self.table("branches"))
    products = cached_property(lambda self: self.table("products"))
    users = cached_property(lambda self: self.table("users"))
    accounts = cached_property(lambda self: self.table("accounts"))
    txns = cached_property(lambda self: self.table("txns"))
    txn_batch = cached_property(lambda self: self.table("txn_batch"))
    txn_amendments = cached_property(lambda self: self.table("txn_amendments"))
    status_changes = cached_property(lambda self: self.table("status_changes"))
    loans = cached_property(lambda self: self.table("loans"))


def load_bank(spark: SparkSession, path: str, normalise: bool = False) -> Bank:
    """Open the bank snapshot stored under ``path`` (one ``<table>.parquet`` per table)."""
    return Bank(spark, path, normalise=normalise)
