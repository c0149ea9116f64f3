"""Delete requests on the master tables, each carried out whole or not at all.

A record that other rows still name cannot go, and then no other record of its request goes either.
Requests are judged in order: each sees the tables as the earlier ones left them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import code
from ledgerline.operators.base import ledger
from ledgerline.operators.oracle_sql import with_base

#: Key column of each master table from which records can be deleted.
MASTER_KEYS = {"regions": "rid", "branches": "brid", "products": "pid", "users": "uid"}

#: Per table, the columns that name master records, with the table they name.
REFERENCES = {
    "branches": {"regions": "rid"},
    "accounts": {"branches": "brid", "products": "pid"},
    "txns": {"branches": "brid", "users": "uid"},
}

OUTCOMES = "request int, entity string, record_key string, children long, outcome string"


def _key(column: str) -> Column:
    return code(F.col(column).cast("string"))


def _children(bank, table: str, asked: dict[str, list[str]]) -> DataFrame:
    """How many rows of ``table`` name each requested record, in one pass over its columns."""
    named = {parent: F.when(_key(fk).isin(asked[parent]), _key(fk)) for parent, fk in REFERENCES[table].items()}
    wanted = reduce(or_, [key.isNotNull() for key in named.values()])
    if table == "txns":
        rows = ledger(bank, list(REFERENCES[table].values()), wanted)
    else:
        rows = bank.table(table).filter(wanted)
    pairs = F.array(*[F.struct(F.lit(p).alias("entity"), key.alias("record_key")) for p, key in named.items()])
    return rows.select(F.inline(pairs)).filter(F.col("record_key").isNotNull()).groupBy("entity", "record_key").count()


def delete_masters(bank, requests: Sequence[tuple[str, Sequence]]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Judge ``requests``, pairs of a master table and the keys to delete from it.

    Returns the outcomes, one row per request and record ('ABSENT', 'BLOCKED' by its children, 'HELD'
    by another blocked record of the request, or 'DELETED'), and the four tables without the deleted
    records.  Only counts for the requested records reach the driver."""
    requests = [(entity, list(dict.fromkeys(str(k).rstrip(" ").upper() for k in keys))) for entity, keys in requests]
    asked = {entity: sorted({k for e, keys in requests if e == entity for k in keys}) for entity in MASTER_KEYS}

    counted = reduce(DataFrame.unionByName, [_children(bank, table, asked) for table in REFERENCES])
    children = Counter()
    for row in counted.collect():
        children[row["entity"], row["record_key"]] += row["count"]

    # Deleting a branch also frees the region that it names.
    stored: dict[tuple[str, str], list] = {}
    for entity, key in MASTER_KEYS.items():
        region = _key("rid") if entity == "branches" else F.lit(None).cast("string")
        found = bank.table(entity).filter(_key(key).isin(asked[entity]))
        for row in found.groupBy(_key(key).alias("key"), region.alias("region")).count().collect():
            stored.setdefault((entity, row["key"]), []).append((row["region"], row["count"]))

    outcomes, deleted = [], {entity: [] for entity in MASTER_KEYS}
    for number, (entity, keys) in enumerate(requests, 1):
        present = {k for k in keys if (entity, k) in stored}
        blocked = {k for k in present if children[entity, k] > 0}
        for k in keys:
            if k not in present:
                outcomes.append((number, entity, k, 0, "ABSENT"))
                continue
            outcome = "BLOCKED" if k in blocked else "HELD" if blocked else "DELETED"
            outcomes.append((number, entity, k, children[entity, k], outcome))
            if outcome == "DELETED":
                deleted[entity].append(k)
                for region, rows in stored.pop((entity, k)):
                    children["regions", region] -= rows

    remaining = {
        entity: bank.table(entity).filter(~F.coalesce(_key(key).isin(deleted[entity]), F.lit(False)))
        for entity, key in MASTER_KEYS.items()
    }
    return bank.spark.createDataFrame(outcomes, OUTCOMES), remaining


DELETE_MASTERS_SQL = with_base("""
, asked(request, entity, record_key) AS (VALUES
  (1, 'regions', '1'), (1, 'regions', '7'), (2, 'regions', '7'), (2, 'regions', '99'),
  (3, 'products', 'SB'), (3, 'products', 'ZZ'), (4, 'branches', 'BR1'), (4, 'branches', 'BR12'),
  (5, 'users', '100000'), (5, 'users', '99000001')),
listed AS (SELECT 'regions' AS entity, CAST(rid AS VARCHAR) AS k FROM regions
           UNION SELECT 'products', upper(rtrim(pid)) FROM products
           UNION SELECT 'branches', upper(rtrim(brid)) FROM branches
           UNION SELECT 'users', CAST(uid AS VARCHAR) FROM users),
refs AS (SELECT 'regions' AS entity, CAST(rid AS VARCHAR) AS k FROM branches
         UNION ALL SELECT 'products', upper(rtrim(pid)) FROM accounts
         UNION ALL SELECT 'branches', upper(rtrim(brid)) FROM accounts
         UNION ALL SELECT 'branches', upper(rtrim(brid)) FROM ledger
         UNION ALL SELECT 'users', CAST(uid AS VARCHAR) FROM ledger),
counts AS (SELECT entity, k, count(*) AS n FROM refs GROUP BY ALL),
judged AS (SELECT a.*, l.k IS NOT NULL AS present, CASE WHEN l.k IS NULL THEN 0 ELSE coalesce(c.n, 0) END AS children
           FROM asked a LEFT JOIN listed l ON l.entity = a.entity AND l.k = a.record_key
           LEFT JOIN counts c ON c.entity = a.entity AND c.k = a.record_key),
alone AS (SELECT *, CASE WHEN NOT present THEN 'ABSENT' WHEN children > 0 THEN 'BLOCKED'
                         WHEN max(children) OVER (PARTITION BY request) > 0 THEN 'HELD' ELSE 'DELETED' END AS outcome
          FROM judged)
SELECT request, entity, record_key, children,
       CASE WHEN EXISTS (SELECT 1 FROM alone b WHERE b.entity = a.entity AND b.record_key = a.record_key
                         AND b.request < a.request AND b.outcome = 'DELETED') THEN 'ABSENT' ELSE outcome END AS outcome
FROM alone a""")
