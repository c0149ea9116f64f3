"""Customers, delete requests and the balance history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import customers as cu
from ledgerline.operators import deletes as de
from ledgerline.operators import statements as st
from ledgerline.plans import pipelines as jp
from ledgerline.plans import reports as jrep
from ledgerline.sources.bank import load_bank
from tests.compare import assert_same_rows, assert_schema


@pytest.fixture(params=["regular", "odd"])
def bank_data(request):
    kind = "sf" if request.param == "regular" else "odd"
    return request.getfixturevalue(f"{kind}_dir"), request.getfixturevalue(f"duck_{kind}")


def test_customers(spark, bank_data, tmp_path):
    path, con = bank_data
    customers = jp.customer_master_run(spark, path, out=f"{tmp_path}/out")
    assert_schema(customers, "name string, accounts bigint, open_accounts bigint, products bigint, branches bigint, "
                             "cbal decimal(38,4), ubal decimal(38,4), txn_count bigint, last_dot timestamp_ntz")
    assert_same_rows(customers, con, cu.CUSTOMERS_SQL)
    links = spark.read.parquet(f"{tmp_path}/out/customer_accounts.parquet")
    assert links.count() == links.select("acid").distinct().count() == customers.agg(F.sum("accounts")).first()[0]
    assert links.join(customers, "name", "left_anti").count() == 0


def test_delete_requests(spark, bank_data, tmp_path):
    path, con = bank_data
    outcomes = jp.delete_masters_run(spark, path, out=f"{tmp_path}/out")
    assert_schema(outcomes, "request int, entity string, record_key string, children bigint, outcome string")
    assert_same_rows(outcomes, con, de.DELETE_MASTERS_SQL)


def test_a_deleted_branch_frees_its_region(spark, tmp_path):
    """Made-up tables: region 1 has only branch A, and region 2 has branch B, which has an account."""
    from ledgerline.schema import TABLES

    tables = {"regions": [(1, "North"), (2, "South")], "branches": [("a ", None, 1), ("B", None, 2)],
              "accounts": [(7, None, None, "b", "SB", None, None, None, None)]}
    for name in ("regions", "branches", "products", "users", "accounts", "txns"):
        spark.createDataFrame(tables.get(name, []), TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    requests = [("regions", [1, 2]), ("branches", ["A", "B"]), ("branches", ["A"]), ("regions", [1])]
    outcomes, remaining = de.delete_masters(load_bank(spark, str(tmp_path)), requests)
    assert [(r.request, r.record_key, r.children, r.outcome) for r in outcomes.collect()] == [
        (1, "1", 1, "BLOCKED"), (1, "2", 1, "BLOCKED"), (2, "A", 0, "HELD"), (2, "B", 1, "BLOCKED"),
        (3, "A", 0, "DELETED"), (4, "1", 0, "DELETED"),
    ]
    assert [r.rid for r in remaining["regions"].collect()] == [2]
    assert [r.brid for r in remaining["branches"].collect()] == ["B"]


def test_monthly_balances(spark, bank_data):
    path, con = bank_data
    months = jrep.monthly_balances(spark, path)
    assert_schema(months, "acid bigint, month date, opening decimal(38,4), closing decimal(38,4), "
                          "lowest decimal(38,4), average decimal(38,4)")
    assert_same_rows(months, con, st.MONTHLY_BALANCES_SQL)


def test_monthly_balances_agree_with_statements(spark, sf_dir):
    december = jrep.monthly_balances(spark, sf_dir).filter("month = DATE '2023-12-01'")
    both = december.join(jrep.statement_summary(spark, sf_dir), "acid")
    assert both.count() == december.count()
    assert both.filter("opening <> opening_balance OR closing <> closing_balance OR lowest > average").count() == 0
