"""Physical-plan checks: date bounds reach the Parquet scan, columns are pruned, and no query
builds a Cartesian product or a nested-loop join."""

from __future__ import annotations

import pytest
from ledgerline.plans import questions as jq
from ledgerline.plans import reports as jrep
from ledgerline.plans import rules as jr
from ledgerline.plans import views as jv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


DATE_BOUNDED = {
    "recent_deposits": jq.recent_deposits,
    "heavy_withdrawals": jq.heavy_withdrawals,
    "branch_previous_month": jq.branch_previous_month,
    "today_totals": jq.today_totals,
    "busiest_product": jq.busiest_product,
    "holder_activity": jq.holder_activity,
    "repeat_withdrawals": jq.repeat_withdrawals,
    "busy_branches": jq.busy_branches,
    "top_user_today": jq.top_user_today,
    "heaviest_day_count": jq.heaviest_day_count,
    "average_amount": jq.average_amount,
    "month_type_account_totals": jv.month_type_account_totals,
    "statement_lines": jrep.statement_lines,
}


@pytest.mark.parametrize("name", sorted(DATE_BOUNDED))
def test_date_bounds_reach_the_scan(spark, sf_dir, name):
    plan = _plan(DATE_BOUNDED[name](spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "txns.parquet" in line]
    assert scans, plan
    assert all("GreaterThanOrEqual(dot," in s or "LessThan(dot," in s for s in scans), scans


ALL = {
    **DATE_BOUNDED,
    "extreme_balances": jq.extreme_balances,
    "second_extremes": jq.second_extremes,
    "branch_second_value": jq.branch_second_value,
    "branch_second_row": jq.branch_second_row,
    "top_branch_second_value": jq.top_branch_second_value,
    "all_txn_types": jq.all_txn_types,
    "rising_trend": jq.rising_trend,
    "all_products_holders": jq.all_products_holders,
    "away_same_region": jq.away_same_region,
    "orphans": jr.orphans,
    "excess_withdrawals": jr.excess_withdrawals,
    "inactive_account_txns": jr.inactive_account_txns,
}


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_cartesian_or_nested_loop_join(spark, sf_dir, name):
    plan = _plan(ALL[name](spark, sf_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(jq.recent_deposits(spark, sf_dir))
    scan = next(line for line in plan.splitlines() if "txns.parquet" in line)
    assert "ReadSchema: struct<tno:bigint,dot:timestamp_ntz,brid:string,txntype:string,txnamt:decimal(19,4)>" in scan


def test_branch_rank_is_limited_before_the_shuffle(spark, sf_dir):
    plan = _plan(jq.branch_second_row(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture
def split_small_partitions(spark):
    """Settings under which the busy account of a small bank counts as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
