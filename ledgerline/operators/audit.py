"""The nightly data-quality report: every integrity-rule violation across the bank's tables in one
table ``(rule, entity, record_key, detail)``.

The transactions are read twice: once to tag each with all rules that it breaks, and once to number
withdrawals and deposits.  Rules on the much smaller other tables are computed by their own operators.  A record that
breaks several relationships of the orphan rule is reported once, with every missing parent in ``detail``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import code
from ledgerline.operators import rules as r
from ledgerline.operators.base import account_master, ledger, per_row
from ledgerline.operators.skew import hour_chunk, ordered_running
from ledgerline.schema import CASH_DEPOSIT, CASH_WITHDRAWAL, OPEN

# Rule codes of the violations table: the bank's integrity-rule numbers and names.
RULE_CODES = {
    "unique_keys": "r01_unique_keys",
    "stale_cheque": "r03_stale_cheque",
    "inactive_account": "r04a_inactive_account",
    "daily_withdrawal_count": "r06_daily_withdrawal_count",
    "monthly_deposit_count": "r07_monthly_deposit_count",
    "cheque_details": "r08_cheque_details",
    "orphans": "r09b_orphans",
    "negative_amount": "r10_negative_amount",
    "txn_type": "r11_txn_type",
    "uncleared_balance": "r13a_uncleared_balance",
    "savings_minimum": "r14_savings_minimum",
}


#: Operations of the same kind that an account may have: withdrawals in a day, deposits in a month.
ALLOWED = 3


def _shape(df: DataFrame, rule: str, entity, key, detail) -> DataFrame:
    entity_col = F.lit(entity) if isinstance(entity, str) else entity
    return df.select(
        F.lit(RULE_CODES[rule]).alias("rule"),
        entity_col.alias("entity"),
        key.cast("string").alias("record_key"),
        detail.alias("detail"),
    )


def _parent(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """The distinct keys of a parent table, with a flag to find missing ones after an outer join."""
    return rows.select(key.alias(f"_{name}")).distinct().withColumn(f"_has_{name}", F.lit(True))


def txn_violations(bank) -> DataFrame:
    """Every rule that a transaction breaks by itself or by the records it names, found in one pass.

    Copies give equal rows, which are collapsed among the violations only."""
    status = account_master(bank, ["acid", "status"]).select(F.col("acid").alias("_acid"), code("status").alias("_status"))
    accounts = _parent(bank.accounts, F.col("acid"), "acid").join(status, "_acid", "left")
    rows = (
        bank.txns.select("tno", "acid", "dot", "brid", "uid", "txntype", "chqno", "chqdate", "txnamt")
        .join(per_row(accounts.withColumnRenamed("_acid", "acid")), "acid", "left")
        .join(_parent(bank.branches, code("brid"), "brid"), code("brid") == F.col("_brid"), "left")
        .join(_parent(bank.users, F.col("uid"), "uid"), F.col("uid") == F.col("_uid"), "left")
    )
    orphaned = [
        F.when(value.isNotNull() & F.col(f"_has_{name}").isNull(), F.concat(F.lit(f"txns.{name}="), value.cast("string")))
        for name, value in (("acid", F.col("acid")), ("brid", code("brid")), ("uid", F.col("uid")))
    ]
    found = {
        "stale_cheque": (r.stale_condition(), F.concat(F.lit("cheque dated "), F.col("chqdate").cast("string"))),
        "inactive_account": (
            F.col("_status").isNull() | (F.col("_status") != OPEN),
            F.concat(F.lit("account status "), F.coalesce("_status", F.lit("unknown"))),
        ),
        "cheque_details": (
            r.missing_cheque_condition(),
            F.concat_ws(", ", F.when(F.col("chqno").isNull(), "no cheque number"), F.when(F.col("chqdate").isNull(), "no cheque date")),
        ),
        "orphans": (F.size(F.array_compact(F.array(*orphaned))) > 0, F.concat(F.lit("missing parent "), F.concat_ws(", ", *orphaned))),
        "negative_amount": (F.col("txnamt") < 0, F.concat(F.lit("amount "), F.col("txnamt").cast("string"))),
        "txn_type": (r.invalid_type_condition(), F.concat(F.lit("type "), code("txntype"))),
    }
    tags = F.array(*(F.when(broken, F.struct(F.lit(RULE_CODES[rule]).alias("rule"), detail.alias("detail"))) for rule, (broken, detail) in found.items()))
    tagged = rows.select("tno", F.explode(F.array_compact(tags)).alias("t"))
    return tagged.select("t.rule", F.lit("txns").alias("entity"), F.col("tno").cast("string").alias("record_key"), "t.detail").distinct()


def count_violations(bank, allowed: int = ALLOWED) -> DataFrame:
    """Cash withdrawals of a day and deposits of a month beyond the ``allowed`` ones, numbered together."""
    kind = code("txntype")
    counted = kind.isin(CASH_WITHDRAWAL, CASH_DEPOSIT) & F.col("acid").isNotNull() & F.col("dot").isNotNull()
    is_withdrawal, day = F.col("kind") == CASH_WITHDRAWAL, F.col("dot").cast("date")
    rows = ledger(bank, ["acid", "dot", "txntype"], counted).withColumn("kind", kind)
    rows = rows.withColumn("period", F.when(is_withdrawal, day).otherwise(F.trunc(day, "month")))
    numbered = ordered_running(rows, ["acid", "kind", "period"], ["dot", "tno"], number="seq", chunk=hour_chunk("dot"))
    rule = F.when(is_withdrawal, RULE_CODES["daily_withdrawal_count"]).otherwise(RULE_CODES["monthly_deposit_count"])
    number = F.when(is_withdrawal, "withdrawal no. ").otherwise("deposit no. ")
    since = F.when(is_withdrawal, " on ").otherwise(" in ")
    return numbered.filter(F.col("seq") > allowed).select(
        rule.alias("rule"), F.lit("txns").alias("entity"), F.col("tno").cast("string").alias("record_key"),
        F.concat(number, F.col("seq").cast("string"), since, F.col("period").cast("string")).alias("detail"),
    )


def integrity_violations(bank) -> DataFrame:
    """All violations of the audit rules, one row per flagged record and rule."""
    dup = r.duplicate_keys(bank)
    orphans = (
        r.orphans(bank, ("accounts", "branches"))
        .withColumn("entity", F.split("relation", r"\.")[0])
        .groupBy("entity", "child_key")
        .agg(F.array_sort(F.collect_set(F.concat_ws("=", "relation", "missing"))).alias("_m"))  # <= 3
    )
    parts = [
        txn_violations(bank),
        count_violations(bank),
        _shape(dup, "unique_keys", F.col("entity"), F.col("key_value"),
               F.concat(F.lit("rows with this key: "), F.col("n").cast("string"))),
        _shape(orphans, "orphans", F.col("entity"), F.col("child_key"),
               F.concat(F.lit("missing parent "), F.array_join("_m", ", "))),
        _shape(r.uncleared_below_cleared(bank), "uncleared_balance", "accounts", F.col("acid"),
               F.concat(F.lit("ubal "), F.col("ubal").cast("string"), F.lit(" < cbal "),
                        F.col("cbal").cast("string"))),
        _shape(r.below_minimum(bank), "savings_minimum", "accounts", F.col("acid"),
               F.concat(F.lit("cbal "), F.col("cbal").cast("string"), F.lit(" under the "),
                        F.col("pid"), F.lit(" minimum"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
