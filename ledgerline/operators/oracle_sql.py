"""Building blocks of the SQL restatements kept beside each query as an independent check.

Each ``*_SQL`` constant in the operator modules is a complete DuckDB query over views named like the
bank tables.  The common table expressions below restate the ledger and the account master.
"""

# Ledger: one row per tno (re-sent copies are identical); account master: exact copies collapsed and
# acids that still have several rows left out.
BASE_CTES = """
ledger AS (SELECT DISTINCT * FROM txns),
acc_distinct AS (SELECT DISTINCT * FROM accounts),
master AS (
  SELECT * FROM acc_distinct
  WHERE acid IN (SELECT acid FROM acc_distinct GROUP BY acid HAVING count(*) = 1)
)"""


def with_base(body: str) -> str:
    """Prefix a query that may define further CTEs (starting with a comma) with the base CTEs."""
    return "WITH " + BASE_CTES + body


def half_up_div(x: str, n: str, scale: int) -> str:
    """SQL for ``x / n`` rounded half away from zero to ``scale`` decimals, in exact integers.

    ``x`` is a decimal with at most 4 decimals and ``n`` a positive integer expression."""
    u = f"CAST(({x}) * 10000 AS HUGEINT)"
    num = f"(abs({u}) * 2 * {10 ** scale} + 10000 * ({n}))"
    den = f"(20000 * ({n}))"
    units = f"(sign({u}) * ({num} // {den}))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {1 / 10 ** scale:.{scale}f} AS DECIMAL(38,{scale}))"
