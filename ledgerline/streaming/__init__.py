"""Structured Streaming forms of the posting rules.

* :mod:`ledgerline.streaming.routing`  validate arriving transactions and route them to ledger,
  high-value and reject sinks (idempotent per micro-batch, restartable from its checkpoint);
* :mod:`ledgerline.streaming.limits`   running per-account-day withdrawal counts, totals, breach
  flag and penalty under a 45-day lateness allowance;
* :mod:`ledgerline.streaming.balances` live balances with day and month counters kept in
  per-account state across micro-batches.
"""
