"""ledgerline: retail-banking ledger analytics on Apache Spark.

The package is layered:

* ``ledgerline.sources``   typed, schema-checked loading and snapshot writing of the bank tables;
* ``ledgerline.functions`` column expressions shared by every job (codes, dates, money);
* ``ledgerline.operators`` DataFrame -> DataFrame business logic: integrity rules, views,
  analytical questions, statements, loans and the posting ledger;
* ``ledgerline.plans``     runnable jobs ``job(spark, path, **params) -> DataFrame`` that load a bank
  snapshot, resolve business parameters and run one operator or a whole pipeline;
* ``ledgerline.streaming`` Structured Streaming forms of validation, daily limits and live balances.
"""

from ledgerline.sources.bank import Bank, load_bank

__all__ = ["Bank", "load_bank"]
