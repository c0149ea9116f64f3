"""Runnable jobs: ``job(spark, path, **params) -> DataFrame``.

Each job opens the bank snapshot at ``path``, resolves its business parameters and runs one operator
or a whole pipeline.  :data:`ledgerline.plans.catalog.JOBS` lists them by name for the command line.
"""
