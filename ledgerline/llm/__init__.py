"""Preparation of text corpora for training language models: one module per operator.

Each module has a general operator on DataFrames and a job ``job(spark, path)`` that applies it to
the tables under ``path`` with production parameters.  Nothing else in the library imports this
subpackage.
"""
