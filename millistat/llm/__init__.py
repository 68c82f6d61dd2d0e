"""Preparing text corpora for training language models, on Spark.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing else in the library depends on
this package.
"""
