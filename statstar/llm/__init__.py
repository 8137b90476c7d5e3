"""Operators for preparing text corpora: counting, filtering, deduplicating, mixing, packing.

Each module holds one operator as functions of DataFrames plus a job of
``(spark, data_dir)`` that applies it to a whole table.  Nothing outside this
subpackage imports it.
"""
