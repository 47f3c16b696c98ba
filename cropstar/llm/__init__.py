"""Operators that prepare text and embedding tables for model training.

Each module holds one operator with its own general interface and one job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
