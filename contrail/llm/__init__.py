"""Operators for preparing text collections for language-model training.

Each module holds one operator as functions on DataFrames, and a function
``(spark, tables)`` that applies it to the tables below one folder.
"""
