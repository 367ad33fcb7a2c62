"""Operators for preparing language-model training text with Spark.

Each module holds one operator as DataFrame functions; ``jobs`` applies them to
the tables of a data folder.
"""
