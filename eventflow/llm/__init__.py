"""Operators for building language-model training corpora.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Nothing else in the package imports this subpackage.
"""
