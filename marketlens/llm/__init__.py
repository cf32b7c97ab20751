"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Rows without an id can't be told apart and are left out everywhere.
"""
