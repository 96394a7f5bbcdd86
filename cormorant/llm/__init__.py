"""Operators for preparing language-model training data.

Each module holds one operator: plain functions from DataFrame to DataFrame,
with a job that applies it to a whole table.
"""
