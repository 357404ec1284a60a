"""Operators that turn raw text into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the stored tables.
"""
