"""Operators that turn raw text into training data for language models.

Operators take and return DataFrames. :mod:`stitchplan.llm.jobs` applies each one to a directory
of tables. The planning library doesn't depend on this package.
"""
