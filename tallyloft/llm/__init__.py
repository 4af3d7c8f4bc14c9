"""Preparing text for training language models.

Filters, near-duplicate detection, decontamination, extraction, formatting,
tokenizing and search over large text tables. Every operator takes DataFrames
and column names; ``jobs`` holds the runnable jobs over a folder of tables.
"""
