"""Readers of raw inputs and delimited files, and the published-table store."""
