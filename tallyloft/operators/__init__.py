"""Reusable DataFrame transforms: reshaping, lookups, dimensions, checks, growth."""
