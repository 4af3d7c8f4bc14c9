"""Continuous loads of birth sheets and wage returns with Structured Streaming."""
