"""Shared test helpers: synthetic tables, comparison utilities and pure-Python reference implementations of the jobs."""
