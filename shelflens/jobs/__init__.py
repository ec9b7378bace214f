"""Batch jobs that update stored tables or export files and can be rerun after an interruption."""
