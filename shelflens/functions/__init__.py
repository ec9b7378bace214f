"""Reusable column expressions for words, prices, timestamps and raw text."""
