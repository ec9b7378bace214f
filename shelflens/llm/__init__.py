"""Operators that turn a web crawl into LLM training data. Nothing else in the library imports them."""
