"""Prepare text for training language models: filter, deduplicate, decontaminate, format and pack it.

Nothing else in the library imports this package. See this package's README.md for a description of the operators.
"""
