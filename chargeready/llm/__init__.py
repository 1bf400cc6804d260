"""Operators that turn a crawled corpus into language-model training data."""
