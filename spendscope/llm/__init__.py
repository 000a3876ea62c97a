"""Operators for preparing language-model training text and vectors with Spark."""
