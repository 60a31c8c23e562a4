"""Reusable DataFrame operators composed from Spark's built-in relational operators."""
