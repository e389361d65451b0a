"""Relational operators that need more than one Spark call."""
