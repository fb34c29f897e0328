"""Column expressions used across the tables: parsers, ladders, scores."""

from aerowx.functions import ladders, parsing

__all__ = ["ladders", "parsing"]
