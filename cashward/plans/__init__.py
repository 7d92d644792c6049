"""Skew-tolerant joins, running totals and graph algorithms; no key has to fit in one task."""
