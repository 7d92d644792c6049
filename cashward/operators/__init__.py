"""DataFrame transformations that make up the year-end adjustment.

Operators never modify a ledger; ``cashward.jobs`` persists their results.
"""
