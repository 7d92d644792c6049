"""Synthetic ledgers and independent reference implementations for testing the library."""
