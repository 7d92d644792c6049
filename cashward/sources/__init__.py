"""Readers for exported accounting tables and storage for job output."""
