"""Read-only data quality checks for issues that would make the adjustment incorrect or stale."""
