"""Models that forecast the next adjustment and flag records to review at year-end close."""
