"""Continuous and incremental versions of the cleaning and ridership jobs."""
