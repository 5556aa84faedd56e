"""DataFrame -> DataFrame steps of the ridership jobs."""
