"""DataFrame -> DataFrame operators: grouping, profiling, quality, drift and data hygiene."""
