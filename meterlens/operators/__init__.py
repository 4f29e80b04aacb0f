"""DataFrame operators: joins, aggregations, windows, profiling and ML."""
