"""DataFrame operators: cleaning, profiling, graph construction, graph algorithms, reports."""
