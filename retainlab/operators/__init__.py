"""DataFrame operators: ranks, cleaning, encoding, profiling, metrics, models."""
