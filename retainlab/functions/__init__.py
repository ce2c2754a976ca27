"""Column expressions: missing tokens, lookup scales, derived features, statistics."""
