"""Column functions: keys, time buckets, durations and predicates."""
