"""Column-level building blocks: JSON reading, time buckets, reply texts."""
