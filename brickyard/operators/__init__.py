"""DataFrame -> DataFrame building blocks: dedup, validity ranges, surrogate keys, joins, top-k, checks, profiles."""
