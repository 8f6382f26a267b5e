"""Table writers: atomic replace, append, year-partitioned loads."""
