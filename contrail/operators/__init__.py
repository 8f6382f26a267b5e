"""DataFrame operators over flight records: statistics, rankings, data quality,
calendar trends, sketches, graph measures and models."""
